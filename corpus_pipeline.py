"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the previous stage's output and the corpus directory, from which it can read labels
or the benchmark. All stages but the last preserve the input columns. Empty input gives empty output.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm import quality
from tunetally.llm.columns import unique_column_name
from tunetally.llm.corpus import Corpus
from tunetally.llm.decontamination import drop_contaminated
from tunetally.llm.jaccard_join import drop_near_duplicates
from tunetally.llm.personal_data import redact
from tunetally.llm.queries import MIN_QUALITY, with_tokens_and_checksums
from tunetally.llm.training import is_held_out
from tunetally.scratch import new_scratch_path, working_scope
from tunetally.sources import paths
from tunetally.sources.tables import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled rows of `docs` and drop low-scoring documents.

    Null text is scored as an empty string. If no document is labelled, all are kept.
    """
    weights = quality.train(docs, Corpus(spark, sf_dir).labels().filter(~is_held_out()))
    score_col = unique_column_name(docs, "score")
    return (
        quality.with_score(docs, weights, score_col)
        .filter(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, and all rows with no words or no id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty documents are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Nulls are preserved."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and checksums. Null text has no tokens."""
    return with_tokens_and_checksums(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to shared storage.

    Results are deleted on process exit unless an `output` directory is given. Rerunning with the
    same `output` resumes after the last completed stage, so use a separate directory per corpus.
    A stage's intermediate tables are deleted as soon as its result is written.
    """
    folder = output or new_scratch_path(spark, "pipeline")
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = _load_or_compute_stage(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _load_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's latest completed attempt, or write a new one alongside any failed attempts."""
    if attempt := paths.get_latest_complete_version(spark, folder, "attempt-"):
        return spark.read.parquet(f"{folder}/attempt-{attempt}")
    existing_attempts = paths.list_child_names(spark, folder)
    next_attempt = next(
        name for n in count(1) if (name := f"attempt-{n}") not in existing_attempts
    )
    with working_scope(spark):
        return store(compute(), f"{folder}/{next_attempt}")
