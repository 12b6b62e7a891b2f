"""Queries that run each operator on a full corpus table, reporting texts and lists as digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm import (
    bpe,
    decontamination,
    personal_data,
    quality,
    toxicity,
    url_filter,
)
from tunetally.llm.corpus import Corpus
from tunetally.llm.html_extraction import extract_text
from tunetally.llm.jaccard_join import near_duplicate_groups
from tunetally.llm.substring_dedup import remove_repeated_passages
from tunetally.llm.training import is_held_out

TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = with_tokens_and_checksums(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    )
    return tokens.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    corpus = Corpus(spark, data_dir)
    return decontamination.measure_contamination(
        corpus.documents(), corpus.benchmark()
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict under `URL_RULES`. Unmatched pages are allowed."""
    field_names = ("verdict", "host", "path")
    rows = [
        F.struct(*(F.lit(v).alias(n) for n, v in zip(field_names, rule)))
        for rule in URL_RULES
    ]
    rules = spark.tvf.inline(F.array(*rows))
    verdicts = url_filter.apply_url_rules(Corpus(spark, data_dir).pages(), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return near_duplicate_groups(Corpus(spark, data_dir).documents())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts = extract_text(Corpus(spark, data_dir).pages())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's format-matched PII, plus all its `spans`.

    Spans are formatted as `kind:start:end`. Learned spans have `_like` appended to their kind.
    """

    def format_span(span: Column) -> Column:
        kind = F.concat(span["kind"], F.when(span["learnt"], "_like").otherwise(""))
        return F.concat_ws(":", kind, span["start"], span["end"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("formed", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    with_spans = personal_data.with_personal_data(Corpus(spark, data_dir).documents())
    return with_spans.withColumn(
        "formed", F.filter("spans", lambda span: ~span["learnt"])
    ).select(
        "doc_id",
        *(count_spans(pii_format.kind) for pii_format in personal_data.PII_FORMATS),
        _list_digest(F.transform("formed", format_span)).alias("base_sha256"),
        F.array_join(F.transform("spans", format_span), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents().select("doc_id", "text")
    weights = quality.train(docs, corpus.labels().filter(~is_held_out()))
    return _predictions(quality.with_score(docs, weights), MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents().select("doc_id", "text")
    model = toxicity.train(docs, corpus.labels().filter(~is_held_out()))
    return _predictions(toxicity.with_score(docs, model), MIN_TOXICITY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage and hash the remaining text."""
    deduplicated = remove_repeated_passages(Corpus(spark, data_dir).documents())
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def with_tokens_and_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and digests of the ids and the decoded text.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return bpe.encode_with_checksums(docs, bpe.Vocabulary.read(tokenizer_path))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _list_digest(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ","), 256)
