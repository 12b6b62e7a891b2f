"""Test the pipeline on a synthetic corpus that exercises every stage."""

import os
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, replace_random_words, random_text
from tunetally.llm.queries import TOKENIZER
from tunetally.scratch import materialize

DOCS_SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT"
QUESTION = random_text(30, 500, 300)


def write_side_tables(spark, data_dir, labels):
    make_dataframe(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_dataframe(spark, "item_id BIGINT, text STRING", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality = [(n, random_text(80, n, 300)) for n in range(40)]
    low_quality = [
        (n, random_text(40, n, 300).replace(" ", "$$$ ")) for n in range(40, 60)
    ]
    edge_cases = [
        (None, high_quality[1][1]),
        (70, None),
        (71, ""),
        (72, random_text(50_000, 72, 300)),
    ]
    dropped = [
        high_quality[0],
        (80, high_quality[1][1]),
        (81, replace_random_words(high_quality[2][1], 1, 1)),
        (82, f"so {QUESTION}"),
    ]
    pii_text = f"{random_text(80, 90, 300)} made.up@mail.test"
    rows = [*high_quality, *low_quality, *edge_cases, *dropped, (90, pii_text)]
    docs_df = documents(spark, [(*row, None) for row in rows], DOCS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    write_side_tables(spark, tmp_path, [(n, int(not 40 <= n < 60)) for n in range(72)])

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    assert_same_rows(
        [(row.doc_id, tokenizer.decode(row.token_ids)) for row in result],
        [
            *high_quality,
            *((i, text or "") for i, text in edge_cases),
            (90, f"{random_text(80, 90, 300)} <EMAIL>"),
        ],
    )
    assert {(row.score, row.spans, row.document) for row in result} == {
        ("score", "spans", "document")
    }
    assert all(
        (row.n_chars or 0) == len(tokenizer.decode(row.token_ids)) for row in result
    )


def test_run_with_output_dir_resumes_after_failed_write(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    started_stages = []

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            suffix = (
                F.raise_error("made-up failure")
                if started_stages == ["a", "b"]
                else F.lit(name)
            )
            return docs.withColumn(
                "text", F.concat_ws(" ", "text", suffix.cast("string"))
            )

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    with pytest.raises(PySparkException, match="made-up failure"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
        assert_same_rows(result_df.select("doc_id", "text"), [(1, "text a b c")])
    assert started_stages == ["a", "b", "b", "c"]


def test_scratch_tables_are_deleted_after_stage_is_written(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    scratch_files = []

    def stage(spark, docs, sf_dir):
        assert not any(map(os.path.exists, scratch_files))
        materialized_df = materialize(docs)
        scratch_files.extend(urlparse(uri).path for uri in materialized_df.inputFiles())
        assert os.path.exists(scratch_files[-1])
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", stage), ("b", stage)])
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("text"), [("text",)]
    )


def test_empty_input_returns_empty_output_with_same_schema(spark, tmp_path):
    write_side_tables(spark, tmp_path, [])
    docs_df = materialize(documents(spark, [], DOCS_SCHEMA))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.isEmpty() and (
            result_df.dtypes == docs_df.dtypes or name == "tokens"
        )
