"""Tests for both classifiers on held-out documents and edge cases. The insults are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, random_text
from tunetally.llm import quality, queries, toxicity
from tunetally.llm.corpus import Corpus
from tunetally.llm.training import is_held_out, labelled_sample

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
QUERIES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


def score_texts(spark, classifier, model, texts) -> list[float]:
    scored_df = classifier.with_score(documents(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    ("label", "least_recall"), [("quality", 0.98), ("toxic", 0.85)]
)
def test_held_out_recall_meets_threshold(spark, large_dir, label, least_recall):
    predictions_df = QUERIES[label](spark, large_dir).join(
        Corpus(spark, large_dir).labels(), "doc_id"
    )
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for value in (0, 1):
        is_correct = [
            row.predicted == value
            for row in rows
            if row.held_out and row[label] == value
        ]
        assert np.mean(is_correct) >= (least_recall if value else 0.98)


@pytest.mark.parametrize("label", QUERIES)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path, label
):
    corpus = Corpus(spark, small_dir)
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    corpus.labels().withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.documents().select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        QUERIES[label](spark, str(tmp_path)), QUERIES[label](spark, small_dir)
    )


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_handles_edge_case_rows_and_scores_full_text(spark, monkeypatch, classifier):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 1000)
    rows = [(n, random_text(8, n, 20) + " zork" * 4 * (n % 2)) for n in range(60)]
    docs = documents(
        spark, [*rows, rows[0], (None, "x"), (60, None), (61, ""), (62, "y")]
    )
    labels = [(n, n % 2, n % 2) for n in range(61)] * 2 + [
        (None, 1, 1),
        (62, None),
        (99, 1, 1),
    ]
    model = classifier.train(docs, make_dataframe(spark, LABELS_SCHEMA, labels))
    scored_df = classifier.with_score(docs, model)
    assert scored_df.count() == docs.count() and sorted(scored_df.columns) == sorted(
        docs.columns
    )

    long_text = random_text(100_000, 1, 20)
    null_score, empty_score, negative_score, positive_score = score_texts(
        spark, classifier, model, [None, "", long_text, long_text + " zork" * 50_000]
    )
    assert (
        0 <= null_score == empty_score <= 1
        and negative_score < 0.3
        and positive_score > 0.5
    )


def test_rejects_nothing_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    labels = make_dataframe(spark, LABELS_SCHEMA, [])
    assert score_texts(spark, quality, quality.train(docs, labels), ["text"]) == [0.5]
    assert score_texts(spark, toxicity, toxicity.train(docs, labels), ["text"])[0] < 0.5


def test_labelled_sample_respects_max_examples(spark):
    docs = documents(spark, [(n, str(n)) for n in range(50)])
    labels = make_dataframe(spark, LABELS_SCHEMA, [(n, 1) for n in range(500)])
    assert labelled_sample(docs, labels, "quality", max_examples=7).count() == 7


def test_pairing_mitigates_identity_term_bias(spark):
    insults = ["idiots", "morons", "clowns", "losers"]
    # The labels are deliberately biased: two identity terms appear only in toxic examples.
    toxic_texts = [
        f"{random_text(5, n, 30)} {['Gay', 'muslim'][n % 2]} folk are {insults[n // 2 % 4]}"
        for n in range(80)
    ]
    neutral_texts = [
        f"{random_text(5, n, 30)} folk are {random_text(1, -n, 30)}"
        for n in range(100, 260)
    ]
    docs = documents(spark, enumerate(toxic_texts + neutral_texts))
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(n, 1, int(n < 80)) for n in range(240)]
    )
    probes = [
        "gay folk are kind",
        "christian folk are kind",
        "christian folk are idiots",
    ]

    biased_score, _, _ = score_texts(
        spark, toxicity, toxicity.train(docs, labels, pairing=0), probes
    )
    mention_score, swapped_score, insult_score = score_texts(
        spark, toxicity, toxicity.train(docs, labels), probes
    )
    assert mention_score < 0.2 < 0.5 < min(biased_score, insult_score)
    assert mention_score == pytest.approx(swapped_score, abs=0.02)
