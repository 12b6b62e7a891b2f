"""Test substring deduplication against a brute-force reference that stores every window."""

import pytest

from tests.comparing import assert_same_rows
from tests.llm.brute_force import without_repeated_passages
from tests.llm.texts import documents, random_text
from tunetally.llm import repeats
from tunetally.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tunetally.scratch import materialize


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_repeats_are_found_at_every_alignment(
    spark, all_partitions, monkeypatch, window
):
    monkeypatch.setattr(repeats, "_PACKED_AT_ONCE", 1000)
    texts = [
        None,
        "",
        "\t",
        "la " * 500,
        random_text(3000, 1, vocabulary=2),
        random_text(150_000, 2),
    ]
    texts += [
        random_text(80, 2),
        random_text(80, 2).upper(),
        random_text(80, 2).replace(" ", "\r\n"),
        "é\xa0ü \0",
    ]
    for case in range(13 * 31):
        passage = random_text(window - (case % 7 == 0), 100 + case)
        texts += [
            f"{random_text(case % 13, -case)} {passage}",
            f"{random_text(case % 31, 9000 + case)} {passage} x",
        ]
    rows = list(enumerate(texts, start=-3))
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window)
    assert_same_rows(deduplicated_df, without_repeated_passages(rows, window))


def test_shard_count_scales_with_corpus_without_affecting_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 200)
    rows = [(n, f"{random_text(200, n)} {random_text(30, -n % 7)}") for n in range(100)]
    small_df, large_df = (
        materialize(documents(spark, subset)) for subset in (rows[:10], rows)
    )
    assert repeats._shard_count(large_df) > max(256, 3 * repeats._shard_count(small_df))
    assert_same_rows(
        remove_repeated_passages(large_df), without_repeated_passages(rows)
    )


def test_handles_duplicate_and_null_ids_and_shuffles_texts_once(spark):
    text = random_text(25, 1)
    docs_df = documents(
        spark, [(None, text), (1, text), (1, text), (2, None), (2, text)]
    )
    deduplicated_df = remove_repeated_passages(materialize(docs_df))
    assert_same_rows(
        deduplicated_df, [(None, text, 25, 0), (1, text, 25, 0), (2, "", 25, 25)]
    )
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2
