"""Tests that winnowing finds exactly the same matches as a brute-force window comparison."""

import pytest

from tests.building import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, random_text, words
from tunetally.llm.decontamination import measure_contamination, drop_contaminated

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = words(40, 1)


def benchmark_rows():
    """Return items of every short length, plus overlapping, duplicate and small-vocabulary items."""
    items = [(length, random_text(length, 100 + length)) for length in range(1, 16)]
    items += [(20, " ".join(QUESTION))] * 2 + [(21, " ".join(QUESTION[10:30]))]
    return [
        *items,
        (22, None),
        (23, "?!"),
        (None, "no id here"),
        (24, random_text(300, 2, 2)),
    ]


def document_rows():
    texts = [
        None,
        "",
        "...",
        "NO, id: HERE!",
        "É" + random_text(2, 102),
        random_text(60_000, 3),
        "wa " * 50,
    ]
    texts += [
        f"{random_text(n, n)} {' '.join(QUESTION[n : n + 13])} {random_text(n % 3, 9)}"
        for n in range(28)
    ]
    texts += [" ".join(QUESTION[:12]), random_text(3000, 4, 2)]
    texts += [
        f"{random_text(padding, 5)} {' '.join(QUESTION[:13])}" for padding in (247, 248)
    ]
    texts += [text for _, text in benchmark_rows()]
    return [*enumerate(texts), (7, texts[7]), (8, texts[3]), (None, texts[9])]


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_contamination_matches_brute_force(spark, request, large_benchmark):
    if large_benchmark:
        request.getfixturevalue("no_broadcasts")
    docs = documents(spark, document_rows())
    items = make_dataframe(spark, BENCHMARK_SCHEMA, benchmark_rows())
    expected = brute_force.contamination(document_rows(), benchmark_rows())
    assert_same_rows(measure_contamination(docs, items).drop("spans"), expected)

    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    expected_clean = [
        row
        for row, (*_, is_contaminated) in zip(document_rows(), expected)
        if not is_contaminated
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected_clean)


def test_spans_are_word_positions(spark):
    docs = documents(spark, [(1, "so, Two words; two-words")])
    items = [(5, "two words")]
    (row,) = measure_contamination(
        docs, make_dataframe(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    assert row == (1, 5, 4, [(1, 3), (3, 5)], [5], True)


def test_empty_benchmark_produces_no_matches(spark):
    result = measure_contamination(
        documents(spark, [(1, random_text(20, 1))]),
        make_dataframe(spark, BENCHMARK_SCHEMA, []),
    )
    assert result.collect() == [(1, 20, 0, [], [], False)]
