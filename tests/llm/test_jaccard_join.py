"""Test the Jaccard join against an all-pairs reference and verify its signature guarantee."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, replace_random_words, random_text, words
from tunetally.llm import jaccard_join
from tunetally.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
)
from tunetally.llm.partenum import PartEnum, ShingleSets

SCHEMES = [PartEnum(), PartEnum(percent=50), PartEnum(percent=95, parts=4, tolerance=2)]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sampled_from(SCHEMES),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_guaranteed_signature_count(
    scheme, overlap, split_ratio, seed
):
    num_differences = overlap * (100 - scheme.percent) // scheme.percent
    hashes = np.random.default_rng(seed).integers(
        1, 1 << 64, overlap + num_differences, np.uint64
    )
    num_left_only = round(split_ratio * num_differences)
    pair = [np.sort(hashes[: num_left_only + overlap]), np.sort(hashes[num_left_only:])]
    sets = ShingleSets(np.concatenate(pair), np.cumsum([0, *map(len, pair)]))
    signatures = scheme.signatures(sets)
    in_band = signatures.bands == np.searchsorted(scheme.band_limits, sets.sizes.min())
    shared = np.intersect1d(
        *(signatures.hashes[in_band & (signatures.sets == i)] for i in (0, 1))
    )
    assert len(shared) >= signatures.promised[in_band].max() >= 1


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉé\0\xa0   \n", max_size=40), max_size=5))
def test_shingle_counts(texts):
    sizes = PartEnum().shingle_sets(pa.array(texts, pa.string())).sizes
    assert sizes.tolist() == [len(brute_force.shingles(text)) for text in texts]


def edge_case_corpus():
    base = random_text(120, 1)
    tokens = words(400, 2)
    long_text = random_text(40_000, 3)
    texts = [
        None,
        None,
        "",
        " ",
        "Two words",
        "two\nWORDS",
        "two words more",
        long_text,
        replace_random_words(long_text, 9, 1),
    ]
    texts += [base] * 20 + [
        replace_random_words(base, 1 + seed % 4, seed) for seed in range(150)
    ]
    texts += [" ".join(tokens[start : start + 94]) for start in range(0, 300, 10)]
    texts += [random_text(size, 4) for size in (8, 9, 44, 54, 67)]
    texts += [
        f"{random_text(60, 5)} {random_text(seed % 30, seed)}" for seed in range(10, 70)
    ]
    texts += [random_text(seed % 40, seed, vocabulary=2) for seed in range(120)]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        rows[9],
        (None, base),
        (1000, base),
        (1000, random_text(30, 6)),
        (1001, random_text(29, 6)),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_near_duplicate_groups_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    rows = edge_case_corpus()
    groups_df = near_duplicate_groups(
        documents(spark, rows), tile=6000 if large else 10**6
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(rows))


def test_link_counts_match_brute_force(spark):
    rows = edge_case_corpus()
    assert_same_rows(
        link_counts(documents(spark, rows), tile=6000), brute_force.link_counts(rows)
    )


def test_link_counts_are_empty_for_empty_input(spark):
    counts_df = link_counts(documents(spark, []))
    assert counts_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert counts_df.isEmpty()


def test_comparisons_are_linear_in_duplicates_despite_boilerplate(spark, monkeypatch):
    base = random_text(200, 1)
    boilerplate = random_text(50, 2)
    candidate_counts = []
    texts = [replace_random_words(base, 1, seed) for seed in range(500)]
    texts += [f"{boilerplate} {random_text(100, seed)}" for seed in range(10, 510)]
    original_compare = jaccard_join._compare

    def compare_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    edge_cases = [(None, base), (None, base), (2000, None), (2001, "")]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), *edge_cases])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(0, texts[0]), *list(enumerate(texts))[500:], *edge_cases]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert sum(candidate_counts) <= 2 * 500
