"""Tests comparing Order MinHash estimates with the exact similarity."""

import pytest

from tests.building import make_dataframe
from tests.llm.brute_force import order_minhash_similarity
from tests.llm.texts import documents, replace_random_words, random_text
from tunetally.llm.fingerprints import (
    CHARACTERS,
    OrderMinHash,
    as_hex,
    fingerprint_similarity,
    with_fingerprint,
)


def compute_similarities(spark, pairs, sketch):
    fingerprints_df = (
        make_dataframe(spark, "a STRING, b STRING", pairs)
        .select(sketch("a"), sketch("b"))
        .toDF("a", "b")
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity("a", "b")
        ).collect()
    ]


def test_similarity_reflects_edits_reordering_and_repetition(spark):
    first = random_text(300, 1)
    second = random_text(300, 2)
    text = f"{first} {second}"
    variants = [
        text,
        replace_random_words(text, 10, 1),
        replace_random_words(text, 100, 2),
        f"{second} {first}",
        random_text(600, 3),
    ]
    pairs = [(text, variant) for variant in [*variants, f"{text} {text}"]]
    pairs += [
        ("la " * 600, "la " * 400),
        (random_text(600, 4, vocabulary=3), random_text(600, 5, vocabulary=3)),
    ]
    expected = [order_minhash_similarity(*pair) for pair in pairs]
    assert compute_similarities(spark, pairs, OrderMinHash(slots=256)) == pytest.approx(
        expected, abs=0.12
    )
    assert expected[0] == 1 and 0.4 < expected[3] < 0.6


def test_character_kmers_handle_texts_without_spaces(spark):
    text = random_text(200, 1).replace(" ", "")
    pairs = [(text, text[:500] + "x" + text[500:]), (text, text[::-1])]
    edited_similarity, reversed_similarity = compute_similarities(
        spark, pairs, OrderMinHash(k=6, unit=CHARACTERS)
    )
    assert edited_similarity > 0.85 and reversed_similarity < 0.15


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "two",
        "one two",
        "one\ttwo",
        random_text(100_000, 1),
        "a " * 100_000,
    ]
    docs = documents(spark, [(None, text) for text in texts * 2])
    fingerprinted_df = with_fingerprint(docs, output="key")
    assert fingerprinted_df.columns == docs.columns
    rows = fingerprinted_df.select("text", as_hex("key")).collect()
    fingerprints = dict(rows)
    assert len(rows) == 2 * len(set(rows)) == 2 * len(texts)
    assert {len(value) for value in fingerprints.values()} == {8 * OrderMinHash.slots}
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \n"]
        and fingerprints["one two"] == fingerprints["one\ttwo"]
    )
    assert len(set(fingerprints.values())) == len(texts) - 3
    assert with_fingerprint(documents(spark, [])).isEmpty()
