"""Helpers for generating synthetic text and document DataFrames."""

import random

from tests.building import make_dataframe

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "document",
    "key",
    "label",
    "score",
    "spans",
    "words",
    "component",
    "token_ids",
    "a.b",
]


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def random_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(count, seed, vocabulary))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark, rows, schema: str = DOCS_SCHEMA):
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    extra_schema = ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return make_dataframe(spark, f"{schema}, {extra_schema}", padded_rows).repartition(
        3
    )
