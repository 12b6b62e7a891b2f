"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_pii_spans
from tests.llm.texts import documents
from tunetally.llm import queries
from tunetally.llm.corpus import Corpus
from tunetally.llm.personal_data import PII_FORMATS, redact, with_personal_data

CARD = "4111 1111 1111 1111"


def test_well_formed_pii_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"a1.@-+ ()_😀",
        "a@b.c",
        "1.2.3.4",
        "256",
        "007",
        CARD,
        "+1 (555) 010-0199",
        ", ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "0" * 400 + "1.2.3.4",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
    ]
    texts += [f"é a@b.test, {CARD}; " * 700]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a@b.test")]
    spans_df = with_personal_data(documents(spark, rows), iterations=0).select(
        "doc_id", "spans"
    )
    expected = [
        (i, [(*span, False) for span in find_pii_spans(text)]) for i, text in rows
    ]
    assert_same_rows(spans_df, expected)


@pytest.mark.parametrize("large", [False, True])
def test_bootstrapped_patterns_redact_unseen_identifiers(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    cases = {
        f"Call me on +1 555 010 {n:04}.": "Call me on <PHONE>." for n in range(120)
    }
    cases |= {f"call me on 010-{n:04} now": "call me on <PHONE> now" for n in range(15)}
    # No seed identifier follows "fax", so that pattern can only be learned from the local numbers.
    cases |= {f"Fax: 010-{n:04}": "Fax: <PHONE>" for n in [*range(15), 9999]}
    cases |= {
        text: text
        for text in [None, "", "order 555-1234 of 2024-06-03", "x" * 200_000 + "1"]
    }
    cases |= {
        "\ufeffé 1.2.3.4@a.test\ufeff 😀 " + CARD: "\ufeffé <EMAIL>\ufeff 😀 <CARD>"
    }
    # Duplicate texts count as one instance, which is too little support for an "order" pattern.
    rows = [*enumerate(cases), *[(None, "order a@b.test")] * 30]
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(i, cases.get(text, "order <EMAIL>"), "spans") for i, text in rows]
    assert_same_rows(redacted_df.select("doc_id", "text", "spans"), expected)


def test_sample_corpus_spans_match_brute_force(spark, medium_dir):
    expected = []
    for doc_id, text, *_ in Corpus(spark, medium_dir).documents().collect():
        spans = find_pii_spans(text)
        counts = [
            sum(kind == pii_format.kind for *_, kind in spans)
            for pii_format in PII_FORMATS
        ]
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, medium_dir), expected)
