"""Tests for BPE parity with the tokenizers library and for encode/decode round trips."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.building import make_dataframe
from tests.llm.texts import documents, random_text
from tunetally.llm import bpe, queries
from tunetally.llm.corpus import Corpus

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
TOKENIZER_PATH = os.path.join(TOKENIZER_DIR, queries.TOKENIZER)
VOCABULARY = bpe.Vocabulary.read(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)


def assert_encodes_like(spark, texts, reference=LIBRARY, vocabulary=VOCABULARY):
    encoded_df = bpe.encode(documents(spark, enumerate(texts)), vocabulary)
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row["a.b"]) == (row.text or "", "a.b")


def test_encodes_edge_case_long_and_duplicate_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"aab  \n\t'stlvre1=!.é日\xa0\u2003\x1c\x85\0😀",
        "<|endoftext|>",
        "<|end",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [character * count for character in "a=. \n0" for count in range(1, 140)]
    assert_encodes_like(
        spark, [None, "", "x", "x", "ab" * 50_000, random_text(50_000, 1), *texts]
    )


def test_encodes_characters_across_unicode_planes(spark):
    code_points = [cp for cp in range(0, 0x34000, 5) if not 0xD800 <= cp < 0xE000]
    assert_encodes_like(
        spark, ["".join(f"{chr(cp)}'s 1{chr(cp)}'t" for cp in code_points)]
    )


def test_handles_vocabulary_with_unreachable_tokens(spark, tmp_path):
    ids = {
        text: i for i, text in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    merges = [tuple(pair.split("+")) for pair in "b+c a+b ab+c a+a aa+a c+c".split()]
    ids |= {left + right: len(ids) + rank for rank, (left, right) in enumerate(merges)}
    reference = Tokenizer(models.BPE(ids, merges))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(str(tmp_path / "small.json"))
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(2000)]
    assert_encodes_like(
        spark, texts, reference, bpe.Vocabulary.read(tmp_path / "small.json")
    )


def test_decode_handles_truncated_characters_and_unknown_ids(spark):
    truncated_ids = LIBRARY.encode("日本😀").ids[1:-1]
    tokens_df = make_dataframe(
        spark,
        "token_ids ARRAY<INT>",
        zip([truncated_ids, [64, 10**6, -1, None, 50256], None]),
    )
    decoded = [row.decoded for row in bpe.decode(tokens_df, VOCABULARY).collect()]
    assert decoded == [LIBRARY.decode(truncated_ids), "a<|endoftext|>", ""]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.read(os.path.join(TOKENIZER_DIR, "word_bpe_49k.json"))


def test_sample_corpus_round_trip_matches_reference(spark, small_dir):
    texts = dict(
        Corpus(spark, small_dir).documents().select("doc_id", "text").collect()
    )
    rows = queries.bpe_round_trip(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        ids = LIBRARY.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), texts[doc_id].encode()
        assert actual == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        ]
