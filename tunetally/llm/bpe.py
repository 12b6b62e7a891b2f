"""Byte-level BPE encoding and decoding of full texts, with ids matching the tokenizers library.

Both are map-only transformations with no shuffle. Each distinct piece (pre-token) is encoded once
per batch; see `bpe_prefixes` for the algorithm.
"""

import hashlib
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tunetally.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    list_offsets,
    with_computed_column,
)
from tunetally.llm.bpe_pieces import split_pieces
from tunetally.llm.bpe_prefixes import PrefixEncoder

# Larger batches deduplicate more pieces, but a task needs about 30 bytes of memory per input byte.
_BATCH_BYTES = 3 << 19
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, ordered `(left, right, token)` merges, and special tokens."""

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def read(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a tokenizers library JSON file. Only plain byte-level BPE is supported."""
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        token_to_id = model["vocab"]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
        )
        id_to_bytes = {i: text.encode() for text, i in special_tokens.items()}
        id_to_bytes |= {
            i: t.translate(unicode_to_byte).encode("latin-1")
            for t, i in token_to_id.items()
            if i not in id_to_bytes
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            merges,
            special_tokens,
        )


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add or replace `output_col` with the token ids of each full text.

    Special tokens in the text are encoded, but none are inserted. Null and empty texts produce no
    ids. Rows are encoded independently, and other columns pass through unchanged.
    """
    output_type = ArrayType(IntegerType())
    return with_computed_column(
        df, text_col, output_col, output_type, _Encoder(vocabulary), _BATCH_BYTES
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace `output_col` with the text decoded from `ids_col`.

    Special tokens are preserved, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. A null array decodes to an empty string.
    """
    return with_computed_column(
        df, ids_col, output_col, StringType(), _Decoder(vocabulary)
    )


def encode_with_checksums(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize like `encode`, then decode in the same task to compute round-trip checksums.

    Replaces `text_col` with `token_ids`, `n_tokens` and two SHA-256 digests: `ids_sha256` for the
    ids as little-endian 32-bit integers, and `decoded_sha256` for the decoded text.
    """
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)
    output_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = encoder(texts)
        offsets = list_offsets(token_ids)
        id_bytes = unflatten_bytes(
            token_ids.flatten().to_numpy().astype("<u4").tobytes(), 4 * offsets
        )
        columns = [
            token_ids,
            np.diff(offsets),
            _digests(id_bytes),
            _digests(decoder(token_ids)),
        ]
        return pa.StructArray.from_arrays(columns, output_schema.names)

    encoded = with_computed_column(
        df, text_col, text_col, output_schema, round_trip, _BATCH_BYTES
    )
    return encoded.withColumns(
        {name: encoded[text_col][name] for name in output_schema.names}
    ).drop(text_col)


def _digests(values: pa.Array) -> pa.Array:
    contents = values.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._prefixes = PrefixEncoder(vocabulary.spellings, vocabulary.merges)
        self._specials = list(vocabulary.specials)
        self._special_ids = pa.array(
            zip(vocabulary.specials.values()), pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = split_pieces(texts, self._specials)
        special_tokens = pa.array(self._specials, pa.large_binary())
        dict_encoded = pa.concat_arrays([special_tokens, pieces]).dictionary_encode()
        regular_ids = self._prefixes.encode(
            dict_encoded.dictionary[len(special_tokens) :]
        )
        token_ids = pa.concat_arrays([self._special_ids, regular_ids]).take(
            dict_encoded.indices[len(special_tokens) :]
        )
        return pa.ListArray.from_arrays(
            list_offsets(token_ids)[offsets].astype(np.int32), token_ids.flatten()
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data, offsets = flatten_bytes(token_bytes)
        texts = unflatten_bytes(data, offsets[list_offsets(token_ids)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
