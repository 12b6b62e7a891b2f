"""Vectorised tokenisation of text batches into 64-bit word hashes."""

from dataclasses import dataclass
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa

from tunetally.llm.batches import counts_to_offsets, flatten_bytes, group_positions


def _byte_classes(punctuation_class: int) -> bytes:
    classes = dict.fromkeys(whitespace, 0) | dict.fromkeys(
        punctuation, punctuation_class
    )
    return bytes(classes.get(chr(byte), 1) for byte in range(256))


# A word is a run of bytes of the same class; class 0 marks delimiters. These lookup tables differ
# only in how they classify ASCII punctuation.
PUNCTUATION_DROPPED = _byte_classes(0)
PUNCTUATION_ATTACHED = _byte_classes(1)
PUNCTUATION_SEPARATED = _byte_classes(2)

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's flattened words: hashes, byte ranges in `data` and per-text word offsets."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every n-gram of `length` words."""
        return group_positions(np.maximum(self.counts - length + 1, 0))

    def hash_ngrams(
        self, text_idx: np.ndarray, positions: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the `length` words at each position. Different seeds give independent hashes."""
        start_idx = self.bounds[text_idx] + positions
        state = mix(np.full(len(start_idx), seed + (length << 32), np.uint64))
        for offset in range(length):
            state += self.hashes[offset:][start_idx]
            state *= _FIRST
            state ^= state >> 32
        return mix(state)

    def hash_stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and stem hashes of words longer than `size` bytes.

        A stem is the first `size` bytes of a word, hashed as if it were a whole word.
        """
        word_idx = np.flatnonzero(self.ends - self.starts > size)
        return word_idx, _hash_ranges(
            self.data, self.starts[word_idx], self.starts[word_idx] + size
        )


def tokenize(texts: pa.Array, class_table: bytes, lower: bool) -> TokenizedTexts:
    """Split texts into words and hash them; `lower` lowercases A-Z. Null texts yield no words."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    data = data.lower() if lower else data
    hashes = _hash_ranges(data, starts, ends)
    return TokenizedTexts(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges by summing their 8-byte chunk hashes, each mixed with the length left."""
    chunk_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    range_idx, chunk_idx = group_positions(chunk_counts)
    chunk_starts = starts[range_idx] + 8 * chunk_idx
    remaining_bytes = (ends[range_idx] - chunk_starts).astype(np.uint64)
    chunks = chunk_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix(mix(chunks) + remaining_bytes), counts_to_offsets(chunk_counts)[:-1]
    )
