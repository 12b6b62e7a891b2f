"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

A piece is a special token, an English contraction, a run of whitespace, or a run of letters, of
digits or of other characters, including any single leading space.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tunetally.llm.batches import as_strings, counts_to_offsets, unflatten_bytes

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# One sample per character class: letter, digit, other and whitespace.
_CLASS_SAMPLES = "a1!\t"


def split_pieces(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pieces and each text's boundary offsets in that array."""
    decoded = as_strings(texts)
    joined = "".join(decoded)
    offsets = counts_to_offsets(np.array([len(text) for text in decoded]))
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    special_spans = [
        m.span()
        for a, b in pairwise(offsets)
        for m in special_pattern.finditer(joined, a, b)
    ]
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, int)] = True

    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)
    is_space = char_classes == _CLASS_SAMPLES.index("\t")
    is_split = is_boundary.copy()
    is_split[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_split[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
        if is_split[start] and not is_boundary[start + 1] and not is_boundary[end - 1]:
            is_split[start + 1], is_split[end] = False, True
    for start, end in special_spans:
        is_split[start + 1 : end] = False

    data = joined.encode()
    split_indices = np.flatnonzero(is_split)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    return unflatten_bytes(data, byte_offsets[split_indices]), np.searchsorted(
        split_indices, offsets
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the tokenizers library, since its Unicode version may differ."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = [
            len(pre_tokenize(sample + chr(code_point))) for sample in _CLASS_SAMPLES
        ].index(1)
    return class_lookup[code_points]
