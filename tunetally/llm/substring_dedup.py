"""Removing every long passage that already occurs earlier in the corpus.

A difference cover is a set of remainders whose differences give every remainder of its period.
Any two positions therefore reach the cover after the same short step. If anchors are hashed only
at cover positions, two equal windows always hold an equal anchor at the same offset, wherever they
lie. Only the anchors that repeat are extended to the windows around them, and only those windows
are compared in full, by a hash of 96 bits within their shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import (
    unflatten_bytes,
    list_offsets,
    map_slices,
    group_positions,
)
from tunetally.llm.repeats import find_all_repeats, make_entries, find_later_repeats
from tunetally.llm.words import PUNCTUATION_ATTACHED, TokenizedTexts, tokenize

WINDOW = 20
# Smallest difference covers, by their period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Anchors of fewer words would often repeat by chance.
_MIN_ANCHOR = 8


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each `doc_id` with the `text` that stays of it, its `n_words` and its `n_removed`.

    Words are separated by ASCII white space and compared unchanged. A word goes if it lies in
    `window` consecutive words that also start earlier: in a document with a smaller id, or earlier
    in the same one. Windows are judged on the input. The kept words are joined by one space.

    A null text has no words, and a text shorter than a window loses none. Rows that share an id are
    one document, with the greatest of their texts. A row without an id has no place in the order:
    it keeps all its words and costs no other row any. Other columns are ignored.
    """
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(1, window - _MIN_ANCHOR + 1)
    )
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # All three steps read this one shuffle of the texts. Its filter is the one that the joins below
    # would infer; a different one would give each branch its own plan, and so its own shuffle.
    named = rows.filter(F.col("doc_id").isNotNull())
    texts = (
        named.repartition("doc_id").groupBy("doc_id").agg(F.max("text").alias("text"))
    )

    anchors = find_all_repeats(
        texts, partial(_hash_anchors, window=window, period=period)
    )
    anchored = texts.join(_collect_positions(anchors), "doc_id")
    repeats = find_later_repeats(
        anchored, partial(_extend_anchors, window=window, period=period)
    )

    marked = texts.join(_collect_positions(repeats), "doc_id", "left")
    unnamed = rows.filter("doc_id IS NULL").withColumn(
        "positions", F.lit(None).cast("array<int>")
    )
    remove = partial(_remove_windows, window=window)
    schema = "doc_id long, text string, n_words long, n_removed long"
    return map_slices(marked, remove, schema).union(map_slices(unnamed, remove, schema))


def _collect_positions(repeats: DataFrame) -> DataFrame:
    """Each document's word `positions`, of which it can't have more than it has words."""
    by_document = (
        repeats.select("doc_id", "tag").repartition("doc_id").groupBy("doc_id")
    )
    return by_document.agg(F.collect_list("tag").alias("positions")).hint("merge")


def _hash_anchors(batch: pa.RecordBatch, window: int, period: int) -> np.ndarray:
    """An anchor is so much shorter than a window that every step to the cover stays inside."""
    words = _tokenize(batch)
    length = window - period + 1
    texts, positions = words.ngrams(length)
    on_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])[positions % period]
    texts = texts[on_cover]
    positions = positions[on_cover]
    hashes = words.hash_ngrams(texts, positions, length)
    return make_entries(hashes, batch["doc_id"].to_numpy()[texts], positions)


def _extend_anchors(batch: pa.RecordBatch, window: int, period: int) -> np.ndarray:
    """The windows that hold a repeated anchor."""
    words = _tokenize(batch)
    texts, positions = words.ngrams(window)
    holds_anchor = _near_positions(batch, words, 1 - period, 1)[
        words.bounds[texts] + positions
    ]
    texts, positions = texts[holds_anchor], positions[holds_anchor]
    key, check = (words.hash_ngrams(texts, positions, window, seed) for seed in (1, 2))
    return make_entries(key, batch["doc_id"].to_numpy()[texts], positions, check)


def _remove_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = _tokenize(batch)
    kept = np.flatnonzero(~_near_positions(batch, words, 0, window))
    bounds = np.searchsorted(kept, words.bounds)
    edges = np.append(
        np.column_stack([words.starts[kept], words.ends[kept]]), len(words.data)
    )
    spelt = (
        unflatten_bytes(words.data, edges)
        .take(2 * np.arange(len(kept)))
        .cast(pa.binary())
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spelt), b" "
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": joined.view(pa.string()),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(bounds),
        }
    )


def _tokenize(batch: pa.RecordBatch) -> TokenizedTexts:
    return tokenize(batch["text"], PUNCTUATION_ATTACHED, lower=False)


def _near_positions(
    batch: pa.RecordBatch, words: TokenizedTexts, first: int, stop: int
) -> np.ndarray:
    """A mask of the words from `first` to before `stop` places after any of their `positions`."""
    texts, _ = group_positions(np.diff(list_offsets(batch["positions"])))
    positions = batch["positions"].flatten().to_numpy()
    size = len(words.hashes) + 1
    opened = np.bincount(
        words.bounds[texts] + np.maximum(positions + first, 0), minlength=size
    )
    closed = np.bincount(words.bounds[texts] + positions + stop, minlength=size)
    return np.cumsum(opened - closed)[:-1] > 0
