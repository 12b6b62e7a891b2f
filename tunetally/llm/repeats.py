"""Find duplicate hashes in a corpus that produces several hashes per word.

Most hashes are unique, so the shuffle dominates the cost. Entries are packed into binary blobs and
cost a few bytes each instead of a full row. A hash that occurs many times in a task's chunk is sent
to its key's shard only once; the remaining entries are known duplicates and are sharded by document
instead. This avoids skew from hot keys.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunetally.llm.batches import (
    map_batches,
    release_memory,
    run_start_mask,
    slice_batches,
)
from tunetally.llm.words import mix
from tunetally.sizing import get_shuffle_partitions, stored_bytes

_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("check", "<u8"),
        ("doc_id", "<i8"),
        ("tag", "<i4"),
        ("found", "?"),
    ]
)
_PACKED_AT_ONCE = 1 << 18
_SHARDS_PER_TASK = 4
# Approximate limit on stored text per shard. A task holds one shard's hashes in memory at a time.
_SHARD_BYTES = 16 << 20

EntrySource = Callable[[pa.RecordBatch], np.ndarray]


def make_entries(
    key: np.ndarray, doc_id: np.ndarray, tag: np.ndarray, check: np.ndarray | int = 0
) -> np.ndarray:
    """Build a structured array of hashes, each with its document ID and an integer `tag`.

    Entries are duplicates if both `key` and `check` match. Keys are truncated to 32 bits within a
    shard, which can cause false positives but no false negatives. Pass a second hash as `check`
    if false positives would affect correctness rather than just performance.
    """
    entries = np.zeros(len(key), _ENTRY_DTYPE)
    entries["key"], entries["check"], entries["doc_id"], entries["tag"] = (
        key,
        check,
        doc_id,
        tag,
    )
    return entries


def find_all_repeats(texts: DataFrame, source: EntrySource) -> DataFrame:
    """Return `key`, `doc_id` and `tag` for all duplicate entries, including first occurrences."""
    return _find_repeats(texts, source, include_first=True)


def find_later_repeats(texts: DataFrame, source: EntrySource) -> DataFrame:
    """Like `find_all_repeats`, but exclude each first occurrence by `doc_id`, then `tag`."""
    return _find_repeats(texts, source, include_first=False)


def _shard_count(texts: DataFrame) -> int:
    """Return a shard count that keeps all tasks busy and bounds shard size at any parallelism."""
    min_shards = _SHARDS_PER_TASK * get_shuffle_partitions(texts.sparkSession)
    return max(min_shards, stored_bytes(texts) // _SHARD_BYTES)


def _find_repeats(
    texts: DataFrame, source: EntrySource, include_first: bool
) -> DataFrame:
    num_shards = _shard_count(texts)

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(map(source, slice_batches(batches))):
            chunk["key"] %= np.uint64(num_shards << 32)
            is_duplicate, is_later_duplicate = _mark_duplicates(chunk)
            chunk["found"] = is_duplicate if include_first else is_later_duplicate
            shard = chunk["key"] >> 32
            shard[is_later_duplicate] = (
                mix(chunk["doc_id"][is_later_duplicate]) % num_shards
            )
            yield _pack_by_shard(chunk, shard.astype(np.min_scalar_type(num_shards)))

    def find_shard_duplicates(shard_table: pa.Table) -> pa.Table:
        release_memory()
        chunk = _unpack(shard_table["pack"].to_pylist())
        is_duplicate, is_later_duplicate = _mark_duplicates(chunk)
        duplicates = chunk[
            chunk["found"] | (is_duplicate if include_first else is_later_duplicate)
        ]
        dtypes = {"key": np.int64, "doc_id": np.int64, "tag": np.int32}
        return pa.table(
            {name: duplicates[name].astype(dtype) for name, dtype in dtypes.items()}
        )

    # Shard assignment depends on chunk contents, so sort to keep task retries deterministic.
    packed = map_batches(
        texts.sortWithinPartitions("doc_id"), shard_entries, "shard int, pack binary"
    )
    return packed.groupBy("shard").applyInArrow(
        find_shard_duplicates, "key long, doc_id long, tag int"
    )


def _mark_duplicates(chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all duplicate entries, and duplicates after the first occurrence."""
    keys = np.ascontiguousarray(chunk["key"])
    key_order = np.argsort(keys)
    candidates = key_order[_in_longer_run(run_start_mask(keys[key_order]))]
    columns = [chunk[name][candidates] for name in ("key", "check", "doc_id", "tag")]
    order = np.lexsort(columns[::-1])
    is_first = run_start_mask(columns[0][order], columns[1][order])
    is_duplicate, is_later_duplicate = np.zeros((2, len(chunk)), bool)
    is_duplicate[candidates[order]] = _in_longer_run(is_first)
    is_later_duplicate[candidates[order]] = ~is_first
    return is_duplicate, is_later_duplicate


def _in_longer_run(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


def _iter_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= _PACKED_AT_ONCE:
            chunk = np.concatenate(buffer)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer)


def _pack_by_shard(chunk: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """Serialise entries into one blob per shard, transposing the bytes for better compression."""
    order = np.argsort(shard, kind="stable")
    rows = (
        chunk.view(np.uint8)
        .reshape(len(chunk), _ENTRY_DTYPE.itemsize)
        .take(order, axis=0)
    )
    shard_starts = np.flatnonzero(run_start_mask(shard[order]))
    blobs = [
        rows[start:stop].T.tobytes()
        for start, stop in pairwise([*shard_starts, len(rows)])
    ]
    return pa.record_batch(
        {
            "shard": shard[order[shard_starts]].astype(np.int32),
            "pack": pa.array(blobs, pa.binary()),
        }
    )


def _unpack(blobs: list[bytes]) -> np.ndarray:
    rows = [
        np.frombuffer(blob, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1).T.copy()
        for blob in blobs
    ]
    return np.concatenate(rows).view(_ENTRY_DTYPE).ravel()
