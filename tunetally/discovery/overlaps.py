"""Count shared listeners between tracks without shuffling a row per pair.

Tracks are numbered by ascending audience size and partitioned into blocks. Each pair is assigned to
its less popular track, the *owner*, so popular tracks own very few pairs. Each block receives the
packed lists that contain its tracks, counts their pairs, and emits only the top-k candidates.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.operators.packing import (
    groups,
    pack,
    pack_lists,
    ranges,
    unpack,
    unpack_lists,
)
from tunetally.sizing import get_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_PAIRS = 24_000_000
_PAIRS_PER_CHUNK = 2_000_000
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "masks": pa.bool_(), "packed": pa.list_(pa.binary())}
)
_MESSAGE_SCHEMA = "block INT, masks BOOLEAN, packed ARRAY<BINARY>"


def find_top_overlaps(
    tiles: DataFrame, tracks: DataFrame, estimated_pairs: int, min_shared: int, k: int
) -> DataFrame:
    """Return pairs from `tiles` where `b` is a candidate for the `k` tracks most similar to `a`.

    Each tile pairs the sorted ids `xs` with `ys`, or with each other if `ys` is null, weighted by
    `listeners`, for about `estimated_pairs` pairs in total. `tracks` has each `id`, its `audience`
    size and a bitmask (`mask`) of additional listeners. The result has the shared listener count
    as `shared` and the sum of both audience sizes as `sizes`.
    """
    num_blocks = max(
        get_task_count(tiles.sparkSession), estimated_pairs // _BLOCK_PAIRS
    )
    # Safe to collect: distinct audience sizes sum to at most the listen count, so there are few.
    audience_boundaries = sorted(tracks.groupBy("audience").agg(F.min("id")).collect())
    audiences, first_ids = np.array(audience_boundaries, np.int64).reshape(-1, 2).T

    def emit_list_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_list_messages(batch, num_blocks)

    def emit_mask_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["mask"].flatten().to_numpy().view(np.uint64)
            yield _make_message(0, True, [pack(batch["id"].to_numpy()), pack(words)])

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, shared in _count_shared_listeners(batches, min_shared):
            sizes = sum(
                audiences[first_ids.searchsorted(ids, "right") - 1] for ids in (a, b)
            )
            yield _prune_to_top_k(
                np.r_[a, b], np.r_[b, a], np.tile(sizes, 2), np.tile(shared, 2), k
            )

    def make_pairing(owners_col: str, partners_col: str):
        return F.struct(
            F.col(owners_col).alias("owners"), F.col(partners_col).alias("partners")
        )

    pairings = F.when(F.isnull("ys"), F.array(make_pairing("xs", "xs"))).otherwise(
        F.array(make_pairing("xs", "ys"), make_pairing("ys", "xs"))
    )
    mask_messages = (
        tracks.filter(F.exists("mask", lambda word: word != 0))
        .select("id", "mask")
        .mapInArrow(emit_mask_messages, _MESSAGE_SCHEMA)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    )
    return (
        tiles.select("listeners", F.inline(pairings))
        .mapInArrow(emit_list_messages, _MESSAGE_SCHEMA)
        .unionByName(mask_messages)
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(count_overlaps, "a BIGINT, b BIGINT, sizes BIGINT, shared BIGINT")
    )


def _make_message(block: int, is_mask: bool, packed: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([[block], [is_mask], [packed]], schema=_MESSAGE_ARROW_SCHEMA)


def _build_list_messages(
    pairings: pa.RecordBatch, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield a message per block: its owners in each row and the partners after the first owner."""

    def flatten_column(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = pairings[name].value_lengths().to_numpy()
        rows = np.arange(len(sizes)).repeat(sizes)
        return pairings[name].flatten().to_numpy(), rows, sizes.cumsum()

    (owners, owner_rows, _), (partners, partner_rows, ends) = flatten_column(
        "owners"
    ), flatten_column("partners")
    suffix_starts = np.searchsorted(
        partner_rows << 32 | partners, owner_rows << 32 | owners, "right"
    )
    suffix_sizes, listeners = (
        ends[owner_rows] - suffix_starts,
        pairings["listeners"].to_numpy(),
    )
    owners, owner_rows, suffix_sizes = (
        column[suffix_sizes > 0] for column in (owners, owner_rows, suffix_sizes)
    )
    for block, indices in groups(owners % num_blocks):
        block_rows, first_indices, owner_counts = np.unique(
            owner_rows[indices], return_index=True, return_counts=True
        )
        partner_counts = suffix_sizes[indices[first_indices]]
        packed_partners = pack_lists(
            partners[ranges(ends[block_rows] - partner_counts, partner_counts)],
            partner_counts,
        )
        packed_owners = pack_lists(owners[indices], owner_counts)
        yield _make_message(
            block,
            False,
            [
                *packed_partners,
                *packed_owners,
                pack(suffix_sizes[indices]),
                pack(listeners[block_rows]),
            ],
        )


def _count_shared_listeners(
    messages: Iterator[pa.RecordBatch], min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a block's pairs with at least `min_shared` listeners across lists and bitmasks."""
    list_data, mask_data = [], []
    for message in (row for batch in messages for row in batch.to_pylist()):
        packed = message["packed"]
        if message["masks"]:
            mask_data.append([*map(unpack, packed)])
        else:
            partner_lists = unpack_lists(*packed[:2])
            owner_lists = unpack_lists(*packed[2:4])
            list_data.append([*partner_lists, *owner_lists, *map(unpack, packed[4:])])
    if not list_data:
        return
    list_data = [np.concatenate(parts) for parts in zip(*list_data)]
    if mask_data:
        ids, words = map(np.concatenate, zip(*mask_data))
        masks = words.view(np.uint64).reshape(len(ids), -1)
        mask_index = np.full(ids.max() + 2, -1, np.int32)
        mask_index[ids] = np.arange(len(ids))
    for a, b, shared in _count_pairs_in_chunks(*list_data):
        if mask_data:
            a_idx = mask_index.take(a, mode="clip")
            b_idx = mask_index.take(b, mode="clip")
            both_masked = np.flatnonzero((a_idx >= 0) & (b_idx >= 0))
            shared[both_masked] += np.bitwise_count(
                masks[a_idx[both_masked]] & masks[b_idx[both_masked]]
            ).sum(1, np.int64)
        if (meets_threshold := shared >= min_shared).any():
            yield a[meets_threshold], b[meets_threshold], shared[meets_threshold]


def _count_pairs_in_chunks(
    partners: np.ndarray,
    partner_counts: np.ndarray,
    owners: np.ndarray,
    owner_counts: np.ndarray,
    suffix_sizes: np.ndarray,
    listeners: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs and their listener counts in chunks, never splitting an owner across chunks."""
    order = np.argsort(owners)
    ends = partner_counts.cumsum().repeat(owner_counts)[order]
    listeners = listeners.repeat(owner_counts)[order]
    owners, suffix_sizes = owners[order].astype(np.int64), suffix_sizes[order]

    def encode_pairs(rows: np.ndarray) -> np.ndarray:
        partner_ids = partners[
            ranges(ends[rows] - suffix_sizes[rows], suffix_sizes[rows])
        ]
        return (owners[rows] << 32).repeat(suffix_sizes[rows]) | partner_ids

    for _, rows in groups(
        suffix_sizes.cumsum()[_run_start_indices(owners)] // _PAIRS_PER_CHUNK
    ):
        pairs, shared = np.unique(encode_pairs(rows), return_counts=True)
        multi_listener_rows = rows[listeners[rows] > 1]
        extra_listeners = (listeners[multi_listener_rows] - 1).repeat(
            suffix_sizes[multi_listener_rows]
        )
        np.add.at(
            shared,
            pairs.searchsorted(encode_pairs(multi_listener_rows)),
            extra_listeners,
        )
        yield pairs >> 32, pairs & 0xFFFFFFFF, shared


def _prune_to_top_k(
    a: np.ndarray, b: np.ndarray, sizes: np.ndarray, shared: np.ndarray, k: int
) -> pa.RecordBatch:
    """Keep each track's top `k` pairs by Jaccard. Ids break ties only for equal audience sizes."""
    jaccard = shared / (sizes - shared)
    order = np.lexsort((b, -jaccard, a))
    track = a[order]
    score = jaccard[order]
    size = sizes[order]
    score_rank = _run_start_indices(track, score) - _run_start_indices(track)
    tie_rank = np.arange(len(order)) - _run_start_indices(track, score, size)
    top_indices = order[score_rank + tie_rank < k]
    return pa.record_batch(
        [c[top_indices] for c in (a, b, sizes, shared)], ["a", "b", "sizes", "shared"]
    )


def _run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive equal rows."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.maximum.accumulate(np.arange(len(columns[0])) * np.r_[False, changes])
