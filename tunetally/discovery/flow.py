"""Block-partitioned PageRank that propagates scores without shuffling a row per edge.

Nodes are hash-partitioned into *blocks*, and the edges from one block to another form a *tile*. In
each iteration, a block sends each of its tiles a *message* with the source scores it needs, and
each tile emits a sum per target. Both sides store the node order, so messages omit the node ids.
"""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tunetally.operators.packing import (
    pack,
    pack_lists,
    starts_of,
    unpack,
    unpack_lists,
)
from tunetally.schemas import BINARY, DOUBLE, INT, LONG, schema
from tunetally.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate target sizes for tiles and blocks, used to choose the number of blocks.
TILE_EDGES = 4_000_000
BLOCK_NODES = 2_000_000

_PACKED_LISTS_TYPE = ArrayType(BINARY)
_TILE_KEY_SCHEMA = schema(sender=INT, receiver=INT)
# For each node in `sources`, `links` holds indices into `targets` and `totals` sums its `weights`.
_TILE_SCHEMA = schema(
    _TILE_KEY_SCHEMA,
    sources=BINARY,
    totals=BINARY,
    targets=BINARY,
    links=_PACKED_LISTS_TYPE,
    weights=BINARY,
)
# `outlets` and `inlets` hold indices into `nodes` for each outgoing and incoming tile.
_BLOCK_SCHEMA = schema(
    block=INT,
    nodes=BINARY,
    totals=BINARY,
    outlets=_PACKED_LISTS_TYPE,
    inlets=_PACKED_LISTS_TYPE,
)
# `stranded` is the score of the sender's dangling nodes, redistributed uniformly to all nodes.
_MESSAGE_SCHEMA = schema(_TILE_KEY_SCHEMA, amounts=BINARY, stranded=DOUBLE)
_SCORE_SCHEMA = schema(node=LONG, score=DOUBLE)


class PageRank:
    """PageRank over materialized `nodes` with non-negative ids and `edges` with integer weights."""

    def __init__(self, nodes: DataFrame, edges: DataFrame, damping: float):
        self._spark = nodes.sparkSession
        count = nodes.count()
        self._width = num_blocks = max(
            round(math.sqrt(self._spark.sparkContext.defaultParallelism)),
            math.ceil(math.sqrt(edges.count() / TILE_EDGES)),
            math.ceil(count / BLOCK_NODES),
        )
        self._settle = partial(_settle, count=count, damping=damping)

        def get_block_id(node_col: str) -> Column:
            return F.pmod(F.xxhash64(node_col), F.lit(num_blocks)).cast(INT)

        def pack_block(block_nodes: pa.Table, endpoints: pa.Table) -> pa.Table:
            return _pack_block(block_nodes, endpoints, num_blocks)

        keyed_edges = edges.withColumns(
            {"sender": get_block_id("source"), "receiver": get_block_id("target")}
        )
        tiles = materialize(
            keyed_edges.groupBy(*_TILE_KEY_SCHEMA.names).applyInArrow(
                _pack_tile, _TILE_SCHEMA
            ),
            "tiles",
        )
        endpoints = tiles.select("sender", "receiver", "sources", "totals").union(
            tiles.select("receiver", "sender", "targets", F.lit(None))
        )
        nodes_by_block = nodes.withColumn("block", get_block_id("node")).groupBy(
            "block"
        )
        blocks = nodes_by_block.cogroup(
            endpoints.toDF("block", "other", "nodes", "totals").groupBy("block")
        )
        self._blocks = materialize(
            blocks.applyInArrow(pack_block, _BLOCK_SCHEMA), "blocks"
        )
        self._tiles = tiles.select(*_TILE_KEY_SCHEMA.names, "links", "weights")

    def even_start(self) -> DataFrame:
        """Return initial messages that give uniform scores by treating all mass as dangling."""
        return (
            self._spark.range(self._width)
            .select(F.lit(0), F.col("id").cast(INT), F.lit(b""), F.lit(1.0))
            .toDF(*_MESSAGE_SCHEMA.names)
        )

    def step(self, messages: DataFrame) -> DataFrame:
        """Apply one iteration to `messages` and return the messages for the next."""
        compute_scores = self._settle

        def scatter(block: pa.Table, received: pa.Table) -> pa.Table:
            return (
                _scatter_scores(block, compute_scores(block, received))
                if block.num_rows
                else _to_arrow_table(_MESSAGE_SCHEMA)
            )

        blocks = self._blocks.drop("nodes").groupBy("block")
        tile_messages = blocks.cogroup(messages.groupBy("receiver")).applyInArrow(
            scatter, _MESSAGE_SCHEMA
        )
        tiles = self._tiles.groupBy(*_TILE_KEY_SCHEMA.names)
        return tiles.cogroup(
            tile_messages.groupBy(*_TILE_KEY_SCHEMA.names)
        ).applyInArrow(_propagate_scores, _MESSAGE_SCHEMA)

    def scores(self, messages: DataFrame) -> DataFrame:
        """Return the `score` of each `node` after aggregating `messages`."""
        compute_scores = self._settle

        def build_score_table(block: pa.Table, received: pa.Table) -> pa.Table:
            if not block.num_rows:
                return _to_arrow_table(_SCORE_SCHEMA)
            nodes = unpack(_first(block, "nodes")).cumsum()
            return pa.table(
                [nodes, compute_scores(block, received)], _SCORE_SCHEMA.names
            )

        blocks = self._blocks.drop("outlets").groupBy("block")
        return blocks.cogroup(messages.groupBy("receiver")).applyInArrow(
            build_score_table, _SCORE_SCHEMA
        )


def _pack_tile(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([("source", "ascending"), ("target", "ascending")])
    sources, out_degrees = np.unique(edges["source"].to_numpy(), return_counts=True)
    targets, target_indices = np.unique(edges["target"].to_numpy(), return_inverse=True)
    weights = edges["weight"].to_numpy()
    totals = np.add.reduceat(weights, starts_of(out_degrees))
    tile_key = [_first(edges, name) for name in _TILE_KEY_SCHEMA.names]
    endpoints = [_delta_encode(sources), pack(totals), _delta_encode(targets)]
    return _to_arrow_table(
        _TILE_SCHEMA,
        [*tile_key, *endpoints, pack_lists(target_indices, out_degrees), pack(weights)],
    )


def _pack_block(
    block_nodes: pa.Table, endpoints: pa.Table, num_blocks: int
) -> pa.Table:
    """Pack a block. Each `endpoints` row holds a tile's sources and `totals`, or its targets."""
    nodes = np.sort(block_nodes["node"].to_numpy())
    totals = np.zeros_like(nodes)
    outgoing = [nodes[:0]] * num_blocks
    incoming = [nodes[:0]] * num_blocks
    for row in endpoints.to_pylist():
        indices = nodes.searchsorted(unpack(row["nodes"]).cumsum())
        if row["totals"] is None:
            incoming[row["other"]] = indices
        else:
            outgoing[row["other"]] = indices
            totals[indices] += unpack(row["totals"])
    routing_tables = [
        pack_lists(
            np.concatenate(index_lists),
            np.array([len(index_list) for index_list in index_lists]),
        )
        for index_lists in (outgoing, incoming)
    ]
    return _to_arrow_table(
        _BLOCK_SCHEMA,
        [
            _first(block_nodes, "block"),
            _delta_encode(nodes),
            pack(totals),
            *routing_tables,
        ],
    )


def _settle(
    block: pa.Table, received: pa.Table, count: int, damping: float
) -> np.ndarray:
    """Compute a block's scores from its `received` messages; `count` is the graph's node count."""
    indices, sizes = unpack_lists(*_first(block, "inlets"))
    offsets, dangling_mass = starts_of(sizes), 0.0
    sums = np.zeros(len(unpack(_first(block, "totals"))))
    for message in received.sort_by("sender").to_batches(1):
        contributions = np.frombuffer(_first(message, "amounts"))
        offset = offsets[_first(message, "sender")]
        sums[indices[offset : offset + len(contributions)]] += contributions
        dangling_mass += _first(message, "stranded")
    return (1 - damping + damping * dangling_mass) / count + damping * sums


def _scatter_scores(block: pa.Table, scores: np.ndarray) -> pa.Table:
    """Build a message for each outgoing tile with its sources' scores per unit of edge weight."""
    indices, sizes = unpack_lists(*_first(block, "outlets"))
    sender = _first(block, "block")
    totals = unpack(_first(block, "totals"))
    unit_scores = scores / np.maximum(totals, 1)
    dangling_mass = scores[totals == 0].sum()
    outgoing = enumerate(np.split(indices, starts_of(sizes)[1:]))
    return _to_arrow_table(
        _MESSAGE_SCHEMA,
        *[
            (sender, receiver, unit_scores[idx].tobytes(), dangling_mass)
            for receiver, idx in outgoing
        ],
    )


def _propagate_scores(tile: pa.Table, offer: pa.Table) -> pa.Table:
    """Sum a tile's contributions per target. An empty tile forwards only the dangling mass."""
    if not tile.num_rows:
        return offer
    target_indices, out_degrees = unpack_lists(*_first(tile, "links"))
    contributions = np.frombuffer(_first(offer, "amounts")).repeat(
        out_degrees
    ) * unpack(_first(tile, "weights"))
    sums = pa.array([np.bincount(target_indices, contributions).tobytes()])
    return offer.set_column(offer.column_names.index("amounts"), "amounts", sums)


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    return pack(np.diff(sorted_values, prepend=0))


def _first(table: pa.Table | pa.RecordBatch, column: str):
    return table[column][0].as_py()


def _to_arrow_table(spark_schema: StructType, *rows) -> pa.Table:
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
