"""Utilities for processing text in Arrow batches sized to limit per-task memory usage."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_SIZE = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_size: int = SLICE_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `slice_size` bytes or list elements, without splitting any row."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
            // slice_size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` with memory safeguards for long texts.

    Several copies of each batch are held off-heap, so this sets a session-level limit on bytes per
    batch unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_SIZE)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, and the Arrow and NumPy allocators would each hold peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    column: str = "text",
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to each slice of `df` produced by `slice_batches`."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, column, slice_size)),
        schema,
    )


def with_computed_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    data_type: DataType,
    func: Callable[[pa.Array], pa.Array],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace `output_col` with the result of applying `func` to `input_col`."""
    passthrough_indices = [
        i for i, column in enumerate(df.columns) if column.lower() != output_col.lower()
    ]
    # Rename columns to their positions, since `mapInArrow` doesn't support all column names.
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    input_alias = str(df.columns.index(input_col))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(passthrough_indices).append_column(
            output_col, func(batch.column(input_alias))
        )

    schema = StructType(
        [
            *(positional_df.schema[i] for i in passthrough_indices),
            StructField(output_col, data_type),
        ]
    )
    computed = map_slices(positional_df, compute, schema, input_alias, slice_size)
    return computed.toDF(*(df.columns[i] for i in passthrough_indices), output_col)


def as_strings(values: pa.Array) -> list[str]:
    """Decode values to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    contents = values.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [content.decode(errors="replace") for content in contents]


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's boundary offsets in the flattened array, treating nulls as empty."""
    return counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in that group, given the group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of identical rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts
