"""Plain Parquet tables with incremental, partition-level updates.

Updates are idempotent and only read and rewrite the affected partitions. Each table supports one
writer at a time. Only partition-level values are collected to the driver, so use a low-cardinality
partition column, such as the day.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetally.operators.joins import join_null_safe
from tunetally.operators.ranking import get_latest_records
from tunetally.schemas import LONG, STRING, schema
from tunetally.session import side_by_side
from tunetally.sizing import has_broadcastable_inputs
from tunetally.sources import paths
from tunetally.sources.tables import empty_table, read_table, write_table

# A partition value as it appears in the directory name, or None for the null partition.
PartitionValue = str | None

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Compaction thresholds, in batch directories per log partition. Above the first, compact if that
# rewrites at most 5x the bytes added since the last compaction. Above the second, always compact.
_FEW_FOLDERS, _MANY_FOLDERS = 16, 256
# Up to this many partitions, each task may write one file per partition instead of shuffling.
_PARTITION_COUNT_THRESHOLD = 128
_COMPRESSION = "zstd"


def count_partition_rows(
    df: DataFrame, partition_col: str = "day"
) -> dict[PartitionValue, int]:
    """Return the row count for each value of a partition column."""
    counts_df = (
        df.groupBy(partition_col)
        .count()
        .select(F.col(partition_col).cast(STRING), "count")
    )
    return dict(counts_df.collect())


def has_many_partitions(df: DataFrame, partition_col: str = "day") -> bool:
    """Return whether writing `df` without repartitioning would create too many small files."""
    return len(count_partition_rows(df, partition_col)) > _PARTITION_COUNT_THRESHOLD


def repartition_by_file_counts(
    df: DataFrame,
    partition_col: str,
    file_counts: dict[PartitionValue, int],
    draw: Column,
) -> DataFrame:
    """Repartition into `file_counts[value]` dedicated tasks per value, salted by the hash `draw`."""
    *offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    task_ranges = {
        value or "": [offset, n]
        for (value, n), offset in zip(file_counts.items(), offsets)
    }
    value = F.coalesce(F.col(partition_col).cast(STRING), F.lit(""))
    task_range = F.from_json(F.lit(json.dumps(task_ranges)), "MAP<STRING, ARRAY<INT>>")[
        value
    ]
    return df.repartitionById(num_tasks, task_range[0] + F.pmod(draw, task_range[1]))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with one directory per value of the `partition` column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "day"

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that was never written is empty."""
        partition_paths = _list_partition_paths(
            self.spark, self.path, self.partition, partitions
        )
        return _read(self.spark, self.path, self.schema, partition_paths)

    def is_new(self) -> bool:
        """Return whether no data was ever written or staged, so there is nothing to merge with."""
        has_partitions = _list_partition_paths(
            self.spark, self.path, self.partition, None
        )
        return not has_partitions and not paths.exists(self.spark, self._staging)

    def files(self) -> DataFrame:
        """Return the partition value and `length` of each data file, using only the listing."""
        file_schema = schema(StructType([self.schema[self.partition]]), length=LONG)
        if not _list_partition_paths(self.spark, self.path, self.partition, None):
            return empty_table(self.spark, file_schema)
        files_df = self.spark.read.load(self.path, "binaryFile")
        return files_df.select(
            *(F.col(field.name).cast(field.dataType) for field in file_schema)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `partitions`.

        With `gather=False`, large inputs are not shuffled: each task writes a file per partition.
        """
        _overwrite_partitions(
            df.select(*self.schema.names), self.path, [self.partition], gather=gather
        )
        if requested := set(partitions):
            self._clear(requested - count_partition_rows(df, self.partition).keys())

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version: Sequence[str] = ()
    ) -> int:
        """Upsert `df` by `keys` and return the number of input rows.

        Key matching is null-safe, and the keys must determine the partition. With `version`
        columns, the highest version of each key is retained regardless of arrival order.
        """

        def merge(existing_df: DataFrame) -> DataFrame:
            incoming_df = df.select(
                *existing_df.columns, F.lit(True).alias("_incoming")
            )
            combined_df = existing_df.withColumn("_incoming", F.lit(False)).unionByName(
                incoming_df
            )
            return get_latest_records(combined_df, keys, [*version, "_incoming"]).drop(
                "_incoming"
            )

        return self.rewrite(df, merge)

    def replace_groups(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Replace all existing rows for each key in `df` and return the number of input rows."""

        def merge(existing_df: DataFrame) -> DataFrame:
            unmatched_df = join_null_safe(
                existing_df, df.select(*keys).distinct(), keys, "left_anti"
            )
            return unmatched_df.unionByName(df.select(*existing_df.columns))

        return self.rewrite(df, merge)

    def rewrite(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Overwrite the partitions affected by `changes_df` with `merge_fn(existing rows)`.

        The new content is fully staged first. Swapping a partition directory is not atomic, so a
        crash midway would otherwise lose its existing rows; the next rewrite completes the swap.
        Returns the number of rows in `changes_df`.
        """
        self.finish_rewrite()
        change_counts = count_partition_rows(changes_df, self.partition)
        partition_paths = _list_partition_paths(
            self.spark, self.path, self.partition, change_counts
        )
        merged_df = merge_fn(_read(self.spark, self.path, self.schema, partition_paths))
        if partition_paths:
            self._stage(merged_df)
            paths.set_flag(self.spark, f"{self._staging}/pending", True)
            self.finish_rewrite()
        elif change_counts:
            self.replace_partitions(merged_df)
        return sum(change_counts.values())

    def thin_out(
        self,
        partitions: Iterable[PartitionValue],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with `filter_fn(existing rows)`, which may be empty.

        Rows are staged as in `rewrite`. They are already partitioned, so no shuffle is needed.
        """
        self.finish_rewrite()
        if requested := set(partitions):
            self._stage(filter_fn(self.read(requested)))
            paths.set_flag(self.spark, f"{self._staging}/pending", True)
            self.replace_partitions(self._staged(), requested, gather=False)
            paths.set_flag(self.spark, f"{self._staging}/pending", False)

    def rearrange(self, file_counts: dict[PartitionValue, int]) -> None:
        """Rewrite each given partition into its target number of files, preserving its rows.

        A staged copy is first verified against the existing rows and is used for crash recovery.
        Large tables are compacted with one job per partition, which avoids a shuffle.
        """

        def compact_partition(value: PartitionValue) -> None:
            df = staging_table.read([value])
            num_files = file_counts[value]
            can_coalesce = (
                df.rdd.getNumPartitions() >= num_files
                and len(df.inputFiles()) >= num_files
            )
            compacted_df = (
                df.coalesce(num_files) if can_coalesce else df.repartition(num_files)
            )
            _write_partitions(compacted_df, self.path, [self.partition])

        self.finish_rewrite()
        existing_df = self.read(file_counts)
        staging_table = replace(self, path=f"{self._staging}/rows")
        is_small = has_broadcastable_inputs(existing_df)
        self._stage(existing_df, [] if is_small else [self.partition])
        staged_df = self._staged().select(*self.schema.names)
        if _compute_checksums(existing_df, self.partition) != _compute_checksums(
            staged_df, self.partition
        ):
            raise OSError(
                f"The copy of {self.path} differs from its rows; nothing was replaced"
            )
        paths.set_flag(self.spark, f"{self._staging}/pending", True)
        if is_small:
            salt = F.hash("_metadata.file_path", "_metadata.row_index")
            repartitioned_df = repartition_by_file_counts(
                self._staged(), self.partition, file_counts, salt
            )
            _write_partitions(repartitioned_df, self.path, [self.partition])
        else:
            side_by_side(self.spark, compact_partition, file_counts)
        paths.set_flag(self.spark, f"{self._staging}/pending", False)

    def finish_rewrite(self) -> None:
        """Commit the staged rows if a rewrite is pending."""
        if paths.flag_is_set(self.spark, f"{self._staging}/pending"):
            self.replace_partitions(self._staged())
            paths.set_flag(self.spark, f"{self._staging}/pending", False)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    def _stage(self, df: DataFrame, folders: Sequence[str] = ()) -> None:
        df.write.parquet(
            f"{self._staging}/rows", "overwrite", list(folders), _COMPRESSION
        )

    def _staged(self) -> DataFrame:
        return read_table(self.spark, f"{self._staging}/rows", self.schema, "parquet")

    def _clear(self, partitions: Iterable[PartitionValue]) -> None:
        empty_df = empty_table(self.spark, self.schema).drop(self.partition)
        for value in partitions:
            write_table(
                empty_df, f"{self.path}/{_folder(self.partition, value)}", "parquet"
            )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by the `partition` column and batch ID.

    Appending a batch again overwrites it, so retries and replays are idempotent. Files are sorted
    by `order`. The optional `merge` function aggregates rows during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "day"
    order: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    def append(self, df: DataFrame, batch: int, gather: bool = True) -> None:
        """Append a batch. With `gather=False`, large inputs are written per task, unshuffled."""
        self._finish_rewrite()
        batch_df = df.select(*self.schema.names, F.lit(batch).cast(LONG).alias("batch"))
        _overwrite_partitions(
            batch_df, self.path, [self.partition, "batch"], self.order, gather
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole log or the given partitions, including the `batch` column."""
        if not (pending := self._swapping()):
            return self._stored(partitions)
        requested = (
            {*self.partitions(), *pending} if partitions is None else set(partitions)
        )
        staged_paths = _list_partition_paths(
            self.spark, self._staged, self.partition, requested & pending
        )
        staged_df = _read(self.spark, self._staged, self._numbered, staged_paths)
        return staged_df.union(self._stored(requested - pending))

    def read_batch(self, batch: int) -> DataFrame:
        return self.read(self.partitions_of(batch)).filter(F.col("batch") == batch)

    def partitions(self) -> list[PartitionValue]:
        return self._values(paths.list_child_names(self.spark, self.path))

    def partitions_of(self, batch: int) -> list[PartitionValue]:
        """Return the partitions that contain a batch, using only directory names."""
        return self._values(
            paths.find_subfolders_containing(self.spark, self.path, f"batch={batch}")
        )

    def compact(self, partitions: Iterable[PartitionValue], before: int) -> None:
        """In fragmented partitions, compact all batches with an ID below `before` into one.

        Those batches must be final: none of them may be appended again.
        """

        def compact_batches(df: DataFrame) -> DataFrame:
            finalized_df = df.filter(F.col("batch") < before).drop("batch")
            finalized_df = self.merge(finalized_df) if self.merge else finalized_df
            compacted_df = finalized_df.withColumn("batch", F.lit(before - 1))
            return df.filter(F.col("batch") >= before).unionByName(compacted_df)

        self._finish_rewrite()
        self.rewrite(list(filter(self._is_fragmented, partitions)), compact_batches)

    def rewrite(
        self,
        partitions: Sequence[PartitionValue],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with `transform_fn(existing rows)`, fully staged first."""
        self._finish_rewrite()
        if partitions:
            df = _repartition_for_write(
                transform_fn(self._stored(partitions)),
                [self.partition, "batch"],
                self.order,
            )
            _write_partitions(df, self._staged, [self.partition, "batch"], "static")
            paths.write_marker(self.spark, self._note, json.dumps(partitions))
            self._finish_rewrite()

    @property
    def _numbered(self) -> StructType:
        return schema(self.schema, batch=LONG)

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staging/rows"

    @property
    def _note(self) -> str:
        return f"{self.path}/_staging/pending"

    def _stored(self, partitions: Iterable[PartitionValue] | None) -> DataFrame:
        partition_paths = _list_partition_paths(
            self.spark, self.path, self.partition, partitions
        )
        return _read(self.spark, self.path, self._numbered, partition_paths)

    def _swapping(self) -> set[PartitionValue]:
        """Return the partitions whose staged rows are not yet marked as committed."""
        return set(json.loads(paths.read_marker(self.spark, self._note) or "[]"))

    def _finish_rewrite(self) -> None:
        def commit_partition(value: PartitionValue) -> None:
            staged_paths = _list_partition_paths(
                self.spark, self._staged, self.partition, [value]
            )
            df = _read(self.spark, self._staged, self._numbered, staged_paths).drop(
                self.partition
            )
            partition_path = f"{self.path}/{_folder(self.partition, value)}"
            _write_partitions(
                df.sortWithinPartitions("batch", *self.order),
                partition_path,
                ["batch"],
                "static",
            )

        if pending := self._swapping():
            side_by_side(self.spark, commit_partition, pending)
            paths.write_marker(self.spark, self._note, "")

    def _is_fragmented(self, value: PartitionValue) -> bool:
        partition_path = f"{self.path}/{_folder(self.partition, value)}"
        names = paths.list_child_names(self.spark, partition_path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        if len(batch_ids) <= _FEW_FOLDERS:
            return False
        compacted_bytes = paths.stored_bytes(
            self.spark, f"{partition_path}/batch={min(batch_ids)}"
        )
        added_bytes = paths.stored_bytes(self.spark, partition_path) - compacted_bytes
        return compacted_bytes <= 4 * added_bytes or len(batch_ids) > _MANY_FOLDERS

    def _values(self, names: Iterable[str]) -> list[PartitionValue]:
        prefix = f"{self.partition}="
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [None if value == _NULL_PARTITION_NAME else value for value in values]


def _compute_checksums(df: DataFrame, partition: str) -> set[tuple]:
    """Return each partition's row count and an order-independent sum of its row hashes."""
    row_hash = F.xxhash64(*(F.isnull(name) for name in df.columns), *df.columns)
    checksums_df = df.groupBy(partition).agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    )
    return set(
        checksums_df.withColumn(partition, F.col(partition).cast(STRING)).collect()
    )


def _folder(partition: str, value: PartitionValue) -> str:
    return f"{partition}={_NULL_PARTITION_NAME if value is None else value}"


def _list_partition_paths(
    spark: SparkSession,
    path: str,
    partition: str,
    values: Iterable[PartitionValue] | None,
) -> list[str]:
    existing_dirs = {
        name
        for name in paths.list_child_names(spark, path)
        if name.startswith(f"{partition}=")
    }
    if values is None:
        return [path] if existing_dirs else []
    requested_dirs = {_folder(partition, value) for value in values}
    return [f"{path}/{name}" for name in sorted(requested_dirs & existing_dirs)]


def _read(
    spark: SparkSession, path: str, columns: StructType, folders: list[str]
) -> DataFrame:
    if not folders:
        return empty_table(spark, columns)
    reader = spark.read.schema(columns).option("basePath", path)
    return reader.parquet(*folders).select(*columns.names)


def _overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    order: Sequence[str] = (),
    gather: bool = True,
) -> None:
    _write_partitions(
        _repartition_for_write(df, partition_cols, order, gather), path, partition_cols
    )


def _repartition_for_write(
    df: DataFrame, partition_cols: list[str], order: Sequence[str], gather: bool = True
) -> DataFrame:
    """Repartition so that small partitions get one file and large ones are split across tasks.

    The rebalance hint does both, but would make a single task write every file of a small input.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition = partition_cols[0]
    if has_broadcastable_inputs(df):
        df = df.repartition(parallelism, partition)
    elif gather:
        df = df.hint("rebalance", partition)
    return df.sortWithinPartitions(*partition_cols, *order) if order else df


def _write_partitions(
    df: DataFrame, path: str, partition_cols: list[str], mode: str = "dynamic"
) -> None:
    """Write partitioned Parquet. Only large writes justify a stronger codec than the session's."""
    codec = None if has_broadcastable_inputs(df) else _COMPRESSION
    writer = df.write.option("partitionOverwriteMode", mode)
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_cols, compression=codec
    )
