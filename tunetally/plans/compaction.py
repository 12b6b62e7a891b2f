"""Compact the small files that repeated loads leave in a table, without changing its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import day_of
from tunetally.operators.joins import join_null_safe
from tunetally.schemas import STRING
from tunetally.scratch import materialize
from tunetally.sources.partitioned import PartitionValue, PartitionedTable

TARGET_BYTES = 128 << 20


def get_partition_file_stats(table: PartitionedTable) -> DataFrame:
    """Return the number of data `files` and the total `stored_bytes` for each partition."""
    files = table.files()
    return files.groupBy(table.partition).agg(
        F.count("*").alias("files"), F.sum("length").alias("stored_bytes")
    )


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_BYTES
) -> set[PartitionValue]:
    """Rewrite the partitions whose mean file size is under half or over twice the target.

    Merged rows compress better, so a partition is measured again and may need another pass.
    Returns the values of the rewritten partitions.
    """
    table.finish_rewrite()
    target_files, attempted = F.col("stored_bytes") / target_bytes, set()
    while True:
        candidates = get_partition_file_stats(table).filter(
            ~F.col("files").between(F.ceil(target_files / 2), F.ceil(2 * target_files))
        )
        plan = candidates.select(
            F.col(table.partition).cast(STRING), F.ceil(target_files)
        ).collect()
        file_counts = dict(set(map(tuple, plan)) - attempted)
        if not file_counts:
            return {partition for partition, _ in attempted}
        table.rearrange(file_counts)
        attempted |= file_counts.items()


def compact_history(
    history: PartitionedTable, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact the enriched history and return daily metrics with file counts before and after."""
    before = get_partition_file_stats(history).select(
        "day", F.col("files").alias("files_before")
    )
    before = materialize(before, "sizes")
    compact(history, target_bytes)
    daily_metrics = (
        history.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(day_of("arrived_at")).alias("load_count"),
            F.count_distinct("user_id").alias("unique_listeners"),
            F.sum("duration_ms").alias("total_listen_time"),
        )
    )
    after = get_partition_file_stats(history).withColumnRenamed("files", "files_after")
    return join_null_safe(
        join_null_safe(daily_metrics, before, ["day"]), after, ["day"]
    )
