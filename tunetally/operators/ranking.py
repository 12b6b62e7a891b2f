"""Ranking within groups of any size. No task ever has to hold a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.operators.joins import join_null_safe
from tunetally.scratch import materialize
from tunetally.sizing import materialize_for_size_stats


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark turns the filter into a limit on both sides of the shuffle, so each task emits at most
    `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by `version_cols`."""
    return top_k(df, keys, [F.desc(column) for column in version_cols], 1, "_age").drop(
        "_age"
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based bigint row number per group, or over the whole table if `group_cols` is empty.

    A window would sort each group in one task. This uses a range-partitioned sort instead, numbers
    the rows in each partition, and offsets them by the group's row count in earlier partitions.
    """
    ordered = df.orderBy(*group_cols, *order).withColumns(
        {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    ordered = materialize(ordered, "ordered")
    partition_stats = ordered.groupBy(*group_cols, "_range").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_size")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offset = cumulative_count - F.col("_size") - F.col("_first") + 1
    offsets = materialize_for_size_stats(
        partition_stats.select(*group_cols, "_range", offset.alias("_shift"))
    )
    return join_null_safe(ordered, offsets, [*group_cols, "_range"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(rank_col)
    )


def with_ordered_ids(df: DataFrame, key: str | list[str], id_col: str) -> DataFrame:
    """Add a compact bigint id that sorts like the unique `key`, materialized to keep it stable."""
    return materialize(
        df.orderBy(key).withColumn(id_col, F.monotonically_increasing_id()), "ids"
    )
