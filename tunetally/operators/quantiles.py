"""Exact quantiles of large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.times import floor_div
from tunetally.operators.joins import join_null_safe
from tunetally.sizing import materialize_for_size_stats


def compute_exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_width: int = 4096,
) -> DataFrame:
    """Compute each group's named percentiles, as the value at ascending rank ceil(p * n / 100).

    `histogram` has a `count` per group and integer `value_col`; null values are ignored. The band
    of values that contains each target rank is found first, and only that band is then sorted.
    """
    banded = histogram.filter(F.col(value_col).isNotNull()).withColumn(
        "band", floor_div(F.col(value_col), band_width)
    )
    group_window = Window.partitionBy(*group_cols)
    bands = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("band"))
                - F.col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
    )
    rank_in_band = floor_div(F.col("percent") * F.col("total") + 99, 100) - F.col(
        "before"
    )
    target_bands = (
        bands.withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place", rank_in_band)
        .filter(F.col("place").between(1, F.col("size")))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    )
    percentile_aggs = [
        F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        join_null_safe(
            banded, materialize_for_size_stats(target_bands), [*group_cols, "band"]
        )
        .withColumn("reached", cumulative_count)
        .filter("reached >= place")
        .groupBy(*group_cols)
        .agg(*percentile_aggs)
    )
