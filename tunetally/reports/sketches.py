"""Approximate reports built on compact, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.aggregates import distinct_sketch
from tunetally.functions.times import week_start
from tunetally.operators.catalog import get_track_genres
from tunetally.operators.joins import lookup_join
from tunetally.operators.kpis import DAY_GENRE, with_day
from tunetally.operators.plays import select_non_null
from tunetally.reports.genres import period_start, with_genre_totals

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Enough counters to keep the error in a track's count below 0.05% of total plays.
MAX_TRACK_COUNTERS = 6_000
# Merge per-task sketches into this many groups first, so no single task receives them all.
_MERGE_GROUPS = 256


def build_audience_sketches(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Build one bounded-size HyperLogLog `audience` sketch per day and genre."""
    valid_listens = listens.filter(
        F.col("user_id").isNotNull() & F.col("listen_time").isNotNull()
    )
    return (
        with_day(lookup_join(valid_listens, get_track_genres(songs), "track_id"))
        .groupBy(*DAY_GENRE)
        .agg(distinct_sketch("user_id").alias("audience"))
    )


def listener_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time listeners, by genre and overall, from daily sketches."""
    period_sketches = (
        with_genre_totals(sketches)
        .withColumn("grain", F.explode(F.lit(["week", "month", "all"])))
        .withColumn("period_start", period_start(F.col("day")))
    )
    return period_sketches.groupBy(
        "grain", "period_start", "all_genres", "track_genre"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("approx_listeners"))


def listen_time_quantiles(enriched_listens: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 daily listening time per listener for each genre."""
    percentiles = (50, 90, 99)
    valid_listens = enriched_listens.filter(
        F.col("user_id").isNotNull()
        & F.col("listen_time").isNotNull()
        & F.col("duration_ms").isNotNull()
    )
    quantiles = F.percentile_approx(
        "time", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_day(valid_listens)
        .groupBy(*DAY_GENRE, "user_id")
        .agg(F.sum("duration_ms").alias("time"))
        .groupBy("track_genre")
        .agg(
            F.count("*").alias("listener_days"),
            *[
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def heavy_hitter_tracks(listens: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find tracks with at least `min_share` of weekly plays in one pass, shuffling only sketches.

    The threshold is `min_share` minus the sketch's maximum error, so there are no false negatives.
    """
    threshold = min_share - 0.0005
    if threshold <= 0.0005:
        raise ValueError("The counters can't resolve a share of 0.1% or less")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "track_id", F.lit(MAX_TRACK_COUNTERS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "counters", F.lit(MAX_TRACK_COUNTERS)
    )
    top_tracks = F.call_function(
        "approx_top_k_estimate", "counters", F.lit(math.ceil(2 / threshold))
    )
    return (
        select_non_null(listens, "track_id", "listen_time")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(week_start().alias("week_start"), "merge_group")
        .agg(F.count("*").alias("plays"), partial_sketch.alias("counters"))
        .groupBy("week_start")
        .agg(F.sum("plays").alias("week_plays"), merged_sketch.alias("counters"))
        .select(
            "week_start",
            "week_plays",
            F.inline(top_tracks).alias("track_id", "approx_plays"),
        )
        .filter(F.col("approx_plays") >= threshold * F.col("week_plays"))
        .select("week_start", "track_id", "week_plays", "approx_plays")
    )
