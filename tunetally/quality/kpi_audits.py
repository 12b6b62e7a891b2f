"""Audits of the published KPIs: duplicates, restatements, revisions, serving drift and anomalies."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.times import day_of
from tunetally.operators.activity import explode_trailing_windows
from tunetally.operators.enrichment import enrich, prune_users_for_counting
from tunetally.operators.joins import join_null_safe, lookup_join
from tunetally.operators.kpis import (
    CHART_LENGTH,
    DAY_GENRE,
    genre_stats,
    sum_plays,
    genre_stats_from_partials,
    top_songs_from_partials,
    pre_aggregate,
    with_day,
)
from tunetally.schemas import DOUBLE, EVENT, LONG
from tunetally.scratch import materialize
from tunetally.sizing import repartition_by_keys


def deduplicated_genre_stats(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute genre statistics with each event counted once per genre, despite duplicates in either input."""
    events = listens.select(*EVENT.names).distinct()
    max_duration = F.max("duration_ms").alias("duration_ms")
    durations = songs.groupBy("track_id", "track_genre").agg(max_duration)
    return genre_stats(lookup_join(events, durations, "track_id", profile=listens))


def restated_genre_stats(
    listens: DataFrame, old_songs: DataFrame, new_songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return old and new statistics for the days and genres that differ between two catalogues."""
    count_cols = ["listen_count", "unique_listeners"]
    measures = [*count_cols, "total_listen_time"]
    catalogs = {"old": old_songs, "new": new_songs}
    users = prune_users_for_counting(users)
    old_stats, new_stats = (
        genre_stats(enrich(listens, songs, users)).select(
            *DAY_GENRE,
            *[F.col(measure).alias(f"{version}_{measure}") for measure in measures],
        )
        for version, songs in catalogs.items()
    )
    change_conditions = [
        ~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in measures
    ]
    return (
        join_null_safe(old_stats, new_stats, DAY_GENRE, "full")
        .fillna(
            0, [f"{version}_{column}" for column in count_cols for version in catalogs]
        )
        .filter(reduce(or_, change_conditions))
        .select(
            *DAY_GENRE,
            *[f"{version}_{measure}" for measure in measures for version in catalogs],
        )
    )


def genre_stats_revisions(enriched: DataFrame) -> DataFrame:
    """Compute plays and exact unique listeners per day and genre as of each arrival date."""
    first_arrival = F.min("as_of").over(Window.partitionBy(*DAY_GENRE, "user_id"))
    increments = (
        with_day(enriched)
        .groupBy(*DAY_GENRE, "user_id", day_of("arrived_at").alias("as_of"))
        .count()
        .withColumn(
            "is_new", F.col("user_id").isNotNull() & (F.col("as_of") == first_arrival)
        )
        .groupBy(*DAY_GENRE, "as_of")
        .agg(
            F.sum("count").alias("added_listens"),
            F.count_if("is_new").alias("added_listeners"),
        )
    )
    cumulative_window = Window.partitionBy(*DAY_GENRE).orderBy("as_of")
    return increments.select(
        *DAY_GENRE,
        "as_of",
        F.row_number().over(cumulative_window).alias("revision"),
        "added_listens",
        F.sum("added_listens").over(cumulative_window).alias("listen_count"),
        F.sum("added_listeners").over(cumulative_window).alias("unique_listeners"),
    )


def compute_serving_drift(enriched: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Compare last-file-wins serving values with the true KPIs per day and genre.

    Each file writes consecutive ranks starting at 1, so the stale ranks are those between the
    length of the last file's chart and the length of the longest chart.
    """
    partials = materialize(pre_aggregate(enriched, ["file_no"]), "tallies")
    by_file = repartition_by_keys(partials, "file_no", *DAY_GENRE, like=enriched)
    served_stats = (
        genre_stats_from_partials(by_file, ["file_no"])
        .groupBy(*DAY_GENRE)
        .agg(
            F.count("*").alias("file_count"),
            F.max_by("listen_count", "file_no").alias("served_listen_count"),
            F.max_by("unique_listeners", "file_no").alias("served_listeners"),
        )
    )
    top_song = F.when(F.col("rank") == 1, F.struct("file_no", "track_name"))
    served_charts = (
        top_songs_from_partials(by_file, ["file_no"], k)
        .groupBy(*DAY_GENRE)
        .agg(
            F.max(top_song)["track_name"].alias("served_leader"),
            (F.max("rank") - F.max(F.struct("file_no", "rank"))["rank"]).alias(
                "stale_ranks"
            ),
        )
    )
    by_listener, by_title = (
        repartition_by_keys(partials, *DAY_GENRE, key, like=enriched)
        for key in ("user_id", "track_name")
    )
    true_stats = genre_stats_from_partials(by_listener)
    true_top_songs = top_songs_from_partials(by_title, k=1)
    join_inputs = [true_stats, true_top_songs, served_stats, served_charts]
    return reduce(
        lambda left, right: join_null_safe(left, right, DAY_GENRE), join_inputs
    ).select(
        *DAY_GENRE,
        "file_count",
        "served_listen_count",
        F.col("listen_count").alias("true_listen_count"),
        "served_listeners",
        F.col("unique_listeners").alias("true_listeners"),
        (~F.col("served_leader").eqNullSafe(F.col("track_name"))).alias(
            "top_song_differs"
        ),
        F.col("stale_ranks").cast(LONG),
    )


def detect_genre_day_anomalies(
    plays: DataFrame, baseline_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Compute the z-score of each genre's daily plays against the preceding `baseline_days` days.

    A day is scored only if it and every baseline day have listens. It is an anomaly if it is more
    than `z_threshold` standard deviations from the baseline mean. The comparison uses exact integer
    arithmetic, so floating-point error can't misclassify a day exactly on the threshold.
    """
    daily = materialize(sum_plays(plays), "daily-plays")
    windows = explode_trailing_windows(daily, baseline_days + 1)
    scored_days = (
        windows.groupBy("day")
        .agg(F.count_distinct("age").alias("active_days"))
        .filter(F.col("active_days") > baseline_days)
    )
    current_plays = F.when(F.col("age") == 0, F.col("play_count")).otherwise(0)
    baseline_plays = (
        F.when(F.col("age") > 0, F.col("play_count")).otherwise(0).cast("decimal(15,0)")
    )
    sums = (
        windows.join(scored_days, "day", "left_semi")
        .groupBy(*DAY_GENRE)
        .agg(
            F.sum(current_plays).alias("listen_count"),
            F.sum(baseline_plays).alias("total"),
            F.sum(baseline_plays * baseline_plays).alias("squares"),
        )
    )
    # The deviation is scaled by `baseline_days`, and the variance by `baseline_days` squared.
    scaled_deviation = baseline_days * F.col("listen_count") - F.col("total")
    scaled_variance = baseline_days * F.col("squares") - F.col("total") * F.col("total")
    return sums.select(
        *DAY_GENRE,
        "listen_count",
        (F.col("total").cast(DOUBLE) / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        F.try_divide(scaled_deviation.cast(DOUBLE), F.sqrt(scaled_variance)).alias(
            "z_score"
        ),
        (
            scaled_deviation * scaled_deviation
            > z_threshold * z_threshold * scaled_variance
        ).alias("is_anomaly"),
    )
