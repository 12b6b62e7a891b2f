"""Listener reports: profiles, active and returning listeners, retention and suspicious accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.aggregates import most_counted
from tunetally.functions.times import day_of, week_start
from tunetally.operators.activity import (
    explode_trailing_windows,
    is_first_in_window,
    with_days_since_last_active,
)
from tunetally.operators.catalog import track_labels, get_track_durations
from tunetally.operators.joins import lookup_join
from tunetally.operators.plays import select_non_null, deduplicate_plays
from tunetally.schemas import EVENT, INT
from tunetally.scratch import materialize
from tunetally.sizing import materialize_for_size_stats

MILLIS_PER_DAY = 86_400_000


def listener_profiles(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Summarise each listener's activity, distinct tracks, listening time and top genre."""
    listener_tracks = (
        deduplicate_plays(listens)
        .groupBy("user_id", "track_id")
        .agg(
            F.count("*").alias("plays"),
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
    )
    listener_tracks = materialize(listener_tracks, "listener-tracks")
    totals = (
        lookup_join(listener_tracks, get_track_durations(songs), "track_id")
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("play_count"),
            F.count("*").alias("track_count"),
            F.min("first_listen").alias("first_listen"),
            F.max("last_listen").alias("last_listen"),
            F.sum(F.col("plays") * F.col("duration_ms")).alias("total_listen_time"),
        )
    )
    top_genres = (
        lookup_join(listener_tracks, track_labels(songs), "track_id", "inner")
        .groupBy("user_id", "track_genre")
        .agg(F.sum("plays").alias("plays"))
        .groupBy("user_id")
        .agg(most_counted("track_genre", "plays").alias("top_genre"))
    )
    active_days = (
        select_non_null(listens, *EVENT.names)
        .groupBy("user_id")
        .agg(F.count_distinct(day_of()).alias("active_days"))
    )
    user_names = users.groupBy("user_id").agg(F.min("user_name").alias("user_name"))
    return (
        totals.join(active_days, "user_id")
        .join(top_genres, "user_id", "left")
        .join(user_names, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            "play_count",
            "active_days",
            "track_count",
            "first_listen",
            "last_listen",
            "total_listen_time",
            "top_genre",
        )
    )


def active_listeners_daily(listens: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active listener counts per day, plus new and returning listeners.

    A listener counts as returning if their previous activity was more than a week earlier.
    """
    window_sizes, days_per_week = (1, 7, 28), 7
    listener_days = select_non_null(listens, "user_id", "listen_time").select(
        "user_id", day_of().alias("day")
    )
    gap_days = F.col("days_away")
    capped_gap = F.when(gap_days > max(window_sizes), max(window_sizes)).otherwise(
        gap_days
    )
    daily = (
        with_days_since_last_active(listener_days.distinct())
        .groupBy("day", capped_gap.alias("days_away"))
        .count()
    )

    def count_listeners_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_current_day = F.col("age") == 0
    return (
        explode_trailing_windows(daily, max(window_sizes))
        .groupBy("day")
        .agg(
            *[
                count_listeners_where(is_first_in_window(days)).alias(f"active_{days}d")
                for days in window_sizes
            ],
            count_listeners_where(is_current_day & gap_days.isNull()).alias(
                "new_listeners"
            ),
            count_listeners_where(is_current_day & (gap_days > days_per_week)).alias(
                "returned_listeners"
            ),
        )
        .filter("active_1d > 0")
    )


def weekly_retention(listens: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by their first active week."""
    listener_weeks = select_non_null(listens, "user_id", "listen_time").select(
        "user_id", week_start().alias("week")
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast(INT)
    cohort_activity = (
        listener_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_listeners"))
    )
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_listeners").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_listeners",
        (F.col("active_listeners") / cohort_size).alias("retention"),
    )


def suspicious_listeners(
    listens: DataFrame, songs: DataFrame, limit_ms: int = MILLIS_PER_DAY
) -> DataFrame:
    """Find users whose daily listening time exceeds `limit_ms`, with their most played track that day.

    Duplicates can only increase a daily total, so a cheap sum that includes them is an upper bound.
    It filters out nearly all users, and only the remaining users' listens need to be deduplicated.
    """
    listens = select_non_null(listens, *EVENT.names)
    durations = get_track_durations(songs)
    candidate_days = (
        lookup_join(listens, durations.filter("duration_ms > 0"), "track_id", "inner")
        .groupBy("user_id", day_of())
        .agg(F.sum("duration_ms").alias("at_most"))
        .filter(F.col("at_most") > limit_ms)
    )
    candidate_users = materialize_for_size_stats(
        candidate_days.select("user_id").distinct()
    )
    candidate_listens = lookup_join(listens, candidate_users, "user_id", "left_semi")
    track_plays = (
        deduplicate_plays(candidate_listens)
        .groupBy("user_id", day_of().alias("day"), "track_id")
        .count()
    )
    return (
        lookup_join(track_plays, durations, "track_id", profile=listens)
        .groupBy("user_id", "day")
        .agg(
            F.sum(F.col("count") * F.col("duration_ms")).alias("total_listen_time"),
            F.sum("count").alias("play_count"),
            F.count("*").alias("track_count"),
            most_counted("track_id", "count").alias("top_track_id"),
            F.max("count").alias("top_track_plays"),
        )
        .filter(F.col("total_listen_time") > limit_ms)
    )
