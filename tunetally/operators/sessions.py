"""Sessionization: a listener's plays are split wherever inactivity exceeds the session gap.

Time is divided into buckets as wide as the gap. Plays in one bucket always share a session, so
they are aggregated into one *span* before sorting. A listener's span count is bounded by the
time range, regardless of how many plays the account has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.times import time_bucket
from tunetally.operators.plays import SESSION_GAP, select_non_null
from tunetally.schemas import EVENT, LONG, STRING, TIMESTAMP, schema

SPANS = schema(
    user_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, play_count=LONG
)


def with_time_buckets(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    return plays.withColumn("slot", time_bucket("listen_time", gap))


def aggregate_bucket_spans(bucketed_plays: DataFrame) -> DataFrame:
    """Aggregate plays into one span per listener and time bucket (`slot`)."""
    return bucketed_plays.groupBy("user_id", "slot").agg(
        F.min("listen_time").alias("session_start"),
        F.max("listen_time").alias("session_end"),
        F.count("*").alias("play_count"),
    )


def with_session_numbers(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add a 1-based `session_no`, shared by spans that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("session_start") <= max_previous_end + gap, 0
    ).otherwise(1)
    flagged = spans.withColumn("session_no", is_new_session)
    return flagged.withColumn("session_no", F.sum("session_no").over(user_window))


def listening_sessions(
    listens: DataFrame, gap: timedelta = SESSION_GAP, plays_per_task: int = 1_000_000
) -> DataFrame:
    """Return one row per listener and session, with time bounds, first and last track, and counts.

    A session's distinct tracks are counted in one task. An always-active account has one unbounded
    session, so sessions with more than `plays_per_task` plays are sharded by track.
    """
    session_keys = ["user_id", "session_no"]
    # Duplicates don't affect session bounds, so compute those before the deduplication shuffle.
    bucketed_plays = with_time_buckets(select_non_null(listens, *EVENT.names), gap)
    session_size = F.sum("play_count").over(Window.partitionBy(*session_keys))
    session_buckets = with_session_numbers(
        aggregate_bucket_spans(bucketed_plays), gap
    ).select(
        *session_keys, "slot", F.ceil(session_size / plays_per_task).alias("shards")
    )
    play = F.struct("listen_time", "track_id")
    shard_stats = (
        bucketed_plays.distinct()
        .join(session_buckets, ["user_id", "slot"])
        .withColumn("shard", F.pmod(F.xxhash64("track_id"), "shards"))
        .repartition(*session_keys, "shard")
        .groupBy(*session_keys, "shard")
        .agg(
            F.min(play).alias("first"),
            F.max(play).alias("last"),
            F.count("*").alias("plays"),
            F.count_distinct("track_id").alias("tracks"),
        )
    )
    sessions = shard_stats.groupBy(*session_keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("plays").alias("play_count"),
        F.sum("tracks").alias("track_count"),
    )
    return sessions.select(
        *session_keys,
        F.col("first.listen_time").alias("session_start"),
        F.col("last.listen_time").alias("session_end"),
        F.col("first.track_id").alias("first_track"),
        F.col("last.track_id").alias("last_track"),
        "play_count",
        "track_count",
    )
