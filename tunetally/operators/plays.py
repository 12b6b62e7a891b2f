"""Deduplication and per-listener sequencing of plays.

A *play* is a listen with a non-null user, track and time; duplicate deliveries count once.
A listener's plays are ordered by time and then by track.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.times import epoch_seconds, time_bucket
from tunetally.operators.joins import lookup_join
from tunetally.operators.ranking import with_ordered_ids
from tunetally.schemas import EVENT

# Maximum inactivity gap within a listening session.
SESSION_GAP = timedelta(minutes=30)
# Wide enough that few transitions cross a time bucket boundary.
_TRANSITION_BUCKET_WIDTH = timedelta(hours=6)


def deduplicate_plays(listens: DataFrame) -> DataFrame:
    return select_non_null(listens, *EVENT.names).distinct()


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and drop rows with any null. Filters are pushed down to the Parquet scan."""
    result = df.select(*columns)
    for name in columns:
        result = result.filter(F.col(name).isNotNull())
    return result


def encode_track_ids(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a `track_id` to `node` mapping, and the non-null listens with `node` as `track_id`.

    Node ids sort like the original ids, and are a fraction of their size in every later shuffle.
    """
    plays = select_non_null(listens, *EVENT.names)
    tracks = with_ordered_ids(plays.select("track_id").distinct(), "track_id", "node")
    encoded = lookup_join(plays, tracks, "track_id", "inner").withColumn(
        "track_id", F.col("node")
    )
    return tracks, encoded.select(*EVENT.names)


def with_next_play(
    plays: DataFrame,
    bucket_width: timedelta = timedelta(hours=1),
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Add `next_time` and `next_track_id`; both are null for a listener's last play.

    One shared account can hold a large share of all plays, so they are sorted per listener and
    time bucket to avoid skew. A second, small sort of each bucket's first and last play then links
    the buckets. With `max_gap`, only plays followed by another within that time are returned.
    """
    order_cols = ["listen_time", "track_id"]

    def build_lead_columns(window) -> dict:
        return {
            "next_time": F.lead("listen_time").over(window),
            "next_track_id": F.lead("track_id").over(window),
        }

    bucket_window = Window.partitionBy("user_id", "_slice").orderBy(*order_cols)
    linked = plays.withColumn(
        "_slice", time_bucket("listen_time", bucket_width)
    ).withColumns(
        {
            **build_lead_columns(bucket_window),
            "_opens": F.lag("listen_time").over(bucket_window).isNull(),
        }
    )
    linked = linked.withColumn("_closes", F.col("next_time").isNull())
    is_first = F.col("_opens")
    is_last = F.col("_closes")
    if max_gap is not None:
        width_seconds = int(bucket_width.total_seconds())
        margin_seconds = max_gap.total_seconds() + 1
        offset = F.pmod(epoch_seconds("listen_time"), F.lit(width_seconds))
        is_first = is_first & (offset <= margin_seconds)
        is_last = is_last & (offset >= width_seconds - margin_seconds)
    # Among duplicate plays, the one marked as last in its bucket must sort last.
    user_window = Window.partitionBy("user_id").orderBy(*order_cols, "_closes")
    boundary_plays = linked.filter(is_first | is_last).withColumns(
        build_lead_columns(user_window)
    )
    result = linked.filter("NOT _closes").unionByName(boundary_plays.filter("_closes"))
    if max_gap is not None:
        result = result.filter(F.col("next_time") <= F.col("listen_time") + max_gap)
    return result.drop("_slice", "_opens", "_closes")


def transitions(listens: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count how often `next_track_id` directly followed a different `track_id` within `gap`.

    Duplicate plays sort next to each other and share a track, so no deduplication is needed first.
    """
    play_pairs = with_next_play(
        select_non_null(listens, *EVENT.names), _TRANSITION_BUCKET_WIDTH, gap
    )
    track_changes = play_pairs.filter("next_track_id != track_id")
    return track_changes.groupBy("track_id", "next_track_id").agg(
        F.count("*").alias("transition_count")
    )
