"""Track-level reports: skip rates and next-track transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import whole_millis
from tunetally.operators.catalog import get_track_durations
from tunetally.operators.joins import lookup_join
from tunetally.operators.plays import deduplicate_plays, transitions, with_next_play
from tunetally.operators.ranking import top_k
from tunetally.scratch import materialize


def track_skip_rates(
    listens: DataFrame, songs: DataFrame, skip_ms: int = 30_000
) -> DataFrame:
    """Compute skips and actual listening time per track from the gap to the listener's next play.

    `catalog_ms` matches the KPIs, which count the track's full duration for every play.
    """
    gap = F.col("gap_ms")
    duration = F.col("duration_ms")
    play_gaps = with_next_play(deduplicate_plays(listens)).select(
        "track_id",
        whole_millis(F.col("next_time") - F.col("listen_time")).alias("gap_ms"),
    )
    track_durations = get_track_durations(songs).filter(duration > 0)
    skip_count = F.count_if(gap < F.least(duration, F.lit(skip_ms)))
    return (
        lookup_join(play_gaps, track_durations, "track_id", "inner", profile=listens)
        .groupBy("track_id")
        .agg(
            F.count("*").alias("play_count"),
            skip_count.alias("skip_count"),
            (skip_count / F.count("*")).alias("skip_rate"),
            F.sum(F.least(gap, duration)).alias("heard_ms"),
            F.sum(duration).alias("catalog_ms"),
        )
    )


def next_tracks(listens: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` next tracks for each track, with their transition probabilities."""
    transition_counts = materialize(transitions(listens), "transitions")
    totals = transition_counts.groupBy("track_id").agg(
        F.sum("transition_count").alias("total")
    )
    ranked = top_k(
        transition_counts,
        ["track_id"],
        [F.desc("transition_count"), "next_track_id"],
        k,
    )
    probability = (F.col("transition_count") / F.col("total")).alias("probability")
    return ranked.join(totals, "track_id").select(
        "track_id", "rank", "next_track_id", "transition_count", probability
    )
