"""Daily KPIs: statistics per genre, and each genre's most played songs.

`per` lists additional grouping columns, such as the source file. A null day, genre or title forms
its own group. Songs are identified by title, so tracks that share one are aggregated together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import day_of
from tunetally.operators.enrichment import (
    clean_songs,
    prune_users_for_counting,
    with_users,
)
from tunetally.operators.joins import join_null_safe
from tunetally.operators.ranking import number_rows, top_k
from tunetally.schemas import DATE, DOUBLE, BOOLEAN, INT, LONG, STRING, schema
from tunetally.sizing import estimate_task_count

DAY_GENRE = ["day", "track_genre"]
CHART_LENGTH = 3
# Name of the SQL view that exposes the enriched rows.
ENRICHED_VIEW = "enriched_listens"

PARTIAL_AGGREGATES = schema(
    day=DATE,
    track_genre=STRING,
    user_id=STRING,
    track_name=STRING,
    by_listener=BOOLEAN,
    plays=LONG,
    duration_ms=LONG,
)


def with_day(listens: DataFrame) -> DataFrame:
    return listens.withColumn("day", day_of("listen_time"))


def genre_stats(enriched: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute plays, exact unique listeners and listening time per day and genre.

    Listening time is the sum of the tracks' full catalogue durations, in milliseconds.
    """
    return _aggregate_genre_stats(with_day(enriched), per, F.count("*"))


def song_plays(enriched: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count plays per day, genre and title."""
    by_title = with_day(enriched).groupBy(*per, *DAY_GENRE, "track_name")
    return by_title.agg(F.count("*").alias("play_count"))


def top_songs_per_genre(
    enriched: DataFrame, per: Sequence[str] = (), k: int = CHART_LENGTH
) -> DataFrame:
    """Return the `k` most played titles for each day and genre."""
    return get_top_titles(song_plays(enriched, per), per, k)


def track_plays(listens: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Return the enriched rows aggregated to a `play_count` per day and track version.

    Use this for metrics that don't need listener ids. Listens are aggregated first, so only the
    counts are joined to the song table.
    """
    user_listens = with_day(with_users(listens, prune_users_for_counting(users)))
    counts = user_listens.groupBy("day", "track_id").agg(
        F.count("*").alias("play_count")
    )
    return counts.join(clean_songs(songs), "track_id", "left")


def sum_plays(plays: DataFrame, *group_cols: str) -> DataFrame:
    """Sum play counts by day, genre and `group_cols`."""
    return plays.groupBy(*DAY_GENRE, *group_cols).agg(
        F.sum("play_count").alias("play_count")
    )


def get_top_titles(
    plays: DataFrame, per: Sequence[str] = (), k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top `k` titles for each day and genre, given one `play_count` per title."""
    return top_k(plays, [*per, *DAY_GENRE], _chart_order(), k)


def rank_songs(plays: DataFrame) -> DataFrame:
    """Add every title's `rank` within its day and genre, for groups of any size."""
    ranked = number_rows(plays, DAY_GENRE, _chart_order())
    return ranked.withColumn("rank", F.col("rank").cast(INT))


def with_avg_listen_time(stats: DataFrame) -> DataFrame:
    """Add listening time per listener, rounded half up to five decimals, or 0 without listeners."""
    listeners = F.col("unique_listeners")
    decimal_average = F.col("total_listen_time").cast("decimal(19,0)") / listeners.cast(
        "decimal(19,0)"
    )
    average = F.when(listeners == 0, 0.0).otherwise(
        F.round(decimal_average, 5).cast(DOUBLE)
    )
    return stats.withColumn("avg_listen_time_per_user", average)


def join_chart_with_stats(
    top_songs: DataFrame, stats: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Join each top song to the statistics for its day and genre."""
    keys = [*per, *DAY_GENRE]
    joined = join_null_safe(top_songs, stats, keys)
    return joined.select(
        *keys, "rank", *[c for c in joined.columns if c not in (*keys, "rank")]
    )


def pre_aggregate(enriched: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the per-listener and per-title partial aggregates that the KPIs need, in one pass.

    Unique listeners and ranks aren't additive across batches, but partial aggregates are: KPIs
    computed from a union of partials exactly match those computed from all the source rows.

    Partials `per` file outnumber the rows, so in that case rows are range-partitioned by day first.
    """
    group_cols = [*per, *DAY_GENRE]
    df = with_day(enriched)
    if per:
        num_partitions = estimate_task_count(df)
        partition_args = (
            [num_partitions]
            if num_partitions > df.sparkSession.sparkContext.defaultParallelism
            else []
        )
        df = df.repartitionByRange(*partition_args, "day", *per, "track_genre")
    by_listener = F.col("by_listener")
    return (
        df.withColumn("by_listener", F.explode(F.lit([True, False])))
        .withColumn("user_id", F.when(by_listener, F.col("user_id")))
        .withColumn("track_name", F.when(~by_listener, F.col("track_name")))
        .groupBy(*group_cols, "user_id", "track_name", "by_listener")
        .agg(F.count("*").alias("plays"), F.sum("duration_ms").alias("duration_ms"))
    )


def genre_stats_from_partials(
    partials: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute `genre_stats` from partial aggregates."""
    return _aggregate_genre_stats(partials.filter("by_listener"), per, F.sum("plays"))


def top_songs_from_partials(
    partials: DataFrame, per: Sequence[str] = (), k: int = CHART_LENGTH
) -> DataFrame:
    """`top_songs_per_genre` of the rows behind `tallies`."""
    by_title = partials.filter(~F.col("by_listener")).groupBy(
        *per, *DAY_GENRE, "track_name"
    )
    return get_top_titles(by_title.agg(F.sum("plays").alias("play_count")), per, k)


def _aggregate_genre_stats(
    df: DataFrame, per: Sequence[str], listen_count: Column
) -> DataFrame:
    stats = df.groupBy(*per, *DAY_GENRE).agg(
        listen_count.alias("listen_count"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.sum("duration_ms").alias("total_listen_time"),
    )
    return with_avg_listen_time(stats)


def _chart_order() -> list[Column]:
    """Order by descending play count, breaking ties by title so that results are deterministic."""
    return [F.desc("play_count"), F.asc_nulls_last("track_name")]
