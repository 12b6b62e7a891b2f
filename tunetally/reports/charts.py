"""Charts of songs, genres, artists and trending tracks, and their rank changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.aggregates import most_counted
from tunetally.functions.times import week_start
from tunetally.operators.catalog import get_track_artists
from tunetally.operators.enrichment import UNKNOWN
from tunetally.operators.joins import join_null_safe, lookup_join
from tunetally.operators.kpis import DAY_GENRE, rank_songs, with_day
from tunetally.operators.plays import select_non_null
from tunetally.operators.ranking import number_rows, top_k
from tunetally.schemas import EVENT, INT
from tunetally.scratch import materialize
from tunetally.sizing import materialize_for_size_stats, repartition_by_keys


def song_daily_stats(enriched: DataFrame) -> DataFrame:
    """Compute every title's plays, listeners, listening time, share and rank per day and genre."""
    title_stats = (
        with_day(enriched)
        .groupBy(*DAY_GENRE, "track_name")
        .agg(
            F.count("*").alias("play_count"),
            F.count_distinct("user_id").alias("unique_listeners"),
            F.sum("duration_ms").alias("total_listen_time"),
        )
    )
    ranked = rank_songs(title_stats)
    totals = materialize_for_size_stats(
        ranked.groupBy(*DAY_GENRE).agg(F.sum("play_count").alias("genre_plays"))
    )
    share = (F.col("play_count") / F.col("genre_plays")).alias("genre_share")
    return join_null_safe(ranked, totals, DAY_GENRE).select(
        *title_stats.columns, share, "rank"
    )


def top_genres_per_day(song_plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's `k` most played genres, with their share of daily plays and top song."""
    genres = song_plays.groupBy(*DAY_GENRE).agg(
        F.sum("play_count").alias("listen_count"),
        most_counted("track_name", "play_count").alias("top_song"),
    )
    share = F.col("listen_count") / F.sum("listen_count").over(
        Window.partitionBy("day")
    )
    non_null_genres = genres.withColumn("day_share", share).filter(
        F.col("track_genre").isNotNull()
    )
    return top_k(
        non_null_genres, ["day"], [F.desc("listen_count"), "track_genre"], k
    ).select("day", "rank", "track_genre", "listen_count", "day_share", "top_song")


def artist_weekly_stats(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's weekly plays, listeners, track count and rank.

    A multi-artist track counts in full for each artist in `play_count`, and is divided equally in
    `split_plays`. Listens without a known artist are attributed to the `UNKNOWN` placeholder.
    """
    credits = get_track_artists(songs)
    artist_counts = credits.groupBy("track_id").agg(F.count("*").alias("credited"))
    credits = materialize(
        lookup_join(credits, artist_counts, "track_id", "inner", profile=songs),
        "credits",
    )
    dated_listens = listens.filter(F.col("listen_time").isNotNull()).withColumn(
        "week_start", week_start()
    )
    group_cols = ["week_start", "artist"]

    def with_artists(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, credits, "track_id", profile=listens)
        return joined.fillna({"artist": UNKNOWN, "credited": 1})

    plays = (
        with_artists(dated_listens.groupBy("week_start", "track_id").count())
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("play_count"),
            F.sum(F.col("count") / F.col("credited")).alias("split_plays"),
            F.count("track_id").alias("track_count"),
        )
    )
    artist_listens = repartition_by_keys(
        with_artists(dated_listens), *group_cols, "user_id"
    )
    listeners = artist_listens.groupBy(*group_cols).agg(
        F.count_distinct("user_id").alias("unique_listeners")
    )
    artist_stats = plays.join(listeners, group_cols)
    ranked = number_rows(artist_stats, ["week_start"], [F.desc("play_count"), "artist"])
    measures = ["play_count", "split_plays", "unique_listeners", "track_count"]
    return ranked.select(*group_cols, *measures, F.col("rank").cast(INT))


def chart_movement(top_songs: DataFrame) -> DataFrame:
    """Label titles as `new`, `up`, `down`, `same` or `out` relative to the previous day's chart."""
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    compared = (
        top_songs.filter(F.col("day").isNotNull())
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", "age").alias("day"), "track_genre", "track_name")
        .agg(
            F.max(F.when(F.col("age") == 0, rank)).alias("rank"),
            F.max(F.when(F.col("age") == 1, rank)).alias("previous_rank"),
        )
    )
    movement = (
        F.when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        compared.withColumn(
            "charted", F.count(rank).over(Window.partitionBy(*DAY_GENRE))
        )
        .filter("charted > 0")
        .select(*compared.columns, movement.alias("movement"))
    )


def chart_streaks(top_songs: DataFrame) -> DataFrame:
    """Return every streak of consecutive calendar days that a title spends in its genre's chart."""
    song_keys = ["track_genre", "track_name"]
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy(*song_keys).orderBy("day"))
    return (
        top_songs.filter(F.col("day").isNotNull())
        .withColumn("streak", F.unix_date("day") - row_number)
        .groupBy(*song_keys, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.min("rank").alias("best_rank"),
            F.count_if(F.col("rank") == 1).alias("days_at_top"),
            F.sum("play_count").alias("play_count"),
        )
        .drop("streak")
    )


def trending_tracks(listens: DataFrame, songs: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` tracks by week-over-week listener gain, where the previous week has any plays."""
    weekly = (
        select_non_null(listens, *EVENT.names)
        .groupBy(week_start().alias("week_start"), "track_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    weekly = materialize(weekly, "weekly-listeners")
    previous_week = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        "track_id",
        F.col("listeners").alias("previous_listeners"),
    )
    trending = (
        weekly.join(previous_week, ["week_start", "track_id"], "left")
        .fillna(0, ["previous_listeners"])
        .withColumn("gain", F.col("listeners") - F.col("previous_listeners"))
        .filter("gain > 0")
    )
    titles = songs.groupBy("track_id").agg(F.min("track_name").alias("track_name"))
    count_cols = ["listeners", "previous_listeners", "gain"]
    return (
        top_k(trending, ["week_start"], [F.desc("gain"), "track_id"], k)
        .join(previous_week.select("week_start").distinct(), "week_start")
        .join(titles, "track_id", "left")
        .select("week_start", "rank", "track_id", "track_name", *count_cols)
    )
