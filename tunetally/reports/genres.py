"""Genre reports: rollups, rolling windows, country breakdowns, catalogue reach and audience overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.text import ascii_upper
from tunetally.functions.times import floor_div
from tunetally.operators.activity import (
    explode_trailing_windows,
    is_first_in_window,
    with_days_since_last_active,
)
from tunetally.operators.catalog import get_track_genres, track_labels
from tunetally.operators.joins import lookup_join
from tunetally.operators.kpis import DAY_GENRE, with_avg_listen_time, with_day
from tunetally.operators.plays import select_non_null
from tunetally.schemas import DATE, DOUBLE
from tunetally.scratch import materialize
from tunetally.sizing import repartition_by_keys


def period_start(day: Column) -> Column:
    """Truncate `day` to the start of its period at the row's `grain`; return null for `all`."""
    grain = F.col("grain")
    return F.when(grain == "day", day).when(
        grain != "all", F.call_function("trunc", day, grain)
    )


def with_genre_totals(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own genre, and once with a null genre and `all_genres` set."""
    exploded = df.withColumn("all_genres", F.explode(F.lit([False, True])))
    return exploded.withColumn(
        "track_genre", F.when(~F.col("all_genres"), F.col("track_genre"))
    )


def genre_stats_rollup(enriched: DataFrame) -> DataFrame:
    """Roll up genre statistics by day, week, month and all time, including totals across genres."""
    genre_cols = ["all_genres", "track_genre"]
    # Listens with a null timestamp sort first and only count towards the all-time grain.
    listener_window = Window.partitionBy(*genre_cols, "user_id").orderBy("day")
    previous_day = F.lag("day").over(listener_window)
    day = F.col("day")
    is_first_by_grain = {
        "day": F.lit(True),
        "week": previous_day.isNull() | (previous_day < F.trunc(day, "week")),
        "month": previous_day.isNull() | (previous_day < F.trunc(day, "month")),
        "all": F.row_number().over(listener_window) == 1,
    }
    has_user_id = F.col("user_id").isNotNull()
    listens = with_genre_totals(
        repartition_by_keys(with_day(enriched), "day", "user_id")
    )
    daily = (
        repartition_by_keys(
            _aggregate_listener_days(listens, genre_cols), *genre_cols, "user_id"
        )
        .withColumns(
            {
                f"new_{grain}": has_user_id & is_first
                for grain, is_first in is_first_by_grain.items()
            }
        )
        .groupBy("day", *genre_cols)
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("time").alias("time"),
            F.map_from_arrays(
                F.lit(list(is_first_by_grain)),
                F.array(*[F.count_if(f"new_{g}") for g in is_first_by_grain]),
            ).alias("newcomers"),
        )
    )
    period_stats = (
        daily.select(
            "day",
            *genre_cols,
            "plays",
            "time",
            F.explode("newcomers").alias("grain", "new"),
        )
        .filter(day.isNotNull() | (F.col("grain") == "all"))
        .groupBy(
            "grain", period_start(day).cast(DATE).alias("period_start"), *genre_cols
        )
        .agg(
            F.sum("plays").alias("listen_count"),
            F.sum("new").alias("unique_listeners"),
            F.sum("time").alias("total_listen_time"),
        )
    )
    return with_avg_listen_time(period_stats)


def genre_rolling_stats(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling plays, exact unique listeners and listening time for each day a genre is played."""
    dated_listens = with_day(enriched.filter(F.col("listen_time").isNotNull()))
    daily = (
        with_days_since_last_active(
            _aggregate_listener_days(dated_listens, ["track_genre"]), ["track_genre"]
        )
        .groupBy(*DAY_GENRE, F.least("days_away", F.lit(days)).alias("days_away"))
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("time").alias("time"),
            F.count("user_id").alias("listeners"),
        )
    )
    first_seen_listeners = F.when(
        is_first_in_window(days), F.col("listeners")
    ).otherwise(0)
    return (
        explode_trailing_windows(daily, days)
        .groupBy(*DAY_GENRE)
        .agg(
            F.sum("plays").alias(f"listen_count_{days}d"),
            F.sum(first_seen_listeners).alias(f"unique_listeners_{days}d"),
            F.sum("time").alias(f"total_listen_time_{days}d"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def country_genre_stats(enriched: DataFrame, users: DataFrame) -> DataFrame:
    """Compute genre statistics by country. `lift` above 1 means the local share exceeds the global share."""
    countries = users.groupBy("user_id").agg(
        F.min(ascii_upper(F.col("country"))).alias("country")
    )
    stats = (
        enriched.groupBy("user_id", "track_genre")
        .count()
        .join(countries, "user_id", "left")
        .groupBy("country", "track_genre")
        .agg(
            F.sum("count").alias("listen_count"),
            F.count("user_id").alias("unique_listeners"),
        )
    )
    stats = materialize(stats, "country-genres")
    plays = F.sum("listen_count")
    country_share = F.col("listen_count") / plays.over(Window.partitionBy("country"))
    genre_share = (
        plays.over(Window.partitionBy("track_genre")) / stats.agg(plays).scalar()
    )
    return stats.withColumns(
        {"country_share": country_share, "lift": country_share / genre_share}
    )


def catalog_reach(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each genre's catalogue coverage and play concentration (top 1% share and Gini coefficient).

    Tracks with equal play counts share one histogram bucket, so a genre with millions of tracks
    only needs to sort a few thousand distinct play counts.
    """
    plays, tracks, listed_tracks, tracks_below = map(
        F.col, ("plays", "tracks", "listed", "below")
    )
    play_counts = listens.groupBy("track_id").agg(F.count("*").alias("plays"))
    genre_window = Window.partitionBy("track_genre")
    histogram = (
        get_track_genres(songs)
        .join(play_counts, "track_id", "left")
        .fillna(0, ["plays"])
        .groupBy("track_genre", "plays")
        .agg(F.count("*").alias("tracks"))
        .withColumns(
            {
                "listed": F.sum(tracks).over(genre_window),
                "below": F.sum(tracks).over(genre_window.orderBy("plays")) - tracks,
            }
        )
    )
    remaining_top_slots = floor_div(listed_tracks + 99, 100) - (
        listed_tracks - tracks_below - tracks
    )
    top_percent_tracks = F.greatest(F.lit(0), F.least(tracks, remaining_top_slots))
    # The sum of 2i - n - 1 over the sorted positions i in this bucket.
    gini_weight = tracks.cast("decimal(19,0)") * (
        2 * tracks_below + tracks - listed_tracks
    )
    total_plays = F.sum(plays * tracks)
    return histogram.groupBy("track_genre").agg(
        F.sum(tracks).alias("listed_tracks"),
        F.sum(F.when(plays > 0, tracks).otherwise(0)).alias("played_tracks"),
        total_plays.alias("play_count"),
        F.try_divide(F.sum(plays * top_percent_tracks), total_plays).alias(
            "top_percent_share"
        ),
        F.try_divide(
            F.sum(gini_weight * plays).cast(DOUBLE),
            F.sum(tracks).cast(DOUBLE) * total_plays,
        ).alias("gini"),
    )


def genre_audience_overlap(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute shared listeners and Jaccard similarity for each overlapping pair of genres.

    Listeners with the same set of genres are aggregated first, so pairs are generated once per
    distinct genre set rather than per listener or per play.
    """
    valid_listens = select_non_null(listens, "user_id", "track_id")
    genre_listens = lookup_join(valid_listens, track_labels(songs), "track_id", "inner")
    genre_sets = (
        genre_listens.select("user_id", "track_genre")
        .distinct()
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("track_genre")).alias("genres"))
        .groupBy("genres")
        .count()
    )
    genres_from_position = F.slice("genres", F.col("position") + 1, F.size("genres"))
    overlaps = (
        genre_sets.select("*", F.posexplode("genres").alias("position", "genre_a"))
        .withColumn("genre_b", F.explode(genres_from_position))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("shared_listeners"))
    )
    intersection_size = F.col("shared_listeners")
    audience_size = F.max(
        F.when(F.col("genre_a") == F.col("genre_b"), intersection_size)
    )
    size_cols = {
        f"listeners_{s}": audience_size.over(Window.partitionBy(f"genre_{s}"))
        for s in "ab"
    }
    union_size = F.col("listeners_a") + F.col("listeners_b") - intersection_size
    return (
        overlaps.withColumns(size_cols)
        .filter("genre_a < genre_b")
        .select(
            "genre_a",
            "genre_b",
            *size_cols,
            intersection_size,
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _aggregate_listener_days(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.groupBy("day", *group_cols, "user_id").agg(
        F.count("*").alias("plays"), F.sum("duration_ms").alias("time")
    )
