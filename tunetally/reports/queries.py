"""Report entry points over a dataset directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.dataset import Dataset
from tunetally.operators import kpis, sessions
from tunetally.reports import charts, devices, genres, listeners, sketches, tracks
from tunetally.scratch import new_scratch_path
from tunetally.sources.tables import store


def song_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily song chart for each genre."""
    return charts.song_daily_stats(Dataset(spark, data_dir).enriched())


def top_genres_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres by play count for each day."""
    return charts.top_genres_per_day(Dataset(spark, data_dir).song_plays())


def artist_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full weekly artist chart."""
    dataset = Dataset(spark, data_dir)
    return charts.artist_weekly_stats(dataset.listens(), dataset.songs())


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, rank changes and exits for each genre's top three."""
    return charts.chart_movement(
        kpis.get_top_titles(Dataset(spark, data_dir).song_plays())
    )


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days in each genre's top three."""
    return charts.chart_streaks(
        kpis.get_top_titles(Dataset(spark, data_dir).song_plays())
    )


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tracks by listeners gained for each week."""
    dataset = Dataset(spark, data_dir)
    return charts.trending_tracks(dataset.listens(), dataset.songs())


def genre_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact genre statistics at daily, weekly, monthly and all-time grains."""
    return genres.genre_stats_rollup(Dataset(spark, data_dir).enriched())


def genre_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day statistics for each genre."""
    return genres.genre_rolling_stats(Dataset(spark, data_dir).enriched(), days=7)


def country_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre plays and preferences by country."""
    dataset = Dataset(spark, data_dir)
    return genres.country_genre_stats(dataset.enriched(), dataset.users())


def device_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and listening time by day and device."""
    return devices.device_daily_stats(Dataset(spark, data_dir).enriched())


def catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and the concentration of plays across tracks for each genre."""
    dataset = Dataset(spark, data_dir)
    return genres.catalog_reach(dataset.listens(), dataset.songs())


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listeners shared by each pair of genres."""
    dataset = Dataset(spark, data_dir)
    return genres.genre_audience_overlap(dataset.listens(), dataset.songs())


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per listener."""
    dataset = Dataset(spark, data_dir)
    return listeners.listener_profiles(
        dataset.listens(), dataset.songs(), dataset.users()
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on gaps longer than 30 minutes."""
    return sessions.listening_sessions(Dataset(spark, data_dir).listens())


def active_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and four-week active listeners."""
    return listeners.active_listeners_daily(Dataset(spark, data_dir).listens())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return listeners.weekly_retention(Dataset(spark, data_dir).listens())


def suspicious_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with more than 24 hours of listening time in a single day."""
    dataset = Dataset(spark, data_dir)
    return listeners.suspicious_listeners(dataset.listens(), dataset.songs())


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate and actual listening time for each track."""
    dataset = Dataset(spark, data_dir)
    return tracks.track_skip_rates(dataset.listens(), dataset.songs())


def next_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks most often played immediately after each track."""
    return tracks.next_tracks(Dataset(spark, data_dir).listens())


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per period from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    daily_sketches = sketches.build_audience_sketches(
        dataset.listens(), dataset.songs()
    )
    return sketches.listener_rollup(
        store(daily_sketches, new_scratch_path(spark, "audiences"))
    )


def approx_listen_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily listening time per listener for each genre."""
    return sketches.listen_time_quantiles(Dataset(spark, data_dir).enriched())


def heavy_hitter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that account for at least 0.5% of a week's plays."""
    return sketches.heavy_hitter_tracks(Dataset(spark, data_dir).listens())
