"""Entry points that run each streaming job over a dataset, given `(spark, data_dir)`.

The full input is replayed in arrival order, with the job stopped and resumed between chunks.
Each function returns the job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunetally.dataset import Dataset
from tunetally.scratch import new_scratch_path
from tunetally.streaming.daily_close import DailyClose
from tunetally.streaming.events import EventDeduplicator
from tunetally.streaming.exact_kpis import CumulativeKpis, PerFileKpis
from tunetally.streaming.job import CountingJob
from tunetally.streaming.landing import LandingIngest
from tunetally.streaming.live_stats import ApproxGenreStats, GenreWindows
from tunetally.streaming.notifications import LiveManifest
from tunetally.streaming.replay import deliveries, replay
from tunetally.streaming.sessions import LiveSessions


def stream_kpis_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving tables of per-file KPIs, using the latest file for each key."""
    return _replay_listens(Dataset(spark, data_dir), PerFileKpis)


def stream_kpis_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving tables of exact cumulative daily KPIs."""
    return _replay_listens(Dataset(spark, data_dir), CumulativeKpis)


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre statistics finalized 24 hours after each day ends, with late listen counts."""
    return _replay_listens(Dataset(spark, data_dir), DailyClose)


def stream_genre_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre activity in sliding one-hour windows."""
    dataset = Dataset(spark, data_dir)
    return _replay_listens(dataset, GenreWindows, profile=dataset.listens())


def stream_approx_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live daily genre statistics with approximate listener counts."""
    dataset = Dataset(spark, data_dir)
    return _replay_listens(dataset, ApproxGenreStats, profile=dataset.listens())


def stream_dedup_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated listening events."""
    listens = Dataset(spark, data_dir).listens()
    return replay(listens, "arrived_at", partial(EventDeduplicator, spark)).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table, updated incrementally as plays arrive."""
    listens = Dataset(spark, data_dir).listens()
    return replay(listens, "arrived_at", partial(LiveSessions, spark)).read()


def stream_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file manifest, updated incrementally as notifications arrive."""
    messages = Dataset(spark, data_dir).queue_messages()
    return replay(messages, "sent_at", partial(LiveManifest, spark)).read()


def _replay_listens(
    dataset: Dataset, job_class: type[CountingJob], **options
) -> DataFrame:
    job_factory = partial(job_class, dataset.songs(), dataset.users(), **options)
    return replay(dataset.listens(), "arrived_at", job_factory).read()
