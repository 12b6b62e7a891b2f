"""Similarity and graph queries over a dataset folder, as functions of `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.dataset import Dataset
from tunetally.discovery import artists, recordings
from tunetally.discovery import similar_listeners as listener_overlap
from tunetally.discovery import similar_tracks as audience_overlap


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ten most similar tracks by audience overlap."""
    return audience_overlap.similar_tracks(Dataset(spark, data_dir).listens())


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that play largely the same tracks: similar tastes, duplicates or bot farms."""
    return listener_overlap.similar_listeners(Dataset(spark, data_dir).listens())


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists who are directly or transitively connected by collaborations."""
    return artists.collaboration_groups(Dataset(spark, data_dir).songs())


def link_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to its canonical recording across releases, edits and spelling variants."""
    return recordings.link_recordings(Dataset(spark, data_dir).songs())


def top_recordings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's daily top three, aggregated by linked recording instead of by title."""
    dataset = Dataset(spark, data_dir)
    linked_tracks = recordings.link_recordings(dataset.songs())
    return recordings.top_recordings_per_genre(dataset.track_plays(), linked_tracks)
