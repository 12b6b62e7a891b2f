"""Views of the song catalogue, and upserts of newer exports into the song or user table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import split_artist_names
from tunetally.operators.joins import lookup_join
from tunetally.operators.ranking import get_latest_records

# Sort columns that order export files from oldest to newest.
EXPORT_ORDER = ["modified_at", "object_key"]


def get_track_durations(songs: DataFrame) -> DataFrame:
    """Return the maximum `duration_ms` for each track."""
    return (
        _drop_null_track_ids(songs)
        .groupBy("track_id")
        .agg(F.max("duration_ms").alias("duration_ms"))
    )


def get_track_genres(songs: DataFrame) -> DataFrame:
    """Return each track's distinct genres, including null if it is listed without one."""
    return _drop_null_track_ids(songs).select("track_id", "track_genre").distinct()


def track_labels(songs: DataFrame) -> DataFrame:
    """Return each track's distinct non-null genres."""
    return get_track_genres(songs).filter(F.col("track_genre").isNotNull())


def get_track_artists(songs: DataFrame) -> DataFrame:
    """Return one row per track and `artist` credited in any of its listings."""
    artist = F.explode(split_artist_names(F.col("artists"))).alias("artist")
    return _drop_null_track_ids(songs).select("track_id", artist).distinct()


def merge_exports(existing: DataFrame, exports: DataFrame, key: str) -> DataFrame:
    """Upsert newer `exports` into a cleaned song or user table, adding each row's `origin`.

    All rows for an id are replaced by its rows in the latest file that contains it. Merging row by
    row would mix the old and new genres of a track that has several.
    """
    updates = (
        exports.filter(F.col(key).isNotNull())
        .select(*existing.columns, *EXPORT_ORDER)
        .distinct()
    )
    existing_keys = existing.select(key, F.lit("replaced").alias("origin")).distinct()
    latest_files = (
        get_latest_records(updates.select(key, *EXPORT_ORDER), [key], EXPORT_ORDER)
        .select(key, F.col("object_key").alias("winning_key"))
        .join(existing_keys, key, "left")
        .fillna({"origin": "added"})
    )
    upserts = lookup_join(updates, latest_files, key, "inner").filter(
        "object_key = winning_key"
    )
    unchanged = lookup_join(existing, updates.select(key).distinct(), key, "left_anti")
    return upserts.select(*existing.columns, "origin").unionByName(
        unchanged.withColumn("origin", F.lit("kept"))
    )


def _drop_null_track_ids(songs: DataFrame) -> DataFrame:
    return songs.filter(F.col("track_id").isNotNull())
