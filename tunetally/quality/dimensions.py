"""Referential integrity and key uniqueness audits for the song and user dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import ascii_lower
from tunetally.operators.enrichment import clean_songs, clean_users


def find_unmatched_keys(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the ids that enrichment can't match, with their listen counts and a suggested match."""
    return _find_unmatched(listens, songs, "songs", "track_id").unionByName(
        _find_unmatched(listens, users, "users", "user_id")
    )


def find_dimension_conflicts(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return tracks and users with conflicting versions, and the extra rows from join fan-out."""
    return _find_conflicts(
        listens, clean_songs(songs), "songs", "track_id"
    ).unionByName(_find_conflicts(listens, clean_users(users), "users", "user_id"))


def _find_unmatched(
    listens: DataFrame, dimension: DataFrame, dimension_name: str, key: str
) -> DataFrame:
    listen_stats = listens.groupBy(key).agg(
        F.count("*").alias("listen_rows"),
        F.min("listen_time").alias("first_listen"),
        F.max("listen_time").alias("last_listen"),
    )
    normalized_key = ascii_lower(F.ltrim(F.trim(key), F.lit("0")))
    suggestions = dimension.groupBy(normalized_key.alias("loose")).agg(
        F.min(key).alias("near_match")
    )
    return (
        listen_stats.join(dimension.select(key).distinct(), key, "left_anti")
        .withColumn("loose", normalized_key)
        .join(suggestions, "loose", "left")
        .select(
            F.lit(dimension_name).alias("dimension"),
            F.col(key).alias("unmatched_id"),
            "listen_rows",
            "first_listen",
            "last_listen",
            "near_match",
        )
    )


def _find_conflicts(
    listens: DataFrame, dimension: DataFrame, dimension_name: str, key: str
) -> DataFrame:
    attribute_cols = sorted(set(dimension.columns) - {key})
    conflicts = (
        dimension.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("version_count"),
            F.concat_ws(
                ",", *[F.when(_has_multiple_values(c), c) for c in attribute_cols]
            ).alias("differing"),
        )
        .filter("version_count > 1")
    )
    listen_rows = F.coalesce("count", F.lit(0))
    return conflicts.join(listens.groupBy(key).count(), key, "left").select(
        F.lit(dimension_name).alias("dimension"),
        F.col(key).alias("conflict_id"),
        "version_count",
        "differing",
        listen_rows.alias("listen_rows"),
        (listen_rows * (F.col("version_count") - 1)).alias("extra_rows"),
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )
