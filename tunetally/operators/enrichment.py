"""Enrichment of listens with song and user details."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import named
from tunetally.operators.joins import lookup_join, prefilter_by_batch_keys
from tunetally.schemas import SONG_DETAILS, USER_DETAILS
from tunetally.scratch import cached, materialize
from tunetally.sizing import estimate_bytes, is_broadcastable

# The placeholder for missing details, and the only columns it applies to.
UNKNOWN = "Unknown"
FILLED_COLUMNS = ["artists", "album_name"]

_SONG_COLUMNS = SONG_DETAILS.names[1:]
# Up to this size, deduplicating a whole table for each batch is cheaper than prefiltering it.
_SMALL_BATCH_BYTES = 1 << 20


def clean_songs(songs: DataFrame, *per: str) -> DataFrame:
    """Deduplicate song details. A track listed under two genres keeps both rows."""
    return songs.select(*SONG_DETAILS.names, *per).distinct()


def clean_users(users: DataFrame, *per: str) -> DataFrame:
    """Deduplicate user details. A user listed under two names keeps both rows."""
    return users.select(*USER_DETAILS.names, *per).distinct()


def with_songs(
    listens: DataFrame, songs: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Left join song details: one row per listen and track version, with nulls if unmatched."""
    joined = lookup_join(listens, songs, "track_id", profile=profile, clean=clean_songs)
    return joined.select(*map(named, listens.columns), *_SONG_COLUMNS)


def with_users(
    listens: DataFrame, users: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Left join `user_name`: one row per listen and user version, with null if unmatched."""
    joined = lookup_join(listens, users, "user_id", profile=profile, clean=clean_users)
    return joined.select(*map(named, listens.columns), "user_name")


def fill_unknown(df: DataFrame) -> DataFrame:
    """Replace null artists and album names with the `UNKNOWN` placeholder."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(UNKNOWN)) for name in FILLED_COLUMNS}
    )


def enrich(
    listens: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add song and user details to `listens`, preserving all of its rows and columns.

    Users are joined first, so that the wide song columns are never shuffled with the listens.
    `listens` can be a stream; `profile` is then historical listens used to detect hot keys.
    """
    profile = listens if profile is None else profile
    songs = _prune_to_batch_keys(songs, listens, "track_id")
    users = _prune_to_batch_keys(users, listens, "user_id")
    joined = with_songs(with_users(listens, users, profile), songs, profile)
    return fill_unknown(
        joined.select(*map(named, listens.columns), *_SONG_COLUMNS, "user_name")
    )


@contextmanager
def referred_to(table: DataFrame, batch: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a song or user table, prefiltered at scan time to roughly the keys in a cached `batch`.

    Otherwise each batch shuffles the whole table, and both grow with the service. The result is
    cached, so a join knows its actual size and avoids shuffling the batch if the result is small.
    """
    if is_broadcastable(table) and estimate_bytes(table) <= _SMALL_BATCH_BYTES:
        yield table
        return
    # Hashes are cheaper to shuffle than ids. A collision only retains an extra row.
    key_hash = F.hash(key).alias("_hash")
    with cached(batch.select(key_hash).distinct()) as hashes:
        candidates = prefilter_by_batch_keys(
            table.select("*", key_hash), hashes, ["_hash"], hashes.count()
        )
        with cached(candidates.drop("_hash")) as filtered:
            filtered.count()
            yield filtered


def prune_users_for_counting(users: DataFrame) -> DataFrame:
    """Prune `users` for queries that count enriched rows and never read `user_name`.

    Only users with several names affect a count, so a large table is filtered to those. The
    result can usually be broadcast, which avoids a full shuffle of the listens.
    """
    if is_broadcastable(users):
        return users
    versions = clean_users(users)
    duplicate_ids = (
        versions.groupBy("user_id").count().filter("count > 1").select("user_id")
    )
    return materialize(
        lookup_join(versions, duplicate_ids, "user_id", "left_semi", users), "users"
    )


def _prune_to_batch_keys(table: DataFrame, listens: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to a small batch's keys, to avoid shuffling the whole table."""
    if listens.isStreaming or is_broadcastable(table) or not is_broadcastable(listens):
        return table
    return table.join(listens.select(key), key, "left_semi")
