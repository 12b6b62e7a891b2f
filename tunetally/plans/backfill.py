"""Backfill the enriched history into a table partitioned by day."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.enrichment import clean_songs, clean_users, fill_unknown
from tunetally.operators.joins import join_null_safe, lookup_join
from tunetally.operators.kpis import with_day
from tunetally.schemas import (
    DATE,
    LISTENS,
    LONG,
    SONG_DETAILS,
    TIMESTAMP,
    USER_DETAILS,
    schema,
)
from tunetally.scratch import materialize
from tunetally.sources.partitioned import (
    PartitionValue,
    PartitionedTable,
    has_many_partitions,
)

# Each row also records how many versions of its track and of its user matched; 0 if none did.
HISTORY = schema(
    LISTENS,
    SONG_DETAILS,
    USER_DETAILS,
    song_versions=LONG,
    user_versions=LONG,
    day=DATE,
)


class BackfillMismatchError(RuntimeError):
    """Raised when the stored row counts don't reconcile with the input listens."""


class EnrichedHistory:
    """The enriched `listens` table at `path`. Reloading a day overwrites only its partition."""

    def __init__(
        self, listens: DataFrame, songs: DataFrame, users: DataFrame, path: str
    ):
        self._listens = listens
        self._songs = _with_version_count(
            clean_songs(songs), "track_id", "song_versions"
        )
        self._users = _with_version_count(
            clean_users(users), "user_id", "user_versions"
        )
        self.table = PartitionedTable(listens.sparkSession, path, HISTORY)

    def load(self, days: Sequence[PartitionValue] | None = None) -> None:
        """Enrich and write all days, or only `days` (ISO dates; a None entry is the null day)."""
        listens = self._listens
        if days is not None:
            listens = listens.filter(reduce(or_, map(_is_on_day, days), F.lit(False)))
        enriched = lookup_join(listens, self._users, "user_id")
        enriched = lookup_join(enriched, self._songs, "track_id", profile=listens)
        enriched = fill_unknown(enriched).fillna(0, ["song_versions", "user_versions"])
        should_repartition = days is not None or has_many_partitions(with_day(listens))
        self.table.replace_partitions(
            with_day(enriched), days or (), should_repartition
        )

    def verified_coverage(self) -> DataFrame:
        """Return daily counts and match coverage. Raises if a listen is missing or duplicated."""
        source = (
            with_day(self._listens)
            .groupBy("day")
            .agg(F.count("*").alias("source_rows"))
        )
        days = materialize(
            join_null_safe(self._stored_days(), source, ["day"], "full"), "coverage"
        )
        is_reconciled = F.col("stored_listens").eqNullSafe(
            F.col("source_rows")
        ) & F.col("whole")
        if mismatches := days.filter(~is_reconciled).select("day").take(10):
            raise BackfillMismatchError(
                f"Days differ from the input: {[row.day for row in mismatches]}"
            )
        return days.select(
            "day",
            "row_count",
            "source_rows",
            "file_count",
            "unmatched_track_rows",
            "unmatched_user_rows",
        )

    def _stored_days(self) -> DataFrame:
        """Aggregate the stored rows by day.

        A listen is stored once per pair of song and user versions, so dividing by that join
        fan-out recovers the listen count.
        """
        groups = self.table.read().groupBy(
            "day", "file_no", "song_versions", "user_versions"
        )
        row_count = F.col("count")
        fanout = F.greatest("song_versions", F.lit(1)) * F.greatest(
            "user_versions", F.lit(1)
        )

        def count_unmatched(versions_col: str) -> Column:
            return F.sum(F.when(F.col(versions_col) == 0, row_count).otherwise(0))

        return (
            groups.count()
            .groupBy("day")
            .agg(
                F.sum(row_count).alias("row_count"),
                F.count_distinct("file_no").alias("file_count"),
                count_unmatched("song_versions").alias("unmatched_track_rows"),
                count_unmatched("user_versions").alias("unmatched_user_rows"),
                F.sum(F.call_function("div", row_count, fanout)).alias(
                    "stored_listens"
                ),
                F.every(row_count % fanout == 0).alias("whole"),
            )
        )


def _with_version_count(details: DataFrame, key: str, count_col: str) -> DataFrame:
    version_counts = details.groupBy(key).agg(F.count("*").alias(count_col))
    return materialize(lookup_join(details, version_counts, key, "inner"), count_col)


def _is_on_day(day: PartitionValue) -> Column:
    """Match `day` with a range on `listen_time`, which allows Parquet predicate pushdown."""
    time = F.col("listen_time")
    if day is None:
        return time.isNull()
    start = F.lit(day).cast(DATE)
    return (time >= start.cast(TIMESTAMP)) & (
        time < F.date_add(start, 1).cast(TIMESTAMP)
    )
