"""Streaming sessionization that extends and merges sessions when offline plays arrive late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.operators.joins import prefilter_by_batch_keys
from tunetally.operators.plays import SESSION_GAP, select_non_null
from tunetally.operators.sessions import (
    SPANS,
    aggregate_bucket_spans,
    with_session_numbers,
    with_time_buckets,
)
from tunetally.schemas import DATE, EVENT, BOOLEAN, schema
from tunetally.sources.partitioned import BatchLog, count_partition_rows
from tunetally.streaming.events import EventDeduplicator
from tunetally.streaming.job import StreamJob

# Sessions are partitioned by start day, and those longer than this go in the null partition.
# This limits the sessions a play can belong to to a few known partitions.
_LONG_SESSION_THRESHOLD = timedelta(days=1)

_CHANGELOG_SCHEMA = schema(SPANS, day=DATE, withdrawn=BOOLEAN)


class LiveSessions(StreamJob):
    """Incrementally maintains a session table over all plays received so far.

    Each batch appends its new sessions and a retraction for each session it extends or merges.
    Reads and compaction drop retracted sessions along with their retractions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        self._plays = EventDeduplicator(spark, folder)
        self._sessions = BatchLog(
            spark,
            f"{folder}/sessions",
            _CHANGELOG_SCHEMA,
            order=["user_id"],
            merge=_get_current_sessions,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_non_null(stream, *EVENT.names)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        new_plays = self._plays.store_unseen(batch, batch_id)
        self._sessions.append(self._changes(new_plays, batch_id), batch_id)

    def read(self) -> DataFrame:
        return _get_current_sessions(self._sessions.read()).select(*SPANS.names)

    def _changes(self, new_plays: DataFrame, batch_id: int) -> DataFrame:
        """Return the new sessions, plus the stored sessions they replace flagged as `withdrawn`."""
        event_time = F.col("listen_time")
        earliest = event_time - self._gap - _LONG_SESSION_THRESHOLD
        latest = event_time + self._gap
        date_range = F.sequence(earliest.cast(DATE), latest.cast(DATE))
        days = [
            None,
            *count_partition_rows(new_plays.select(F.explode(date_range).alias("day"))),
        ]
        self._sessions.compact(days, batch_id)
        changelog = self._sessions.read(days).filter(F.col("batch") < batch_id)
        candidates = _get_current_sessions(
            prefilter_by_batch_keys(
                changelog, new_plays, ["user_id"], new_plays.count()
            )
        )
        new_spans = aggregate_bucket_spans(with_time_buckets(new_plays, self._gap))
        spans = candidates.select(
            *SPANS.names, F.lit(True).alias("withdrawn")
        ).unionByName(new_spans.select(*SPANS.names, F.lit(False).alias("withdrawn")))
        session_keys = ["user_id", "session_no"]
        affected_spans = (
            with_session_numbers(spans, self._gap)
            .withColumn(
                "untouched",
                F.every("withdrawn").over(Window.partitionBy(*session_keys)),
            )
            .filter("NOT untouched")
        )
        merged_sessions = affected_spans.groupBy(*session_keys).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("play_count").alias("play_count"),
            F.lit(False).alias("withdrawn"),
        )
        start = F.col("session_start")
        day = F.when(
            F.col("session_end") <= start + _LONG_SESSION_THRESHOLD, start.cast(DATE)
        )
        retractions = affected_spans.filter("withdrawn").select(
            *merged_sessions.columns
        )
        return merged_sessions.unionByName(retractions).withColumn("day", day)


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    """Return the sessions that have not been retracted.

    Sessions only grow, so a retracted session is never recreated.
    """
    sessions = changes.groupBy(*SPANS.names, "day").agg(
        F.bool_or("withdrawn").alias("withdrawn")
    )
    return sessions.filter("NOT withdrawn")
