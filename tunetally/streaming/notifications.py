"""Streaming job that builds a file manifest from the notification queue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.joins import prefilter_by_batch_keys
from tunetally.operators.notifications import DEAD_LETTERS, dead_letters, file_events
from tunetally.operators.ranking import get_latest_records
from tunetally.schemas import FILE_ID, INT, LONG, STRING, TIMESTAMP, schema
from tunetally.scratch import cached
from tunetally.sources.partitioned import BatchLog, count_partition_rows
from tunetally.streaming.job import StreamJob

_NOTIFICATIONS_SCHEMA = schema(FILE_ID, message_id=STRING, sent_at=TIMESTAMP, shard=INT)
_MANIFEST_SCHEMA = schema(
    FILE_ID,
    message_count=LONG,
    first_sent_at=TIMESTAMP,
    last_sent_at=TIMESTAMP,
    shard=INT,
)


class LiveManifest(StreamJob):
    """Maintains one record per file with its distinct message count, ignoring redeliveries.

    Each batch appends updated state only for the files it references, and reads return the latest
    state. Files are hash-partitioned by key into `shards` independently compacted partitions.
    The shard count must not change for an existing folder.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 16):
        super().__init__(spark, folder)
        self._shard = F.pmod(F.hash(*FILE_ID.names), F.lit(shards))
        create_sharded_log = partial(
            BatchLog, spark, partition="shard", order=FILE_ID.names
        )
        self._announcements = create_sharded_log(
            f"{folder}/announcements",
            _NOTIFICATIONS_SCHEMA,
            merge=lambda df: df.distinct(),
        )
        self._manifest = create_sharded_log(
            f"{folder}/manifest", _MANIFEST_SCHEMA, merge=_get_latest_states
        )
        self._rejects = BatchLog(
            spark,
            f"{folder}/rejects",
            DEAD_LETTERS,
            "reason",
            merge=_aggregate_dead_letters,
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._rejects.append(dead_letters(batch), batch_id)
        self._rejects.compact(self._rejects.partitions(), batch_id)
        events = (
            file_events(batch)
            .select(*FILE_ID.names, "message_id", "sent_at")
            .distinct()
        )
        with cached(events.withColumn("shard", self._shard)) as notifications:
            shard_counts = count_partition_rows(notifications, "shard")
            for table in (self._announcements, self._manifest):
                table.compact(shard_counts, batch_id)
            self._announcements.append(notifications, batch_id)
            history = self._announcements.read(shard_counts)
            history = prefilter_by_batch_keys(
                history, notifications, FILE_ID.names, sum(shard_counts.values())
            )
            matched_history = history.join(notifications, FILE_ID.names, "left_semi")
            file_states = matched_history.groupBy("shard", *FILE_ID.names).agg(
                F.count_distinct("message_id").alias("message_count"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
            )
            self._manifest.append(file_states, batch_id)

    def read(self) -> DataFrame:
        return _get_latest_states(self._manifest.read()).drop("shard", "batch")

    def rejects(self) -> DataFrame:
        """Return one row per malformed message, with its delivery count across all batches."""
        return _aggregate_dead_letters(self._rejects.read())


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each file by `message_count`, which never decreases."""
    return get_latest_records(states, FILE_ID.names, ["message_count"])


def _aggregate_dead_letters(rejects: DataFrame) -> DataFrame:
    messages = rejects.groupBy("message_id", "sent_at", "reason", "body")
    return messages.agg(F.sum("deliveries").alias("deliveries")).select(
        *DEAD_LETTERS.names
    )
