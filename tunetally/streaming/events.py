"""Deduplication of listening events, including redeliveries and arbitrarily late arrivals."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.joins import join_null_safe, prefilter_by_batch_keys
from tunetally.operators.kpis import with_day
from tunetally.schemas import DATE, EVENT, STRING, TIMESTAMP, schema
from tunetally.sources.partitioned import BatchLog
from tunetally.streaming.job import StreamJob

# A filter with more ranges than this would cost more than it saves.
_MAX_PUSHDOWN_RANGES = 64


class EventDeduplicator(StreamJob):
    """Deduplicates each batch against the matching day partitions of the output table.

    Spark's streaming deduplication would have to either keep every event in state indefinitely or
    evict old events and miss late duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        events_schema = schema(EVENT, day=DATE)
        self.events = BatchLog(
            spark, f"{folder}/events", events_schema, order=["listen_time"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*EVENT.names)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.store_unseen(batch, batch_id)

    def store_unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the events that are not in any earlier batch.

        The scan is limited to the batch's time range within each day, and stored events are
        prefiltered by the batch's keys to reduce the shuffle.
        """
        event_time = F.col("listen_time")
        ranges = (
            with_day(batch)
            .groupBy("day")
            .agg(F.min(event_time), F.max(event_time), F.count("*"))
        )
        ranges = ranges.select(
            *(ranges[i].cast(STRING) for i in range(3)), ranges[3]
        ).collect()
        days = [day for day, *_ in ranges]
        batch_size = sum(count for *_, count in ranges)
        self.events.compact(days, batch_id)

        existing = (
            self.events.read(days)
            .filter(F.col("batch") < batch_id)
            .select(*EVENT.names)
        )
        if len(ranges) <= _MAX_PUSHDOWN_RANGES:
            bounds = [
                [F.lit(bound).cast(TIMESTAMP) for bound in min_max]
                for _, *min_max, _ in ranges
            ]
            existing = existing.filter(
                reduce(
                    or_,
                    (event_time.between(*pair) for pair in bounds),
                    event_time.isNull(),
                )
            )
        existing = prefilter_by_batch_keys(existing, batch, EVENT.names, batch_size)
        new_events = join_null_safe(
            batch.distinct(), existing, EVENT.names, "left_anti"
        )
        self.events.append(with_day(new_events), batch_id)
        return self.events.read(days).filter(F.col("batch") == batch_id)

    def read(self) -> DataFrame:
        return self.events.read().select(*EVENT.names)
