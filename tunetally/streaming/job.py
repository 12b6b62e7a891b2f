"""Base classes that define the storage layout and query lifecycle of streaming jobs."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunetally.functions.times import day_of
from tunetally.operators.enrichment import enrich, prune_users_for_counting
from tunetally.schemas import TIMESTAMP
from tunetally.session import LISTING_PARALLELISM_KEY, temporary_setting
from tunetally.sizing import get_task_count


class StreamJob(ABC):
    """A streaming job whose micro-batches update the tables under `folder`.

    After a failure, Spark retries the uncommitted batch with the same batch ID, so `handle` must
    be idempotent. The checkpoint is stored alongside the tables because batch IDs are only
    meaningful within that checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        `every` is the trigger interval, e.g. "1 minute". If it is omitted, the query processes all
        available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        with temporary_setting(
            self.spark, LISTING_PARALLELISM_KEY, get_task_count(self.spark)
        ):
            self.start(stream).awaitTermination()


class CountingJob(StreamJob):
    """A job that aggregates a stream of listens, enriched from static song and user tables."""

    def __init__(self, songs: DataFrame, users: DataFrame, folder: str):
        super().__init__(songs.sparkSession, folder)
        self._songs = songs
        self._users = users

    def enrich(self, listens: DataFrame, profile: DataFrame | None = None) -> DataFrame:
        return enrich(listens, self._songs, self._counted_users, profile).drop(
            "user_name"
        )

    def enrich_by_day(self, listens: DataFrame) -> DataFrame:
        """Enrich listens for daily metrics, truncating times to midnight to shrink join shuffles."""
        return self.enrich(
            listens.withColumn("listen_time", day_of().cast(TIMESTAMP)), listens
        )

    @cached_property
    def _counted_users(self) -> DataFrame:
        return prune_users_for_counting(self._users)
