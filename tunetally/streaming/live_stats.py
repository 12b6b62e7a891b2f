"""Live genre metrics computed with streaming aggregations.

Each group's state has a fixed size, so total state grows with the time range, not the event volume.
No watermark is needed, and arbitrarily late listens still update their groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetally.functions.aggregates import distinct_sketch
from tunetally.functions.times import day_of
from tunetally.operators.kpis import DAY_GENRE, with_day
from tunetally.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from tunetally.scratch import cached
from tunetally.sources.partitioned import PartitionedTable
from tunetally.streaming.job import CountingJob

_MEASURES_SCHEMA = schema(track_genre=STRING, listen_count=LONG, total_listen_time=LONG)


class _LiveAggregate(CountingJob):
    """Upserts the groups updated by each batch into the output table.

    `profile` holds historical listens, used to detect skewed join keys when the song or user table
    is too large to broadcast.
    """

    output_mode = "update"
    columns: StructType
    keys: list[str]

    def __init__(
        self,
        songs: DataFrame,
        users: DataFrame,
        folder: str,
        profile: DataFrame | None = None,
    ):
        super().__init__(songs, users, folder)
        self._profile = profile
        self._table = PartitionedTable(
            self.spark, f"{folder}/live", schema(self.columns, day=DATE)
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            self._table.upsert(updates, self.keys)

    def read(self) -> DataFrame:
        return self._table.read().select(*self.columns.names)


class GenreWindows(_LiveAggregate):
    """Listen count and listening time per genre in one-hour windows sliding every 15 minutes."""

    columns = schema(
        schema(window_start=TIMESTAMP, window_end=TIMESTAMP), _MEASURES_SCHEMA
    )
    keys = ["window_start", "track_genre"]
    length = "1 hour"
    step = "15 minutes"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self.enrich(stream, self._profile)
            .groupBy(F.window("listen_time", self.length, self.step), "track_genre")
            .agg(
                F.count("*").alias("listen_count"),
                F.sum("duration_ms").alias("total_listen_time"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .select(*self.columns.names, day_of("window_start").alias("day"))
        )


class ApproxGenreStats(_LiveAggregate):
    """Daily genre statistics with distinct listener counts estimated by a HyperLogLog sketch."""

    columns = schema(schema(day=DATE), _MEASURES_SCHEMA, approx_listeners=LONG)
    keys = DAY_GENRE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_day(self.enrich(stream, self._profile))
            .groupBy(*DAY_GENRE)
            .agg(
                F.count("*").alias("listen_count"),
                F.sum("duration_ms").alias("total_listen_time"),
                F.hll_sketch_estimate(distinct_sketch("user_id")).alias(
                    "approx_listeners"
                ),
            )
        )
