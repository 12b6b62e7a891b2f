"""Daily genre statistics that are finalized after a grace period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import day_of
from tunetally.operators.joins import join_null_safe
from tunetally.operators.kpis import DAY_GENRE, with_day
from tunetally.plans.results import GENRE_STATS
from tunetally.plans.running_kpis import RunningKpis
from tunetally.schemas import DATE, LISTENS, LONG, STRING, schema
from tunetally.sources.partitioned import BatchLog, PartitionedTable
from tunetally.streaming.job import CountingJob

_GROUP_SCHEMA = schema(day=DATE, track_genre=STRING)
_LATE_COUNTS_SCHEMA = schema(_GROUP_SCHEMA, late_count=LONG)
_STATS_SCHEMA = schema(
    _GROUP_SCHEMA, listen_count=LONG, unique_listeners=LONG, total_listen_time=LONG
)


class DailyClose(CountingJob):
    """Finalizes each day's statistics `grace_days` after the day ends, excluding later arrivals.

    Lateness is determined by a listen's event time and arrival time rather than by a watermark, so
    results don't depend on batch boundaries. Listens that are late or missing a timestamp are
    written to the `diverted` table.
    """

    def __init__(
        self, songs: DataFrame, users: DataFrame, folder: str, grace_days: int = 1
    ):
        super().__init__(songs, users, folder)
        self._grace_days = grace_days
        self._kpis = RunningKpis(self.spark, f"{folder}/running", charts=False)
        self._stats = PartitionedTable(
            self.spark, f"{folder}/genre_stats", _STATS_SCHEMA
        )
        self._late = BatchLog(
            self.spark,
            f"{folder}/late_counts",
            _LATE_COUNTS_SCHEMA,
            merge=_sum_late_counts,
        )
        diverted_schema = schema(LISTENS, reason=STRING)
        self.diverted = BatchLog(
            self.spark, f"{folder}/diverted", diverted_schema, partition="reason"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_days = F.datediff(day_of("arrived_at"), day_of("listen_time"))
        reason = F.when(delay_days.isNull(), "untimed").when(
            delay_days > self._grace_days, "late"
        )
        return stream.withColumn("reason", reason)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._divert(batch.filter(F.col("reason").isNotNull()), batch_id)
        self._count(batch.filter(F.col("reason").isNull()), batch_id)

    def read(self) -> DataFrame:
        """Return on-time statistics and late row counts for both closed and open days."""
        late_counts = _sum_late_counts(self._late.read())
        joined = join_null_safe(self._stats.read(), late_counts, DAY_GENRE, "full")
        return joined.fillna(0, ["listen_count", "unique_listeners", "late_count"])

    def _divert(self, listens: DataFrame, batch_id: int) -> None:
        self.diverted.append(listens, batch_id)
        late_listens = with_day(self.enrich_by_day(listens.filter("reason = 'late'")))
        self._late.append(
            _sum_late_counts(late_listens.withColumn("late_count", F.lit(1))), batch_id
        )
        for table in (self.diverted, self._late):
            table.compact(table.partitions_of(batch_id), batch_id)

    def _count(self, on_time_listens: DataFrame, batch_id: int) -> None:
        open_days = self._kpis.add(self.enrich_by_day(on_time_listens), batch_id)
        self._stats.replace_partitions(self._kpis.rows(GENRE_STATS, open_days))


def _sum_late_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAY_GENRE).agg(F.sum("late_count").alias("late_count"))
