"""Exact KPIs on a stream of listens.

Streaming aggregations support neither exact distinct counts nor ranking. State is therefore kept
in a table partitioned by day instead of a watermarked window, so late listens are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join
from tunetally.operators.kpis import DAY_GENRE, PARTIAL_AGGREGATES, pre_aggregate
from tunetally.plans.results import RESULTS, Result
from tunetally.plans.running_kpis import RunningKpis
from tunetally.plans.serving import BY_FILE_NUMBER, ServingTables
from tunetally.schemas import EVENT, schema
from tunetally.scratch import cached
from tunetally.session import side_by_side
from tunetally.sizing import repartition_by_keys
from tunetally.sources.partitioned import BatchLog
from tunetally.streaming.job import CountingJob


class CumulativeKpis(CountingJob):
    """Serves exact daily KPIs over all listens received so far."""

    def __init__(self, songs: DataFrame, users: DataFrame, folder: str):
        super().__init__(songs, users, folder)
        self._kpis = RunningKpis(self.spark, f"{folder}/running")
        self.serving = ServingTables(self.spark, f"{folder}/serving")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*EVENT.names)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        days = self._kpis.add(self.enrich_by_day(batch), batch_id)

        def publish(result: Result) -> None:
            self.serving.replace_days(result, self._kpis.rows(result, days))

        side_by_side(self.spark, publish, RESULTS)

    def read(self) -> DataFrame:
        return self.serving.read()


class PerFileKpis(CountingJob):
    """Serves each key's KPIs from the highest-numbered file that contains the key.

    Files may arrive out of order, and a file's rows may span multiple batches.
    """

    def __init__(self, songs: DataFrame, users: DataFrame, folder: str):
        super().__init__(songs, users, folder)
        partials_schema = schema(PARTIAL_AGGREGATES, BY_FILE_NUMBER)
        self._tallies = BatchLog(
            self.spark, f"{folder}/tallies", partials_schema, order=["file_no"]
        )
        self.serving = ServingTables(self.spark, f"{folder}/serving", BY_FILE_NUMBER)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*EVENT.names, "file_no")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._tallies.append(
            pre_aggregate(self.enrich_by_day(batch), ["file_no"]),
            batch_id,
            gather=False,
        )
        days = self._tallies.partitions_of(batch_id)
        self._tallies.compact(days, batch_id)
        partials = self._tallies.read(days)
        # The range filter lets the scan skip the partial aggregates of most earlier batches.
        in_range = F.col("file_no").between(
            *batch.agg(F.min("file_no"), F.max("file_no")).first()
        )
        with cached(batch.select("file_no").distinct()) as file_numbers:
            # Materialize the cache so the join is planned with the actual number of files.
            file_numbers.count()
            file_partials = lookup_join(
                partials.filter(in_range), file_numbers, "file_no", "left_semi"
            )
            self._publish(repartition_by_keys(file_partials, "file_no", *DAY_GENRE))

    def _publish(self, file_partials: DataFrame) -> None:
        def publish(result: Result) -> None:
            with cached(result.from_tallies(file_partials, ["file_no"])) as updates:
                self.serving.upsert(result, updates)

        side_by_side(self.spark, publish, RESULTS)

    def read(self) -> DataFrame:
        return self.serving.read(source="file_no")
