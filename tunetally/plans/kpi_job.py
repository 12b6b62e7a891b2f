"""The KPI job: aggregate stored enriched rows and write the result folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.kpis import ENRICHED_VIEW, join_chart_with_stats
from tunetally.plans.results import (
    GENRE_STATS,
    RESULTS,
    TOP_SONGS,
    Result,
    for_both_results,
)
from tunetally.schemas import EVENT, LONG, SONG_DETAILS, USER_DETAILS, schema
from tunetally.scratch import materialize
from tunetally.sources import paths
from tunetally.sources.partitioned import PartitionedTable
from tunetally.sources.tables import read_table, write_table

# The columns common to all enriched rows, regardless of source.
ENRICHED = schema(EVENT, SONG_DETAILS, USER_DETAILS)


def run_kpis(
    spark: SparkSession,
    enriched_path: str,
    output: str,
    input_format: str = "csv",
    results: Sequence[Result] = RESULTS,
    view: str = ENRICHED_VIEW,
) -> None:
    """Register the rows at `enriched_path` as the temp view `view` and compute `results`."""
    for result in results:
        paths.require_no_overlap(spark, f"{output}/{result.name}", [enriched_path])
    enriched_df = read_table(spark, enriched_path, ENRICHED, input_format, gzip=True)
    enriched_df.createOrReplaceTempView(view)
    write_results(enriched_df, output, results)


def write_results(
    enriched: DataFrame, output: str, results: Sequence[Result] = RESULTS
) -> None:
    """Overwrite each result's folder in `output` with CSV, sorted by key with nulls first."""

    def write_result(result: Result, df: DataFrame) -> None:
        write_table(df.orderBy(*result.keys), f"{output}/{result.name}", "csv")

    if len(results) == 1:
        write_result(results[0], results[0].from_enriched(enriched))
    else:
        for_both_results(enriched, write_result)


def read_result(spark: SparkSession, output: str, result: Result) -> DataFrame:
    """Read a result's folder in `output` using its schema."""
    return read_table(spark, f"{output}/{result.name}", result.schema, "csv")


class PerFileResults:
    """Genre statistics and top songs per delivered file, stored in two tables under `folder`.

    Partitioning by file would create millions of tiny files, so each partition covers a range of
    `range_width` file numbers. File numbers increase over time, so new files don't touch older
    partitions. Set the width to about one day of file numbers; it must never change for a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, range_width: int):
        self._width = range_width
        self._tables = {
            result.name: PartitionedTable(
                spark,
                f"{folder}/{result.name}",
                schema(schema(file_no=LONG), result.schema, first_file=LONG),
                partition="first_file",
            )
            for result in RESULTS
        }

    def update(self, enriched: DataFrame) -> None:
        """Replace the results of only the files in `enriched`."""
        first_file = F.col("file_no") - F.pmod("file_no", F.lit(self._width))

        def replace_result(result: Result, df: DataFrame) -> None:
            table = self._tables[result.name]
            updates = df.withColumn("first_file", first_file)
            if table.is_new():
                table.replace_partitions(updates)
            else:
                table.replace_groups(materialize(updates, result.name), ["file_no"])

        for_both_results(enriched, replace_result, ["file_no"])

    def read_file(self, result: Result, file_no: int) -> DataFrame:
        """Read the rows of `result` for one file, scanning only that file's partition."""
        partition_df = self._tables[result.name].read(
            [str(file_no - file_no % self._width)]
        )
        return partition_df.filter(F.col("file_no") == file_no).drop("first_file")

    def read(self) -> DataFrame:
        """Return every file's top songs joined with its genre statistics."""
        tables = (self._tables[result.name] for result in (TOP_SONGS, GENRE_STATS))
        return join_chart_with_stats(
            *(table.read().drop("first_file") for table in tables), ["file_no"]
        )
