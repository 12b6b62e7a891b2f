"""Test replays, retractions, compaction and per-file directories on the example dataset."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests import example
from tests.building import at, read_files
from tests.comparing import assert_same_rows
from tests.test_ingest import SimulatedCrash, tables
from tunetally import enrich
from tunetally.plans import queries
from tunetally.plans.compaction import compact, get_partition_file_stats
from tunetally.sources import partitioned
from tunetally.sources.partitioned import PartitionedTable

__all__ = ["tables"]


def test_compaction_preserves_rows_after_crash_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    day_col = F.when(F.col("id") > 99, F.lit(example.DAY)).alias("day")
    input_df = spark.range(0, 6000, 1, 30).select(
        day_col, F.sha1((F.col("id") / 2).cast("int").cast("string"))
    )
    table = PartitionedTable(spark, str(tmp_path), input_df.toDF("day", "value").schema)
    input_df.toDF("day", "value").write.parquet(table.path, "append", partitionBy="day")
    target_bytes = 50_000
    null_partition_files = read_files(tmp_path / "day=__HIVE_DEFAULT_PARTITION__")

    def truncate_partition_and_crash(df, path, _):
        df.limit(0).drop("day").write.parquet(
            f"{path}/day={example.DAY}", mode="overwrite"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(partitioned, "_write_partitions", truncate_partition_and_crash)
        compact(table, target_bytes)
    compact(table, target_bytes)

    assert_same_rows(table.read(), input_df)
    _, num_files, total_bytes = get_partition_file_stats(table).dropna().first()
    assert (
        1 < num_files < 30
        and target_bytes / 2 <= total_bytes / num_files <= 2 * target_bytes
    )
    assert (
        read_files(tmp_path / "day=__HIVE_DEFAULT_PARTITION__") == null_partition_files
    )
    assert compact(table, target_bytes) == set()
