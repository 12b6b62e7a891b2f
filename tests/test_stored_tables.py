"""Tests for updates to serving tables, the song catalog and the enriched history."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import at, make_dataframe, read_files
from tests.comparing import assert_same_rows
from tunetally import schemas
from tunetally.plans.backfill import BackfillMismatchError, EnrichedHistory
from tunetally.plans.dimensions import song_catalog
from tunetally.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from tunetally.sources import partitioned
from tunetally.sources.partitioned import BatchLog, PartitionedTable

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
TABLE_SCHEMA = schema(day=DATE, key=STRING, value=STRING, version=LONG)
KEYS = ["day", "key"]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path / "table"), TABLE_SCHEMA)


def test_upsert_matches_null_keys_and_keeps_highest_version(spark, table):
    first = [
        (None, None, "old", 1),
        (MONDAY, "a", "newest", 9),
        (MONDAY, "b", "other", 1),
    ]
    second = [
        (None, None, "new", 1),
        (MONDAY, "a", "late", 2),
        (TUESDAY, "a", "added", 2),
    ]
    assert table.read().isEmpty()
    for rows in (first, second, second):
        assert (
            table.upsert(make_dataframe(spark, TABLE_SCHEMA, rows), KEYS, ["version"])
            == 3
        )
    assert_same_rows(table.read(), [second[0], first[1], first[2], second[2]])
    assert spark.read.parquet(table.path).count() == 4


def test_upsert_recovers_from_crash_during_partition_overwrite(
    spark, table, monkeypatch
):
    table.upsert(make_dataframe(spark, TABLE_SCHEMA, [(MONDAY, "kept", "x")]), KEYS)
    update = make_dataframe(spark, TABLE_SCHEMA, [(MONDAY, "added", "y")])

    def truncate_partition_and_crash(self, df):
        df.limit(0).drop("day").write.parquet(
            f"{self.path}/day={MONDAY}", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable, "replace_partitions", truncate_partition_and_crash
        )
        table.upsert(update, KEYS)
    table.upsert(update, KEYS)
    assert_same_rows(table.read().select("key"), [("kept",), ("added",)])


def test_partially_staged_rows_are_not_applied(spark, table):
    df = make_dataframe(spark, TABLE_SCHEMA, [(MONDAY, "a"), (MONDAY, "b")])
    table.upsert(df, KEYS)
    table.upsert(df, KEYS)
    df.limit(1).write.parquet(f"{table.path}/_staging/rows", mode="overwrite")
    table.upsert(make_dataframe(spark, TABLE_SCHEMA, [(TUESDAY, "c")]), KEYS)
    assert_same_rows(table.read().select("key"), zip("abc"))


def test_batch_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TABLE_SCHEMA)
    for batch_id, day in ((0, MONDAY), (1, None), (1, None), (2, MONDAY)):
        log.append(make_dataframe(spark, TABLE_SCHEMA, [(day, "k")]), batch_id)
    assert_same_rows(
        log.read().select("batch", "day"), [(0, MONDAY), (1, None), (2, MONDAY)]
    )
    assert log.partitions_of(1) == [None] and log.partitions_of(3) == []
    assert log.read_batch(2).count() == 1


def test_interrupted_compaction_loses_no_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "_FEW_FOLDERS", 2)
    log = BatchLog(spark, str(tmp_path), TABLE_SCHEMA)
    rows = [(MONDAY, key) for key in "abcd"]
    for batch_id, row in enumerate(rows):
        log.append(make_dataframe(spark, TABLE_SCHEMA, [row]), batch_id)

    def truncate_partition_and_crash(*_):
        empty_df = spark.range(0).withColumn("batch", F.lit(0))
        empty_df.write.parquet(
            f"{log.path}/day={MONDAY}", "overwrite", partitionBy="batch"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "side_by_side", truncate_partition_and_crash)
        log.compact([str(MONDAY)], before=3)
    assert_same_rows(log.read().select(KEYS), rows)
    log.append(make_dataframe(spark, TABLE_SCHEMA, rows[3:]), 3)
    assert_same_rows(log.read().select("key", "batch"), zip("abcd", [2, 2, 2, 3]))
    assert len(list(tmp_path.glob("day=*/batch=*"))) == 2


def test_catalog_merge_is_atomic_and_idempotent(spark, tmp_path):
    catalog = song_catalog(spark, str(tmp_path))
    songs = [("a", "A", "rock"), ("a", "A", "pop"), ("b", "B")]
    catalog.replace(make_dataframe(spark, schemas.SONGS, songs))
    original_rows = catalog.read().collect()
    export_schema = schema(
        schema(object_key=STRING, modified_at=TIMESTAMP), schemas.SONG_DETAILS
    )
    exported = make_dataframe(spark, export_schema, [("x.csv", at(), "a", "A", "jazz")])

    failing_expr = F.when(
        F.col("track_id") == "a", F.raise_error("made-up failure").cast(STRING)
    )
    with pytest.raises(PySparkException):
        catalog.merge(exported.repartition(2).withColumn("artists", failing_expr))
    assert catalog.version() == 1
    assert_same_rows(catalog.read(), original_rows)

    for _ in range(2):
        catalog.merge(exported)
        genres = catalog.read().select("track_id", "track_genre")
        assert_same_rows(genres, [("a", "jazz"), ("b", None)])
    assert_same_rows(catalog.read(version=1), original_rows)


def test_backfill_rewrites_only_requested_days_and_coverage_check_detects_gaps(
    spark, tmp_path
):
    songs = make_dataframe(
        spark, schemas.SONGS, [("t", "T", "rock"), ("t", "T", "pop")]
    )
    users = make_dataframe(spark, schemas.USERS, [("1", None)])
    rows = [("1", "t", time, None, 1) for time in (at(), at(days=1), None)]

    def make_history(listens: list[tuple]) -> EnrichedHistory:
        return EnrichedHistory(
            make_dataframe(spark, schemas.LISTENS, listens), songs, users, str(tmp_path)
        )

    make_history(rows).load()
    monday_files = read_files(tmp_path / f"day={MONDAY}")
    extended = make_history(
        rows + [("2", "x", at(days=1, hours=23), None, 2), ("1", None, None, None, 2)]
    )
    with pytest.raises(BackfillMismatchError):
        extended.verified_coverage()

    extended.load([str(TUESDAY), None])
    assert read_files(tmp_path / f"day={MONDAY}") == monday_files
    assert_same_rows(
        extended.verified_coverage(),
        [(MONDAY, 2, 1, 1, 0, 0), (TUESDAY, 3, 2, 2, 1, 1), (None, 3, 2, 2, 1, 0)],
    )

    monday_only = make_history(rows[:1])
    monday_only.load([str(TUESDAY), None])
    assert_same_rows(monday_only.verified_coverage(), [(MONDAY, 2, 1, 1, 0, 0)])
