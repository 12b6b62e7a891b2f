"""Test the CLI using the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import example
from tests.building import (
    make_arrow_table,
    at,
    make_notification,
    read_files,
    write_files,
)
from tests.comparing import assert_matches_definition, assert_same_rows
from tunetally import cli, schemas


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner whose path options default to `tmp_path/<option name>`."""
    monkeypatch.setattr(cli, "session_builder", lambda name: SparkSession.builder)
    write_files(tmp_path, {"songs/a.csv": example.SONGS, "users/a.csv": example.USERS})

    def run_command(command: str, path_options: str, **path_overrides: str) -> None:
        paths = {name: name for name in path_options.split()} | path_overrides
        cli.main(
            command.split()
            + [f"--{name}={tmp_path / path}" for name, path in paths.items()]
        )

    return run_command


def test_enrich_kpis_and_load_items_end_to_end(spark, run, tmp_path):
    write_files(tmp_path, {"listens/a.csv": example.FIRST_FILE})
    run("enrich", "listens songs users", output="enriched")
    run("kpis", "enriched", output="results")
    run("load-items", "results serving")
    items_df = spark.read.parquet(str(tmp_path / "serving/top_songs_per_genre"))
    assert_same_rows(
        items_df.select("item.track_name"), [row[2:3] for row in example.TOP_SONGS]
    )


def test_ingest(spark, run, tmp_path):
    write_files(tmp_path, {"landing/raw/a.csv": example.FIRST_FILE})
    messages = make_arrow_table(
        schemas.QUEUE_MESSAGES, [("m", at(), make_notification("a.csv"))]
    )
    pq.write_table(messages, tmp_path / "messages")
    run("ingest", "messages songs users landing output serving archive")
    genre_stats_df = spark.read.parquet(str(tmp_path / "serving/genre_stats"))
    assert_same_rows(
        genre_stats_df.select(schemas.GENRE_STATS.names), example.GENRE_STATS
    )


def test_watch(spark, run, tmp_path):
    write_files(tmp_path, {"landing/a.csv": example.FIRST_FILE})
    run("watch", "songs users landing output archive")
    assert spark.read.parquet(str(tmp_path / "output/enriched")).count() == 10
    assert list(read_files(tmp_path / "archive")) == ["archived/a.csv"]


def test_quarantine(spark, run, tmp_path):
    write_files(tmp_path, {"landing/a.csv": example.FIRST_FILE})
    run("quarantine", "landing clean quarantine")
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantined_df.select("record_no", "reason"), [(8, "no_user"), (9, "bad_time")]
    )


def test_compact(spark, run, tmp_path):
    input_df = spark.range(0, 9, 1, 3).selectExpr("id", "DATE '2024-06-03' AS day")
    input_df.write.parquet(str(tmp_path / "table"), partitionBy="day")
    run("compact", "table")
    compacted_df = spark.read.parquet(str(tmp_path / "table"))
    assert len(compacted_df.inputFiles()) == 1
    assert_same_rows(compacted_df, input_df)


def test_query(spark, run, tmp_path, small_dir):
    run("query weekly_retention", "output", data=small_dir)
    output_df = spark.read.parquet(str(tmp_path / "output"))
    assert_matches_definition(output_df, small_dir, "weekly_retention")
