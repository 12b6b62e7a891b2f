"""Tests for the shuffle volume, write volume and task size of the heavy jobs."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_dataframe, write_dataset, write_files
from tests.comparing import assert_same_rows, run_sql_definition
from tests.test_batch_cost import count_shuffled_and_written_rows
from tests.test_operators import largest_partition_share
from tests.test_physical_plans import explain_plan, count_plan_nodes
from tunetally import Dataset, schemas, sizing
from tunetally.discovery.similar_tracks import similar_tracks
from tunetally.models.genre_labels import predict_genres
from tunetally.operators.joins import fan_out_join
from tunetally.operators.kpis import pre_aggregate, with_day
from tunetally.operators.plays import transitions
from tunetally.plans.backfill import EnrichedHistory
from tunetally.plans.compaction import compact, get_partition_file_stats
from tunetally.quality.kpi_audits import compute_serving_drift
from tunetally.reports import charts
from tunetally.reports.genres import genre_stats_rollup
from tunetally.session import temporary_setting
from tunetally.sources import csv_files
from tunetally.sources.partitioned import PartitionedTable
from tunetally.streaming.daily_close import DailyClose
from tunetally.streaming.exact_kpis import CumulativeKpis
from tunetally.streaming.landing import LandingIngest


@pytest.fixture
def moved(spark, request):
    """Return a function that counts the rows an action shuffles or writes."""
    return lambda action, label="": count_shuffled_and_written_rows(
        spark, f"{request.node.name}{label}", action
    )


def random_history(
    spark, folder, num_users: int, plays_per_user: int, num_tracks: int, genres: int = 1
) -> Dataset:
    """Build a dataset where each user plays distinct tracks a minute apart, one file per user."""
    rng = random.Random(13)
    listens = [
        (
            f"u{user}",
            f"t{track}",
            at(days=user % 2, minutes=minute),
            None,
            user,
            at(days=user % 3),
        )
        for user in range(num_users)
        for minute, track in enumerate(rng.sample(range(num_tracks), plays_per_user))
    ]
    songs = [
        (f"t{track}", f"T{track}", f"g{track % genres}") for track in range(num_tracks)
    ]
    return Dataset(spark, write_dataset(folder, listens=listens, songs=songs))


def test_transitions_deduplicate_plays_across_midnight(spark):
    plays = [
        ("u", "a", at(seconds=-1)),
        ("u", "b", at(seconds=1799)),
        ("u", "c", at(days=1)),
    ]
    plays += [
        ("v", "a", at(minutes=-30)),
        ("v", "b", at()),
        ("v", "c", at(seconds=1801)),
    ]
    assert_same_rows(
        transitions(make_dataframe(spark, schemas.EVENT, plays * 3)), [("a", "b", 2)]
    )


def test_track_pairs_are_not_shuffled(spark, tmp_path, moved):
    dataset = random_history(spark, tmp_path, 100, 200, 8000)
    rows = []
    assert (
        moved(lambda: rows.extend(similar_tracks(dataset.listens()).collect()))
        < 30 * 100 * 200
    )
    assert_same_rows(rows, run_sql_definition(dataset.folder, "similar_tracks"))


def test_partition_load_and_row_deletion_do_not_shuffle(
    spark, tmp_path, moved, no_broadcasts
):
    listens = with_day(random_history(spark, tmp_path, 100, 20, 20).listens())
    table = PartitionedTable(spark, str(tmp_path / "table"), listens.schema)
    days = ["2024-06-03"]
    assert (
        moved(lambda: table.replace_partitions(listens, gather=False), "load") == 2000
    )
    assert (
        moved(lambda: table.thin_out(days, lambda df: df.filter("file_no > 0"))) < 2000
    )
    assert_same_rows(table.read(), listens.filter("file_no > 0"))


def test_genre_votes_are_not_shuffled_per_genre(spark, tmp_path, moved):
    dataset = random_history(spark, tmp_path, 20, 200, 1000, genres=200)
    assert (
        moved(lambda: predict_genres(dataset.songs(), dataset.listens()).collect())
        < 15 * 20 * 200
    )


def make_landing_job(spark, folder, files: dict[str, bytes]) -> LandingIngest:
    """Build a job that ingests one file per batch, with a catalogue of 20,000 tracks."""
    dataset = random_history(spark, folder, 1, 1, 20_000)
    landing = write_files(folder / "in", files)
    locations = str(folder / "job"), landing, str(folder / "archive")
    return LandingIngest(
        dataset.songs(), dataset.users(), *locations, files_per_batch=1
    )


def test_landing_job_shuffles_only_referenced_songs(
    spark, tmp_path, moved, no_broadcasts
):
    content = gzip.compress(
        b"user_id,track_id,listen_time\nu,t7,\n,,2024-06-03 00:00:00\n"
    )
    job = make_landing_job(spark, tmp_path, {"a.csv.gz": content})
    assert moved(job.take_landed) < 1000
    assert_same_rows(job.read().select("track_name"), [("T7",), (None,)])


def test_resumed_landing_job_does_not_shuffle_catalog(
    spark, tmp_path, moved, no_broadcasts
):
    def move_then_crash(files):
        original_move(files).collect()
        raise InterruptedError("made-up failure")

    header = b"user_id,track_id,listen_time\n"
    job = make_landing_job(spark, tmp_path, {"a.csv": header + b"u,t1,\n"})
    original_move, job._move = job._move, move_then_crash
    with pytest.raises(InterruptedError):
        job.take_landed()
    resumed_job = make_landing_job(spark, tmp_path, {"b.csv": header + b"u,t2,\n"})
    assert moved(resumed_job.take_landed) < 1000
    assert_same_rows(resumed_job.read().select("track_name"), [("T1",), ("T2",)])


def test_large_table_is_compacted_without_shuffle(
    spark, tmp_path, moved, no_broadcasts
):
    df = with_day(random_history(spark, tmp_path, 100, 20, 20).listens())
    df = df.select(F.when(F.col("file_no") > 9, F.col("day")).alias("day"), "track_id")
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema)
    df.repartition(4).write.parquet(table.path, partitionBy="day")
    assert moved(lambda: compact(table)) < 2.5 * 2000
    assert_same_rows(table.read(), df)
    assert [row.files for row in get_partition_file_stats(table).collect()] == [1, 1, 1]


def test_pre_aggregation_per_file_shuffles_each_listen_once(spark, moved):
    columns = (
        "file_no LONG, listen_time TIMESTAMP_NTZ, user_id STRING, track_name STRING"
    )
    rows = [(n % 7, at(), f"u{n}", f"T{n}") for n in range(500)]
    enriched = make_dataframe(
        spark, f"{columns}, track_genre STRING, duration_ms LONG", rows
    )
    assert moved(pre_aggregate(enriched, ["file_no"]).collect) == 500


def first_batch_cost(spark, folder, count_moved_rows, job_class) -> float:
    """Return the rows shuffled or written per listen for a first batch with one listen per user.

    The minimum is six: hot key detection, two joins, aggregation, repartitioning and the write.
    """
    dataset = random_history(spark, folder, 3000, 1, 1)
    job = job_class(dataset.songs(), dataset.users(), str(folder / "job"))
    batch = job.prepare(
        dataset.listens().withColumn("arrived_at", F.col("listen_time"))
    )
    return count_moved_rows(lambda: job.handle(batch, 0)) / 3000


def test_cumulative_kpis_skip_state_merge_for_new_days(
    spark, tmp_path, moved, no_broadcasts
):
    assert first_batch_cost(spark, tmp_path, moved, CumulativeKpis) < 6.5


def test_fan_out_join_distributes_hot_key_in_one_shuffle(spark, moved, no_broadcasts):
    df = spark.range(0, 4000, 1, 1).withColumn("key", F.col("id") % 4)
    pairs = fan_out_join(df, spark.range(4).toDF("key"), "key")
    assert moved(pairs.collect) < 1.5 * 4000
    assert largest_partition_share(pairs) < 1 / 3


def test_backfill_shuffles_listens_only_for_joins(
    spark, tmp_path, moved, no_broadcasts
):
    dataset = random_history(spark, tmp_path, 200, 20, 20)
    history = EnrichedHistory(
        dataset.listens(), dataset.songs(), dataset.users(), str(tmp_path / "table")
    )
    assert moved(history.load) < 3.5 * 4000
    assert history.table.read().count() == 4000


def test_transitions_shuffle_plays_once(spark, tmp_path, moved):
    listens = random_history(spark, tmp_path, 500, 10, 10).listens()
    assert moved(transitions(listens).collect) < 1.5 * 5000


@pytest.fixture
def outgrown(spark, tmp_path, monkeypatch) -> Dataset:
    """Yield a dataset whose listen history is 40 times the target task size."""
    dataset = random_history(spark, tmp_path, 200, 20, 20)
    monkeypatch.setattr(sizing, "_LEAST_TASK_BYTES", 1, raising=False)
    advisory_bytes = sizing.stored_bytes(dataset.listens()) // 10
    with temporary_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_bytes
    ):
        yield dataset


def test_rollup_partitions_scale_with_history_size(outgrown):
    plan = explain_plan(genre_stats_rollup(outgrown.enriched()))
    partition_counts = re.findall(r"hashpartitioning\(.*user_id#\d+, (\d+)\)", plan)
    assert partition_counts and min(map(int, partition_counts)) >= 40


def test_drift_audit_partitions_scale_with_history_size(outgrown):
    plan = explain_plan(compute_serving_drift(outgrown.enriched()))
    partition_counts = re.findall(
        r"hashpartitioning\(.*(?:user_id|track_name)#\d+, (\d+)\)", plan
    )
    assert partition_counts and min(map(int, partition_counts)) >= 40


def test_artist_chart_partitions_scale_with_history_size(outgrown, monkeypatch):
    monkeypatch.setattr(
        charts, "number_rows", lambda df, *_: df.withColumn("rank", F.lit(1))
    )
    plan = explain_plan(
        charts.artist_weekly_stats(outgrown.listens(), outgrown.songs())
    )
    partition_counts = re.findall(r"hashpartitioning\(.*user_id#\d+, (\d+)\)", plan)
    assert partition_counts and min(map(int, partition_counts)) >= 40


def test_daily_close_skips_state_merge_for_new_days(
    spark, tmp_path, moved, no_broadcasts
):
    assert first_batch_cost(spark, tmp_path, moved, DailyClose) < 6.5


def test_small_part_files_are_read_in_one_pass(spark, tmp_path):
    files = {
        "a": b'x,y\n"1\n2",3\n',
        "b": gzip.compress(b"y,x\n4,5\n"),
        "c": b"x\n",
        "d/e": b"",
    }
    folder = write_files(tmp_path, files)
    blocks = csv_files.read_parts(
        make_dataframe(spark, "path STRING", zip("abcdf")), folder
    )
    assert count_plan_nodes(blocks, "MapInArrow") == 1
    records = csv_files.parse_records(blocks, schemas.schema(x=schemas.STRING))
    assert_same_rows(records, [("1\n2",), ("5",)])
