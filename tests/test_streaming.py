"""Tests for streaming jobs with out-of-order data, batch replays and restarts."""

import gzip
import os
import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, example
from tests.building import (
    make_arrow_table,
    at,
    make_dataframe,
    read_files,
    write_dataset,
    write_files,
)
from tests.comparing import assert_matches_definition, assert_same_rows
from tunetally import Dataset, schemas
from tunetally.streaming import landing
from tunetally.streaming.daily_close import DailyClose
from tunetally.streaming.events import EventDeduplicator
from tunetally.streaming.landing import LandingIngest
from tunetally.streaming.notifications import LiveManifest
from tunetally.streaming.replay import deliveries
from tunetally.streaming.sessions import LiveSessions


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build the edge-case dataset, limited to a few days of listens to keep batches fast."""
    tables = awkward.tables()
    tables["listens"] = [
        row for row in tables["listens"] if not row[2] or row[2] < at(days=4)
    ] * 2
    return Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("stream-data"), **tables)
    )


def run_out_of_order_stream(job_factory, df, base_dir: Path):
    """Stream shuffled rows in three batches; the second fails before commit and is replayed."""
    spark, shuffled = df.sparkSession, df.collect()
    random.Random(7).shuffle(shuffled)
    (base_dir / "feed").mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table(df.schema, shuffled[part::3]),
            base_dir / f"feed/{part}.parquet",
        )
    reader = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
    handled_batch_ids = []

    def run_job():
        job = job_factory(str(base_dir / "job"))
        original_handle = job.handle

        def handle_then_crash_once(batch_df, batch_id):
            original_handle(batch_df, batch_id)
            handled_batch_ids.append(batch_id)
            if handled_batch_ids == [0, 1]:
                raise InterruptedError("made-up failure")

        job.handle = handle_then_crash_once
        job.catch_up(reader.parquet(str(base_dir / "feed")))
        return job

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_job()
    job = run_job()
    assert handled_batch_ids == [0, 1, 1, 2]
    return job


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [(EventDeduplicator, "stream_dedup_listens"), (LiveSessions, "stream_sessions")],
)
def test_event_jobs_handle_out_of_order_data_and_replay(
    spark, data, tmp_path, job_type, definition
):
    job = run_out_of_order_stream(partial(job_type, spark), data.listens(), tmp_path)
    assert_matches_definition(job.read(), data.folder, definition)


def test_daily_close_diverts_late_and_null_timestamp_listens_exactly_once(
    data, tmp_path
):
    job = run_out_of_order_stream(
        partial(DailyClose, data.songs(), data.users()), data.listens(), tmp_path
    )
    assert_matches_definition(job.read(), data.folder, "stream_daily_close")
    expected = [
        (*row, "late" if row.listen_time else "untimed")
        for row in data.listens().collect()
        if not row.listen_time
        or row.arrived_at.date() - row.listen_time.date() > timedelta(days=1)
    ]
    assert {row[-1] for row in expected} == {"late", "untimed"}
    assert_same_rows(job.diverted.read().drop("batch"), expected)


def test_late_listen_does_not_rewrite_closed_day_partition(spark, data, tmp_path):
    job = DailyClose(data.songs(), data.users(), str(tmp_path))
    snapshots = []
    for batch_id, arrival in enumerate([at(days=1, hours=23), at(days=2)]):
        listens = make_dataframe(
            spark, schemas.LISTENS, [("1", "t1", at(), None, batch_id, arrival)]
        )
        job.handle(job.prepare(listens), batch_id)
        snapshots.append(read_files(tmp_path / f"genre_stats/day={at().date()}"))
    assert snapshots[0] and snapshots[0] == snapshots[1]
    assert_same_rows(job.read(), [(at().date(), "rock", 1, 1, 200_000, 1)])


def test_manifest_and_dead_letters_handle_out_of_order_data_and_replay(
    spark, data, tmp_path
):
    job = run_out_of_order_stream(
        partial(LiveManifest, spark, shards=3), data.queue_messages(), tmp_path
    )
    assert_matches_definition(job.read(), data.folder, "stream_file_events")
    assert_matches_definition(job.rejects(), data.folder, "dead_letter_messages")


def test_late_plays_extend_and_merge_sessions_across_days(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    long_session_minutes = range(1500, 6000, 30)
    steps = [
        ([1450], [(1450, 1450, 1)]),
        # The session now starts a day earlier, which empties its old partition.
        ([1430, 1450], [(1430, 1450, 2)]),
        (long_session_minutes, [(1430, 1450, 2), (1500, 5970, 150)]),
        ([6000], [(1430, 1450, 2), (1500, 6000, 151)]),
        ([1475], [(1430, 6000, 154)]),
    ]
    for batch_id, (minutes, sessions) in enumerate(steps):
        plays = [("u", "t", at(minutes=minute)) for minute in minutes]
        job.handle(make_dataframe(spark, schemas.EVENT, plays), batch_id)
        expected = [
            ("u", at(minutes=start), at(minutes=end), n) for start, end, n in sessions
        ]
        assert_same_rows(job.read(), expected)


def test_landed_files_are_ingested_exactly_once_before_archiving(
    data, tmp_path, monkeypatch
):
    # The last file is deliberately truncated to simulate corruption.
    gzipped = gzip.compress(example.SECOND_FILE.encode())
    valid = {
        "in/0.csv": example.SECOND_FILE,
        "in/1.csv": example.SECOND_FILE,
        "2.csv.gz": gzipped,
    }
    files = valid | {
        "bad.csv": "user_id\n1\n",
        "empty.csv": "",
        "cut.csv.gz": gzipped[:-4],
    }
    dirs = (
        str(tmp_path / "job"),
        write_files(tmp_path / "a b", files),
        str(tmp_path / "archive"),
    )
    job = LandingIngest(data.songs(), data.users(), *dirs, files_per_batch=2, fan_in=2)
    original_store_once = landing.store_once

    def run_until_crash(failing_step: str) -> None:
        def crash_before_storing(spark, location, columns, compute):
            if location.endswith(failing_step):
                compute().collect()
                raise InterruptedError("made-up failure")
            return original_store_once(spark, location, columns, compute)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(landing, "store_once", crash_before_storing)
            job.catch_up(job.watch())

    run_until_crash("enriched/batch=1")
    assert read_files(tmp_path / "archive") == {}
    run_until_crash("moves/batch=1")
    assert set(read_files(tmp_path / "archive")) == {
        "archived/in/0.csv",
        "archived/in/1.csv",
    }

    job.catch_up(job.watch())
    reasons = {"bad.csv": "missing: track_id, listen_time"}
    assert_same_rows(
        job.summary().select("object_key", "reason", "listen_rows", "enriched_rows"),
        [
            (k, None, 2, 2) if k in valid else (k, reasons.get(k, "unreadable"), 0, 0)
            for k in files
        ],
    )
    assert job.rejected().count() == 3
    assert {Path(file).parent.name for file in job.moves().inputFiles()} == {
        "1-2",
        "batch=3",
    }
    assert_same_rows(
        job.moves().select("object_key", "error"), [(key, None) for key in files]
    )
    assert read_files(tmp_path / "a b") == {}


def test_running_job_ingests_old_files_hidden_files_and_reused_filenames(
    data, tmp_path
):
    landing_dir = write_files(tmp_path / "landing", {})
    job = LandingIngest(
        data.songs(),
        data.users(),
        f"{tmp_path}/job",
        landing_dir,
        f"{tmp_path}/archive",
        4,
    )
    query = job.start(job.watch(), every="1 second")
    try:
        for batch_id, names in enumerate(
            [["a", "same"], ["a", "same", "1970", "_b"]], start=1
        ):
            files = dict.fromkeys(names, example.SECOND_FILE)
            files["a"] = example.SECOND_FILE.replace("web", f"tv{batch_id}")
            upload_dir = write_files(tmp_path / "upload", files)
            for name in names:
                os.utime(f"{upload_dir}/{name}", (0, 0))
            os.replace(upload_dir, f"{landing_dir}/in")
            while not (tmp_path / f"job/moves/batch={batch_id}/_SUCCESS").exists():
                assert (
                    not query.awaitTermination(0.5) and len(query.recentProgress) < 20
                )
    finally:
        query.stop()
    row_counts = job.read().groupBy("object_key").count()
    assert_same_rows(
        row_counts, [("in/a", 4), ("in/same", 2), ("in/1970", 2), ("in/_b", 2)]
    )
    assert_same_rows(job.rejected(), [("in/same", "unchanged")])
    assert read_files(landing_dir) == {} and "archived-2/in/a" in read_files(
        tmp_path / "archive"
    )


def test_failed_archive_move_is_retried_without_reingesting(data, tmp_path):
    archive_dir = write_files(
        tmp_path / "archive", {"archived": "a file where the folder should be"}
    )
    landing_dir = write_files(tmp_path / "landing", {"a.csv": example.SECOND_FILE})
    job = LandingIngest(
        data.songs(), data.users(), str(tmp_path / "job"), landing_dir, archive_dir
    )
    job.take_landed()
    job.take_landed()
    assert_same_rows(
        job.moves().selectExpr("error IS NULL", "left_behind"), [(False, True)]
    )
    (tmp_path / "archive/archived").unlink()
    job.take_landed()
    assert_same_rows(
        job.moves().selectExpr("error IS NULL", "left_behind"), [(True, False)]
    )
    assert job.read().count() == 2 and list(read_files(archive_dir)) == [
        "archived/a.csv"
    ]


def test_deliveries_contain_each_row_once_in_arrival_order(data):
    batches = [batch.collect() for batch in deliveries(data.listens(), "arrived_at", 4)]
    assert len(batches) == 4
    assert_same_rows([row for batch in batches for row in batch], data.listens())
    for earlier, later in zip(batches, batches[1:]):
        assert max(row.arrived_at for row in earlier) < min(
            row.arrived_at for row in later
        )
