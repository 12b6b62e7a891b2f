"""Test the ingest workflow on a real filesystem, with failures injected at every stage."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyarrow import fs

from tests import example
from tests.building import (
    at,
    make_dataframe,
    make_notification,
    read_files,
    write_files,
)
from tests.comparing import assert_same_rows
from tunetally import enrich, schemas
from tunetally.plans.archival import archive_files
from tunetally.plans.intake import store_dead_letters
from tunetally.plans.ledger import STAGES
from tunetally.sources import objects
from tunetally.sources.tables import read_input

# The newer file has the smaller key, so it can only take precedence by modification time.
LANDING_FILES = {
    "raw/in_a.csv": example.FIRST_FILE,
    "raw/in/a.csv": example.SECOND_FILE,
    "raw/bad.csv": "user_id,listen_time\n",
    "raw/unannounced.csv": example.SECOND_FILE,
}
MESSAGES = [
    ("m1", at(), make_notification("in/a.csv", "in_a.csv")),
    ("m1", at(), make_notification("in/a.csv", "in_a.csv")),
    ("m2", at(), make_notification("bad.csv", "gone.csv", "in_a.csv")),
    ("m3", at(), "{oops"),
]
FINAL_LEDGER = [
    ("in_a.csv", "published", None, 9, 10, "archived/in_a.csv"),
    ("in/a.csv", "published", None, 2, 2, "archived/in/a.csv"),
    ("bad.csv", "rejected", "missing: track_id", None, None, "archived/bad.csv"),
    ("gone.csv", "rejected", "unreadable", None, None, None),
]


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    files = {"s": example.SONGS, "u": example.USERS}
    data_dir = write_files(tmp_path_factory.mktemp("tables"), files)
    return (
        read_input(spark, f"{data_dir}/s", schemas.SONG_DETAILS, "csv"),
        read_input(spark, f"{data_dir}/u", schemas.USER_DETAILS, "csv"),
    )


def test_archiving_is_idempotent_and_never_deletes_or_overwrites(spark, tmp_path):
    names = ["fresh", "copied", "clash", "blocked/x"]
    landing_dir = write_files(
        tmp_path / "landing", {f"raw/{n}": b"\xef\xbb\xbfnew" for n in names}
    )
    existing_files = {
        "copied": b"\xef\xbb\xbfnew",
        "clash": b"\xef\xbb\xbfold",
        "blocked": b"not a folder",
    }
    archive_dir = write_files(
        tmp_path / "archive",
        {f"raw/archived/{k}": v for k, v in existing_files.items()},
    )
    files_df = make_dataframe(
        spark, schemas.FILE_ID, [("raw", name) for name in [*names, "gone"]]
    )

    for _ in range(2):
        result_df = archive_files(files_df, landing_dir, archive_dir)
        assert_same_rows(
            result_df.selectExpr(
                "object_key", "status", "size_bytes", "error IS NULL", "left_behind"
            ),
            [
                (name, "archived", 6, True, name == "copied")
                for name in ("fresh", "copied")
            ]
            + [
                (n, "skipped", None, False, n != "gone")
                for n in ("clash", "blocked/x", "gone")
            ],
        )
        assert set(read_files(landing_dir)) == {
            "raw/copied",
            "raw/clash",
            "raw/blocked/x",
        }
        assert read_files(f"{archive_dir}/raw/archived") == existing_files | {
            "fresh": b"\xef\xbb\xbfnew"
        }


def test_cross_filesystem_archiving_verifies_copies(tmp_path, monkeypatch):
    source = objects._Folder(
        Path(write_files(tmp_path / "in", {"a": "one", "b": "two"})).as_uri()
    )
    target_fs = fs.SubTreeFileSystem(
        write_files(tmp_path / "out", {}), fs.LocalFileSystem()
    )
    monkeypatch.setattr(objects, "open_filesystem", lambda uri: (target_fs, "root"))
    assert source.move("a", "x/a", "elsewhere") == [(3, None, True)]
    assert read_files(tmp_path / "out") == {"root/x/a": b"one"}

    monkeypatch.setattr(
        objects.shutil, "copyfileobj", lambda src, dst, size: dst.write(b"?")
    )
    [(size_bytes, error, left_behind)] = source.move("b", "x/b", "elsewhere")
    assert size_bytes is None and "differs" in error and left_behind
    assert not (tmp_path / "out/root/x/b").exists()


def test_dead_letters_are_not_duplicated_on_rerun(spark, tmp_path):
    messages = [("a", at(), "?"), ("a", at(), "?"), ("b", at(), make_notification("x"))]
    store_dead_letters(
        make_dataframe(spark, schemas.QUEUE_MESSAGES, messages), str(tmp_path)
    )
    messages.append(("c", at(), '{"Records": 1}'))
    dead_letters_df = store_dead_letters(
        make_dataframe(spark, schemas.QUEUE_MESSAGES, messages), str(tmp_path)
    )
    assert_same_rows(
        dead_letters_df.select("message_id", "reason", "deliveries"),
        [("a", "not_json_object", 2), ("c", "bad_records", 1)],
    )
