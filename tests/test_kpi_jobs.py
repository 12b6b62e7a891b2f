"""End-to-end tests for the enrichment and KPI jobs with CSV input and output."""

import csv
import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import example
from tests.building import at, make_dataframe, read_files, write_files
from tests.comparing import assert_matches_definition, assert_same_rows
from tunetally import Dataset, enrich, genre_stats, schemas, top_songs_per_genre
from tunetally.operators import kpis
from tunetally.plans.enrichment_job import run_enrichment
from tunetally.plans.kpi_job import PerFileResults
from tunetally.sources.tables import store, write_table


def enrich_files(
    spark, base_dir: Path, listen_files: dict[str, str], output: str = "enriched"
):
    write_files(base_dir, {"songs.csv": example.SONGS, "users/all.csv": example.USERS})
    write_files(base_dir / "listens", listen_files)
    paths = [str(base_dir / name) for name in ("listens", "songs.csv", "users", output)]
    return run_enrichment(spark, *paths)


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_extra_columns_pass_through_regardless_of_name(spark, tmp_path):
    files = {
        "a.csv": example.SECOND_FILE,
        "deep/b.csv": "user_id,app.version,track_id,listen_time\n2,1.0,t5,2024-06-25\n",
    }
    enriched = enrich_files(spark, tmp_path, files)
    assert_same_rows(
        enriched.select("user_id", "device", "`app.version`", "track_name"),
        [
            ("1", "web", None, "Alpha"),
            ("4", "phone", None, "Alpha"),
            ("2", None, "1.0", "None"),
        ],
    )


def test_conflicting_extra_columns_are_packed_into_json_column(spark, tmp_path):
    conflicts = "user_id,track_id,listen_time,Device,track_name,Device\n2,t5,2024-06-25,tv,mine,x\n"
    enriched = enrich_files(
        spark, tmp_path, {"a.csv": example.SECOND_FILE, "b.csv": conflicts}
    )
    assert_same_rows(
        enriched.select("track_name", "other_columns"),
        [("Alpha", '{"device":"web"}'), ("Alpha", '{"device":"phone"}')]
        + [("None", '{"Device":"tv","track_name":"mine"}')],
    )


def test_spark_metadata_and_temporary_files_are_ignored(spark, small_dir, tmp_path):
    data = Dataset(spark, small_dir)
    names = ["listens", "songs", "users"]
    for name in names:
        write_table(getattr(data, name)(), str(tmp_path / name), "csv")
    # Simulate write artifacts: a checksum file containing newlines and an uncommitted attempt.
    write_files(
        tmp_path / "listens",
        {".x.crc": b"\n1\n2", "_temporary/0.csv": example.FIRST_FILE},
    )
    enriched = run_enrichment(
        spark,
        *[str(tmp_path / name) for name in [*names, "out"]],
        listen_schema=schemas.LISTENS,
    )
    assert_matches_definition(enriched, small_dir, "enrich_listens")


def test_corrupt_input_file_raises(spark, tmp_path):
    # The gzip file is deliberately truncated.
    with pytest.raises(OSError, match="a.csv.gz"):
        enrich_files(
            spark,
            tmp_path,
            {"a.csv.gz": gzip.compress(example.FIRST_FILE.encode())[:-9]},
        )


def test_rerun_overwrites_output(spark, tmp_path):
    enrich_files(spark, tmp_path, {"a.csv": example.FIRST_FILE})
    assert enrich_files(spark, tmp_path, {"a.csv": example.SECOND_FILE}).count() == 2


@pytest.mark.parametrize("output", [".", "listens", "listens/out"])
def test_output_path_overlapping_input_is_rejected(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlap"):
        enrich_files(spark, tmp_path, {"a.csv": example.FIRST_FILE}, output)
    assert (tmp_path / "listens/a.csv").exists()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path, {"enriched/notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        enrich_files(spark, tmp_path, {"a.csv": example.FIRST_FILE})
    assert read_files(tmp_path / "enriched") == {"notes.txt": b"keep"}


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_enrichment(spark, *[str(tmp_path / name) for name in "abcd"])


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = ["", None, " a ", "a,b", '"', '""', "\\", '\\"', "#", "NA"]
    texts += ["a\nb", "a\r\nb", "\r", "\0"]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (text, timestamp, date(1970, 1, 1), -(2**63), 12345678901.25, text)
        for text in texts
    ]
    ddl = (
        "a STRING, time TIMESTAMP_NTZ, day DATE, whole BIGINT, average DOUBLE, z STRING"
    )
    assert_same_rows(
        store(make_dataframe(spark, ddl, rows), str(tmp_path / "out"), "csv"), rows
    )


def test_avg_listen_time_rounds_half_up_exactly(spark):
    cases = [
        (1_000_011, 960, 1041.67813),
        (-1_000_011, 960, -1041.67813),
        (1, 200_000, 0.00001),
        (5, 0, 0.0),
        (None, 0, 0.0),
        (None, 3, None),
    ]
    totals = make_dataframe(
        spark, "total_listen_time BIGINT, unique_listeners BIGINT", cases
    )
    assert [tuple(row) for row in kpis.with_avg_listen_time(totals).collect()] == cases


def test_user_join_fan_out_doubles_plays_but_not_unique_listeners(spark):
    enriched = enrich(
        make_dataframe(spark, schemas.EVENT, [("1", "t", at()), ("01", "t", at())]),
        make_dataframe(spark, schemas.SONGS, [("t", "Title", "rock", None, None, 10)]),
        make_dataframe(spark, schemas.USERS, [("1", "Ada"), ("1", "Ada L")]),
    )
    assert_same_rows(genre_stats(enriched), [(at().date(), "rock", 3, 2, 30, 15.0)])


def test_kpis_from_partial_aggregates_match_full_aggregation(spark, awkward_dir):
    enriched = Dataset(spark, awkward_dir).enriched()
    partials = kpis.pre_aggregate(enriched, per=["file_no", "device"])
    assert_same_rows(kpis.genre_stats_from_partials(partials), genre_stats(enriched))
    assert_same_rows(
        kpis.top_songs_from_partials(partials, k=2), top_songs_per_genre(enriched, k=2)
    )
