"""Test writing enriched listens as gzip-compressed CSV."""

import csv
import gzip

import pytest

from tests.building import at, make_dataframe, write_dataset, write_files
from tests.comparing import assert_same_rows
from tunetally import schemas
from tunetally.plans import enrichment_job
from tunetally.sources.tables import read_table, write_table

TITLES = [" a ", "a,b", 'say "a"', "a\nb", "\\", ""]


@pytest.fixture
def data_dir(tmp_path) -> str:
    listens = [("u", f"t{n % 7}", at(seconds=n), "web", 1, at()) for n in range(3500)]
    songs = [
        (f"t{n}", title, "rock", None, None, 1000) for n, title in enumerate(TITLES)
    ]
    return write_dataset(
        tmp_path / "data", listens=listens, songs=songs, users=[("u", "Ada")]
    )


def run(spark, data_dir: str, output, **options):
    input_paths = [
        f"{data_dir}/{name}.parquet" for name in ("listens", "songs", "users")
    ]
    return enrichment_job.run_enrichment(
        spark, *input_paths, str(output), "parquet", **options
    )


@pytest.mark.parametrize(
    "wish, above, suffix", [(False, 0, ".csv"), (True, 1 << 30, ".gz")]
)
def test_gzip_option_overrides_size_threshold(
    spark, data_dir, tmp_path, monkeypatch, wish, above, suffix
):
    monkeypatch.setattr(enrichment_job, "GZIP_ABOVE_BYTES", above)
    assert run(spark, data_dir, tmp_path / "enriched", gzip=wish).count() == 3500
    assert {part_file.suffix for part_file in tmp_path.glob("enriched/part-*")} == {
        suffix
    }


def test_other_csv_tables_ignore_compressed_files(spark, tmp_path):
    schema = schemas.schema(a=schemas.STRING)
    write_table(make_dataframe(spark, schema, [("kept",)]), str(tmp_path), "csv")
    write_files(tmp_path, {"part-9.csv.gz": gzip.compress(b"a\nignored\n")})
    assert_same_rows(read_table(spark, str(tmp_path), schema, "csv"), [("kept",)])
