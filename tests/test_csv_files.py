"""Test reading input CSV files. All files, including the corrupt ones, are synthetic."""

import csv
import gzip
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_dataframe, write_files
from tests.comparing import assert_same_rows
from tunetally.functions.casts import parse_time, parse_whole_number
from tunetally.functions.text import path_to_key, key_to_path
from tunetally.plans.intake import quarantine_records
from tunetally.schemas import FILE_ID, STRING, schema
from tunetally.sources import csv_files, objects

ABC_SCHEMA = schema(a=STRING, b=STRING, c=STRING)

values = st.text(alphabet=" ,\"\\'#;aé\U0001f3b5", max_size=5)
tables = st.tuples(
    st.permutations("abc"),
    st.lists(st.fixed_dictionaries(dict.fromkeys("abc", values)), max_size=6),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
    st.sampled_from(["", "\ufeff"]),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(tables, min_size=8, max_size=12))
def test_csv_writer_output_round_trips(spark, file_specs):
    contents, expected = [], []
    for key, (columns, records, quoting, line_terminator, bom) in enumerate(file_specs):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, columns, quoting=quoting, lineterminator=line_terminator
        )
        writer.writeheader()
        writer.writerows(records)
        contents.append((key, bom + buffer.getvalue()))
        expected += [
            (key, n, *(r[c] or None for c in "abc")) for n, r in enumerate(records, 1)
        ]
    blocks_df = csv_files.split_snapshot_blocks(
        make_dataframe(spark, "object_key INT, content STRING", contents), 2
    )
    assert_same_rows(
        csv_files.parse_records(blocks_df, ABC_SCHEMA, ["object_key", "record_no"]),
        expected,
    )


def test_large_file_is_split_across_tasks(spark, tmp_path):
    write_files(
        tmp_path, {"big.csv": "a,b\n" + "".join(f"{n},x\n" for n in range(20_000))}
    )
    folder, files_df = csv_files.find_files(spark, str(tmp_path))
    records_df = csv_files.parse_records(
        csv_files.read_blocks(files_df, folder, block_bytes=1000), ABC_SCHEMA
    )
    partition_sizes = [
        n for _, n in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_read_csv_tolerates_long_fields_and_invalid_utf8(spark, tmp_path):
    long_field = 'x""' * 50_000
    write_files(
        tmp_path,
        {"long.csv": f'a,b\n"{long_field}",1\n', "bytes.csv": b"a,b\n\xff,2\n"},
    )
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), ABC_SCHEMA),
        [('x"' * 50_000, "1", None), ("\ufffd", "2", None)],
    )


def test_compressed_file_is_read_in_numbered_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "_CHUNK_BYTES", 50)
    text = "a\r\n" + "".join(f"{n}\r\n\r\n" for n in range(1, 200))
    folder, files_df = csv_files.find_files(
        spark, write_files(tmp_path, {"a.gz": gzip.compress(text.encode())})
    )
    blocks_df = csv_files.read_blocks(files_df, folder, numbered=True)
    records_df = csv_files.parse_records(blocks_df, ABC_SCHEMA, ["record_no"]).select(
        "record_no", "a"
    )
    assert blocks_df.count() > 20
    assert_same_rows(records_df, [(n, str(n)) for n in range(1, 200)])


def test_read_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "TASK_BYTES", 10)
    folder, files_df = csv_files.find_files(
        spark, write_files(tmp_path, {"a.csv": "a\n" * 250})
    )
    assert csv_files.read_blocks(files_df, folder).rdd.getNumPartitions() == 50


def test_transient_read_error_is_propagated(tmp_path, monkeypatch):
    def raise_timeout(*_):
        raise TimeoutError("made-up failure")

    folder = objects._Folder(f"file://{write_files(tmp_path, {'a.csv': 'a'})}")
    monkeypatch.setattr(folder, "_open", raise_timeout)
    with pytest.raises(TimeoutError):
        folder.probe("a.csv")


def test_lists_files_recursively(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "_FOLDERS_PER_TASK", 3)
    monkeypatch.setattr(objects, "_NAMES_PER_BATCH", 2)
    paths = ["/".join(["d"] * depth + ["_f"]) for depth in range(7)]
    paths += [f"{n}/f" for n in range(9)] + [f"flat{n}" for n in range(9)]
    folder = write_files(tmp_path / "a b%20é", dict.fromkeys(paths, ""))
    assert_same_rows(objects.list_files(spark, folder), [(path,) for path in paths])


def test_key_to_path_is_reversible_and_prevents_path_traversal(spark):
    segments = ["", ".", "..", "...", "~", ".~", "..~~", "a", "a~"]
    keys = segments + [f"{first}/{second}" for first in segments for second in segments]
    path_col = key_to_path(F.col("key"))
    rows = (
        make_dataframe(spark, "key STRING", zip(keys))
        .select("key", path_col, path_to_key(path_col))
        .collect()
    )
    for key, path, decoded_key in rows:
        assert decoded_key == key and not {"", ".", ".."} & set(path.split("/"))


def test_lenient_casts(spark):
    timestamp_cases = {
        "2024-06-25": datetime(2024, 6, 25),
        "2024-06-25T01:02:03.5Z": datetime(2024, 6, 25, 1, 2, 3, 500_000),
        "2024-06-25 01:00:00+02:30": datetime(2024, 6, 24, 22, 30),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-06-25\n", "2024-06-25 01:00:00+25:00"]
        ),
    }
    integer_cases = {"1000.0": 1000, " -7.9 ": -7, str(2**63 - 1): 2**63 - 1}
    integer_cases |= dict.fromkeys(["1e3", "n/a", "", "1 2", "\u0663", str(2**63)])
    for parse, cases in (
        (parse_time, timestamp_cases),
        (parse_whole_number, integer_cases),
    ):
        parsed_df = make_dataframe(spark, "text STRING", zip(cases)).select(
            "text", parse(F.col("text"))
        )
        assert dict(parsed_df.collect()) == cases
