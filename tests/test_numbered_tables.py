"""Tests that numbered batch tables stay complete and cheap to open as batches accumulate."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import assert_same_rows
from tunetally.schemas import LONG, schema
from tunetally.sources.numbered import NumberedBatchTable


def write_folder(path: str, value: int, complete: bool = True) -> None:
    Path(path).mkdir(parents=True)
    pq.write_table(pa.table({"value": [value]}), f"{path}/part-0.parquet")
    if complete:
        Path(path, "_SUCCESS").touch()


def folders_read(table: NumberedBatchTable) -> set[str]:
    return {Path(file).parent.name for file in table.read().inputFiles()}


def test_roll_up_compacts_batches_into_fewer_directories(spark, tmp_path):
    table = NumberedBatchTable(spark, f"{tmp_path}/table", schema(value=LONG), fan_in=3)
    table.roll_up(0)
    assert table.last() == 0 and table.read().isEmpty()
    for batch_id in range(1, 23):
        write_folder(table.location(batch_id), batch_id)
        table.roll_up(batch_id)
        assert table.last() == batch_id
    assert folders_read(table) == {"1-9", "10-18", "19-21", "batch=22"}
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(1, 23)])


def test_incomplete_writes_are_not_read(spark, tmp_path):
    table = NumberedBatchTable(spark, f"{tmp_path}/table", schema(value=LONG), fan_in=2)
    for batch_id in (1, 2, 3):
        write_folder(table.location(batch_id), batch_id, complete=batch_id < 3)
    write_folder(f"{tmp_path}/table-rolled-up/1-2", 1, complete=False)
    assert_same_rows(table.read(), [(1,), (2,)])

    Path(table.location(3), "_SUCCESS").touch()
    write_folder(table.location(4), 4)
    for batch_id in (2, 4):
        table.roll_up(batch_id)
    assert folders_read(table) == {"1-4"}
    assert_same_rows(table.read(), zip([1, 2, 3, 4]))
    assert (tmp_path / "table-rolled-up/1-2/part-0.parquet").exists()
