"""Jobs that load delivered files and messages into tables and quarantine invalid input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.notifications import DEAD_LETTERS, dead_letters
from tunetally.operators.validation import (
    checked_records,
    read_valid_listens,
    with_verdict,
)
from tunetally.schemas import DATE, LANDED_LISTENS, schema
from tunetally.scratch import cached, materialize
from tunetally.sources import csv_files
from tunetally.sources.partitioned import PartitionedTable
from tunetally.sources.tables import store


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed records of every valid listen file under `folder`, with its `object_key`."""
    folder, files = csv_files.find_files(spark, folder)
    return read_valid_listens(with_verdict(files), folder, keep=["object_key"])


def store_dead_letters(messages: DataFrame, rejects_path: str) -> DataFrame:
    """Upsert invalid `messages` into the dead-letter table at `rejects_path` and return it."""
    table = PartitionedTable(
        messages.sparkSession, rejects_path, schema(DEAD_LETTERS, day=DATE)
    )
    invalid_messages = dead_letters(messages).withColumn(
        "day", F.col("sent_at").cast(DATE)
    )
    with cached(invalid_messages):
        table.upsert(invalid_messages, ["message_id"])
    return table.read().drop("day")


def quarantine_records(
    blocks: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split the records of valid files into a clean and a quarantine table, and return both.

    `blocks` are numbered blocks of a folder or a snapshot; see `tunetally.sources.csv_files`.
    """
    is_invalid = F.col("reason").isNotNull()
    records = checked_records(blocks).withColumn(
        "raw_line", F.when(is_invalid, F.col("raw_line"))
    )
    records = materialize(records, "records")
    key_cols = ["object_key", "record_no"]
    return (
        store(
            records.filter(~is_invalid).select(*key_cols, *LANDED_LISTENS.names),
            clean_path,
        ),
        store(
            records.filter(is_invalid).select(*key_cols, "reason", "raw_line"),
            quarantine_path,
        ),
    )
