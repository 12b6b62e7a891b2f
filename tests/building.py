"""Helpers for building small test inputs."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunetally import schemas

START = datetime(2024, 6, 3)

TABLE_SCHEMAS = {
    "listens": schemas.LISTENS,
    "songs": schemas.SONGS,
    "users": schemas.USERS,
    "landing_files": schemas.LANDING_FILES,
    "queue_messages": schemas.QUEUE_MESSAGES,
    "catalog_files": schemas.CATALOG_FILES,
    "repaired_messages": schemas.REPAIRED_MESSAGES,
    "reuploaded_files": schemas.LANDING_FILES,
    "withdrawal_requests": schemas.WITHDRAWAL_REQUESTS,
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on Monday, 3 June 2024."""
    return START + timedelta(**offset)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **tables) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(
    folder: Path, files: dict[str, str | bytes], mtime_offset: int = 0
) -> str:
    """Write files with modification times increasing in the given order."""
    folder.mkdir(parents=True, exist_ok=True)
    for mtime, (name, content) in enumerate(
        files.items(), start=1_720_000_000 + mtime_offset
    ):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (mtime, mtime))
    return str(folder)


def read_files(folder: Path | str) -> dict[str, bytes]:
    paths = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def make_notification(*keys: str, bucket: str = "raw") -> str:
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}} for key in keys
    ]
    return json.dumps({"Records": records})
