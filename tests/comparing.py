"""Helpers for comparing Spark results with expected rows and SQL definitions."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.building import TABLE_SCHEMAS
from tunetally.definitions import build_sql_definition

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql_definition(data_dir: str, name: str) -> list[tuple]:
    """Run a SQL definition in DuckDB and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(build_sql_definition(name)).fetchall()


def ordered(rows) -> list[tuple]:
    """Sort rows as tuples, nulls first. Doubles only break ties, as their last digits may differ."""

    def sort_key(row: tuple) -> list:
        exact_keys = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_keys + [(True, v) for v in row if isinstance(v, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual = ordered(actual)
    expected = ordered(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that column names, types and rows match the SQL definition `name`."""
    with connect(data_dir) as connection:
        expected = connection.sql(build_sql_definition(name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result, expected.fetchall())


def _values_match(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-13, abs_tol=1e-12)
    return mine == theirs
