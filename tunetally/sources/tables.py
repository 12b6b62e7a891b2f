"""Read and write whole tables as Parquet or as directories of CSV files with headers."""

import re
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tunetally.functions.casts import format_as_text, parse_as
from tunetally.functions.text import named
from tunetally.schemas import SONG_DETAILS, STRING, TIMESTAMP, USER_DETAILS
from tunetally.scratch import materialize
from tunetally.sources import csv_files, paths

FORMATS = ("parquet", "csv")

# Escape quotes by doubling them and preserve whitespace, so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An empty field is null and `""` is an empty string. The reader only distinguishes them if
# `nullValue` is non-empty, so use a sentinel made of Unicode noncharacters.
_NULL_MARKER = "\ufdd0\ufdef"
# Values may contain line breaks, so files are not splittable. Keep each small enough for one task.
_RECORDS_PER_CSV_FILE = 1_000_000
# Restarts rely on the `_SUCCESS` marker, so write it even if the cluster config disables it.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Part files from one write share a header; their names differ only in the numbers around the UUID.
_PART_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})[-.]c\d+")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, filling missing ones with null."""
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*schema.names)


def read_input(
    spark: SparkSession,
    location: str,
    schema: StructType,
    format: str,
    extras: bool = False,
) -> DataFrame:
    """Read an external input: a Parquet table, or CSV files whose headers may differ.

    With `extras`, CSV columns not in `schema` are kept as strings. Raises if a file is unreadable
    or has none of the expected columns. CSV is parsed once and materialized, so that joins are
    planned with accurate size statistics.
    """
    if not _is_csv(format):
        return spark.read.schema(schema).parquet(location)
    directory, files_df = csv_files.find_table_files(spark, location)
    if invalid_file := files_df.filter(
        ~F.arrays_overlap("header", F.lit(schema.names))
    ).first():
        raise OSError(
            f"Cannot read {invalid_file.path} in {directory} as CSV with {schema.names}"
        )
    if extras:
        schema = csv_files.with_extra_columns(
            schema, files_df, SONG_DETAILS.names + USER_DETAILS.names
        )
    records_df = csv_files.parse_records(
        csv_files.read_blocks(files_df, directory), schema
    )
    return materialize(records_df, "input")


def write_table(df: DataFrame, location: str, format: str, gzip: bool = False) -> None:
    """Overwrite the table at `location`. Sort order is preserved across files ordered by name.

    Raises if the location holds anything other than previous Spark output. With `gzip`, CSV is
    written as `part-*.csv.gz`; Parquet is always compressed.
    """
    paths.require_replaceable(df.sparkSession, location)
    if _is_csv(format):
        string_cols = [
            format_as_text(named(f.name), f.dataType).alias(f.name) for f in df.schema
        ]
        writer = df.select(*string_cols).write.options(
            maxRecordsPerFile=_RECORDS_PER_CSV_FILE, lineSep="\n", **_CSV_OPTIONS
        )
        if gzip:
            writer = writer.option("compression", "gzip")
    else:
        writer = df.write
    writer.option(_SUCCESS_MARKER_KEY, True).save(location, format, mode="overwrite")


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    format: str,
    gzip: bool = False,
) -> DataFrame:
    """Read the columns in `schema` from a table written by `write_table`.

    For CSV, read a single file or union every `*.csv` under a directory by column name, ignoring
    other files. Raises if no file matches. With `gzip`, `part-*.csv.gz` files are also read.
    """
    if not _is_csv(format):
        return spark.read.schema(schema).parquet(location)
    pattern = "{*.csv,part-*.csv.gz}" if gzip else "*.csv"
    listing_options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    part_files = (
        paths.exists(spark, location)
        and spark.read.text(location, **listing_options).inputFiles()
    )
    if not part_files:
        raise FileNotFoundError(f"No CSV file in {location}")
    write_ids = {_PART_FILE_PATTERN.sub(r"\1", uri) for uri in part_files}
    file_groups = (
        [(None, [location])]
        if len(write_ids) == 1
        else _group_parts_by_header(spark, location, part_files)
    )
    options = {
        "multiLine": True,
        "nullValue": _NULL_MARKER,
        **listing_options,
        **_CSV_OPTIONS,
    }
    dfs = [
        spark.read.csv(files, file_schema, **options)
        for file_schema, files in file_groups
    ]
    raw_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return raw_df.select(*[_cast_field(field) for field in schema])


def store(
    df: DataFrame, location: str, format: str = "parquet", gzip: bool = False
) -> DataFrame:
    """Overwrite the table at `location` with `df` and read it back."""
    write_table(df, location, format, gzip)
    return read_table(df.sparkSession, location, df.schema, format, gzip)


def store_once(
    spark: SparkSession,
    location: str,
    schema: StructType,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the Parquet table at `location`, first writing `compute()` if missing or incomplete."""
    if not paths.is_complete(spark, location):
        write_table(compute().select(*schema.names), location, "parquet")
    return read_table(spark, location, schema, "parquet")


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `location`, or return an empty DataFrame if it doesn't exist."""
    if not paths.exists(spark, location):
        return empty_table(spark, schema)
    return read_table(spark, location, schema, "parquet")


def _group_parts_by_header(
    spark: SparkSession, directory: str, part_files: list[str]
) -> list[tuple]:
    """Return a (schema, files) pair per distinct header, as Spark maps CSV columns by position."""
    root = paths.resolve(spark, directory)[1]
    prefix = f"{root.toUri().getPath()}/"
    relative_paths = [
        unquote(urlsplit(uri).path).removeprefix(prefix) for uri in part_files
    ]
    headers_df = csv_files.with_headers(
        spark.createDataFrame(zip(relative_paths), "path STRING"), directory
    )
    files_by_header = defaultdict(list)
    for path, header in headers_df.select("path", "header").dropna().collect():
        files_by_header[tuple(header)].append(
            paths.escape_glob(f"{root.toString()}/{path}")
        )
    return [
        (StructType([StructField(name, STRING) for name in header]), files)
        for header, files in files_by_header.items()
    ]


def _cast_field(field: StructField) -> Column:
    """Cast leniently to accept other tools' output, such as `7.0` for 7 or times without seconds."""
    raw_col = named(field.name)
    parsed_col = parse_as(raw_col, field.dataType)
    result_col = (
        F.coalesce(parsed_col, raw_col.try_cast(TIMESTAMP))
        if field.dataType == TIMESTAMP
        else parsed_col
    )
    return result_col.alias(field.name)


def _is_csv(format: str) -> bool:
    if format not in FORMATS:
        raise ValueError(f"Unknown format {format!r}; use one of {FORMATS}")
    return format == "csv"
