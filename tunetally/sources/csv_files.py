"""Read multiple CSV files, resolving columns from each file's own header.

Spark's CSV reader binds columns by position, so scanning files with different column orders
silently swaps values. This reader keeps each file's header alongside its content, so one scan
handles any number of layouts, large files are split across tasks, and no join is needed.

The unit of work is a *block*: a row holding the file's metadata columns, its `header` names and
the `lines` for a subset of its records.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tunetally.functions import csv_text
from tunetally.functions.casts import parse_as
from tunetally.functions.text import path_to_key
from tunetally.schemas import INT, LONG, STRING
from tunetally.scratch import materialize
from tunetally.sizing import get_task_count
from tunetally.sources import objects, paths

BLOCK_BYTES = 4 << 20
BLOCK_LINES = 50_000
TASK_BYTES = 128 << 20
# Extra columns over this limit, or with conflicting names, are packed into one JSON object column.
MAX_EXTRA_COLUMNS = 1000
OTHER_COLUMNS = "other_columns"

# Non-data files written by Spark and Hadoop: checksums, success markers and uncommitted output.
_METADATA_PATH_PATTERN = r"(?:\A|/)(?:\.[^/]*\.crc\z|_SUCCESS\z|_temporary/)"


def find_files(spark: SparkSession, location: str) -> tuple[str, DataFrame]:
    """Return the base directory and probed files, with `object_key`, for a file or directory tree."""
    if not paths.exists(spark, location):
        raise FileNotFoundError(f"No such file or folder: {location}")
    if paths.is_file(spark, location):
        file_path = paths.resolve(spark, location)[1]
        base_dir = file_path.getParent().toString()
        files = spark.range(1).select(F.lit(file_path.getName()).alias("path"))
    else:
        base_dir = location
        files = objects.list_files(spark, location)
    probed = with_headers(
        files.withColumn("object_key", path_to_key(F.col("path"))), base_dir
    )
    return base_dir, materialize(probed, "files")


def find_table_files(spark: SparkSession, location: str) -> tuple[str, DataFrame]:
    """Like `find_files`, but for data files read as a single table regardless of their headers.

    Raises `OSError` if any file is unreadable, since its rows would otherwise be silently dropped.
    """
    base_dir, files = find_files(spark, location)
    files = files.filter(~F.col("path").rlike(_METADATA_PATH_PATTERN))
    if (
        unreadable_files := files.filter(F.col("body_start").isNull())
        .select("path")
        .take(10)
    ):
        raise OSError(
            f"Cannot read {[row.path for row in unreadable_files]} in {base_dir}"
        )
    return base_dir, files


def with_headers(files: DataFrame, base_dir: str) -> DataFrame:
    """Probe each file at `path` and add its `header`, or null if it is unreadable or empty."""
    probed = objects.probe_files(files, base_dir)
    return probed.withColumn("header", csv_text.names(F.col("first_line"))).drop(
        "first_line"
    )


def with_extra_columns(
    schema: StructType, files: DataFrame, reserved: Sequence[str] = ()
) -> StructType:
    """Extend `schema` with extra string columns from the `files` that contain all of its columns.

    Spark column names are case-insensitive, so names that collide with each other or a `schema` or
    `reserved` name go into `OTHER_COLUMNS`, as do the least frequent beyond `MAX_EXTRA_COLUMNS`.
    """
    missing_cols = F.array_except(F.lit(schema.names), "header")
    extra_cols = F.explode(F.array_except("header", F.lit([*schema.names, ""]))).alias(
        "name"
    )
    counts = (
        files.filter(F.size(missing_cols) == 0)
        .select(extra_cols)
        .groupBy("name")
        .count()
    )
    candidates = [
        row.name
        for row in counts.orderBy(F.desc("count"), "name").take(MAX_EXTRA_COLUMNS + 1)
    ]
    name_counts = Counter(
        name.lower() for name in [*schema.names, *reserved, OTHER_COLUMNS, *candidates]
    )
    names = sorted(
        name
        for name in candidates[:MAX_EXTRA_COLUMNS]
        if name_counts[name.lower()] == 1
    )
    if len(names) < len(candidates):
        names.append(OTHER_COLUMNS)
    return StructType([*schema, *(StructField(name, STRING) for name in names)])


def read_blocks(
    files: DataFrame,
    base_dir: str,
    numbered: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the blocks for a materialized file listing that has been probed by `with_headers`.

    If `numbered` is set, `records_before` counts the records in the file's preceding blocks. This
    requires a second read of all but the last block of each uncompressed file.
    """
    body_start = F.col("body_start")
    file_size = F.col("size_bytes")
    total_bytes = files.agg(F.sum(file_size)).first()[0] or 0
    num_tasks = max(get_task_count(files.sparkSession), total_bytes // TASK_BYTES)
    is_splittable = ~F.col("compressed")
    block_starts = F.when(~is_splittable, F.array(body_start)).when(
        body_start < file_size,
        F.sequence(body_start, file_size - 1, F.lit(block_bytes)),
    )
    byte_ranges = (
        files.filter(body_start.isNotNull())
        .withColumn("start", F.explode(block_starts))
        .withColumn(
            "stop",
            F.least(F.when(is_splittable, F.col("start") + block_bytes), file_size),
        )
    )
    if not numbered:
        return _with_lines(byte_ranges, base_dir, num_tasks).drop("records_passed")
    non_final_ranges = byte_ranges.filter(F.col("stop") < file_size).select(
        "path", "start", "stop", "compressed"
    )
    line_counts = _with_lines(non_final_ranges, base_dir, num_tasks).select(
        "path", "stop", F.size("lines").alias("n")
    )
    running_total = F.sum("n").over(Window.partitionBy("path").orderBy("stop"))
    offsets = line_counts.select(
        "path", F.col("stop").alias("start"), running_total.alias("records_before")
    )
    # Force a sort-merge join: Spark can't estimate the block count, so broadcasting is unsafe.
    byte_ranges = byte_ranges.join(offsets.hint("merge"), ["path", "start"], "left")
    records_before = F.coalesce("records_before", "records_passed")
    blocks = _with_lines(byte_ranges, base_dir, num_tasks)
    return blocks.withColumn("records_before", records_before).drop("records_passed")


def read_parts(files: DataFrame, base_dir: str) -> DataFrame:
    """Read each small file at `path` as a single block. Quoted fields may contain line breaks."""
    text = F.make_valid_utf8(F.col("block").cast(STRING))
    parsed = {
        "header": csv_text.names(F.col("first_line")),
        "lines": csv_text.split_quoted_lines(text),
    }
    return (
        objects.fetch_files(files, base_dir)
        .withColumns(parsed)
        .drop("first_line", "block")
    )


def split_snapshot_lines(files: DataFrame) -> DataFrame:
    """Replace each file's full `content` with `header` and `lines` columns."""
    content = F.col("content")
    return files.withColumns(
        {
            "header": csv_text.names(csv_text.header_line(content)),
            "lines": csv_text.lines(csv_text.strip_header(content)),
        }
    ).drop("content")


def split_snapshot_blocks(
    files: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Split each file's `content` into numbered blocks, partitioned by `object_key` and offset."""
    last_line_index = F.greatest(F.array_size("lines") - 1, F.lit(0))
    block_starts = F.sequence(F.lit(0).cast(LONG), last_line_index, F.lit(block_lines))
    return (
        split_snapshot_lines(files)
        .withColumn("records_before", F.explode(block_starts))
        .withColumn(
            "lines",
            F.slice("lines", F.col("records_before").cast(INT) + 1, block_lines),
        )
        .repartition(get_task_count(files.sparkSession), "object_key", "records_before")
    )


def parse_records(
    blocks: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    allow_empty: bool = False,
) -> DataFrame:
    """Return one row per record: the `keep` columns, then the `schema` columns resolved by name.

    Empty, missing and unparsable values become null. In addition to block columns, `keep` may
    include `raw_line`, `surplus_fields` (negative if fields are missing) and, for numbered blocks,
    `record_no`. If `allow_empty` is set, a quoted empty field is parsed as an empty string.
    """
    positions = {
        f"_at_{index}": _header_index(name) for index, name in enumerate(schema.names)
    }
    lines = blocks.withColumns({**positions, "_width": F.size("header")}).select(
        "*", F.posexplode_outer("lines").alias("_line_no", "raw_line")
    )
    # Using an outer explode and a filter prevents the optimizer from splitting each block a second
    # time just to check that it is non-empty.
    records = (
        lines.filter(F.col("raw_line").isNotNull())
        .withColumn("_fields", csv_text.split_raw_fields(F.col("raw_line")))
        .withColumn("surplus_fields", F.size("_fields") - F.col("_width"))
        .withColumns(
            {name: _parse_field(F.col(name), allow_empty) for name in positions}
        )
    )
    if OTHER_COLUMNS in schema.names:
        extra_cols = F.array_except(
            "header", F.lit([n for n in schema.names if n != OTHER_COLUMNS])
        )
        extra_values = F.transform(
            extra_cols, lambda name: _parse_field(_header_index(name), allow_empty)
        )
        extra_json = F.to_json(F.map_from_arrays(extra_cols, extra_values))
        target_col = f"_at_{schema.names.index(OTHER_COLUMNS)}"
        records = records.withColumn(target_col, F.nullif(extra_json, F.lit("{}")))
    if "record_no" in keep:
        records = records.withColumn(
            "record_no", F.col("records_before") + F.col("_line_no") + 1
        )
    typed_cols = [
        parse_as(F.col(raw_col), field.dataType).alias(field.name)
        for raw_col, field in zip(positions, schema)
    ]
    return records.select(*keep, *typed_cols)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or all files under a directory, using `schema`."""
    base_dir, files = find_table_files(spark, location)
    return parse_records(read_blocks(files, base_dir), schema)


def _with_lines(byte_ranges: DataFrame, base_dir: str, num_tasks: int) -> DataFrame:
    lines = csv_text.lines(F.make_valid_utf8(F.col("block").cast(STRING)))
    return (
        objects.fetch_blocks(byte_ranges, base_dir, num_tasks)
        .withColumn("lines", lines)
        .drop("block")
    )


def _header_index(name: Column | str) -> Column:
    return (F.array_position("header", name) - 1).cast(INT)


def _parse_field(position: Column, allow_empty: bool) -> Column:
    raw_field = F.get("_fields", position)
    return F.when(
        ~raw_field.isin([""] if allow_empty else ["", '""']),
        csv_text.unquote(raw_field),
    )
