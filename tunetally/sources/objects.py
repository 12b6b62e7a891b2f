"""Distributed file operations on the paths listed in a DataFrame.

Spark's readers need paths collected to the driver, fail on missing files, and skip empty files and
names that start with `_` or `.`. All of these occur in a landing zone. This module keeps the file
list in a DataFrame, whose `path` column is relative to a root directory. Python only handles byte
I/O on the executors; the text is parsed in the JVM.
"""

import codecs
import errno
import gzip
import io
import os
import posixpath
import shutil
import sys
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tunetally.schemas import BINARY, BOOLEAN, LONG, STRING, TIMESTAMP, schema
from tunetally.scratch import materialize
from tunetally.sizing import get_task_count
from tunetally.sources import paths

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text never starts with these magic bytes, so gzip is detected regardless of the file extension.
_GZIP_SIGNATURE = b"\x1f\x8b"
# Concurrent requests per task on remote storage, where I/O latency dominates.
_REMOTE_THREADS = 16
# Per-task listing limits. Past either one, remaining subdirectories are redistributed across tasks.
_FOLDERS_PER_TASK = 500
_ENTRIES_PER_TASK = 100_000
_NAMES_PER_BATCH = 10_000
_CHUNK_BYTES = 4 << 20
# Errors caused by a file or its path. Others may be transient, so they fail the task for a retry.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    pa.ArrowInvalid,
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
)


def list_files(
    spark: SparkSession,
    root: str,
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Recursively list each file's `path` under `root`. `keep` materializes each pass by name."""
    dirs_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("folder"))
    listings = []
    while not listings or not dirs_df.isEmpty():
        result_schema = schema(path=STRING)
        num_tasks = None if listings else 1
        entries_df = _flat_map_files(
            dirs_df,
            root,
            _Folder.walk,
            ["folder"],
            result_schema,
            _NAMES_PER_BATCH,
            num_tasks,
        )
        listings.append(keep(entries_df.select("path"), f"listing-{len(listings)}"))
        dirs_df = listings[-1].where(F.col("path").endswith("/")).toDF("folder")
    return reduce(lambda a, b: a.union(b), listings).where(~F.col("path").endswith("/"))


def list_children(dirs_df: DataFrame, root: str) -> DataFrame:
    """Return one `path` row per entry of each existing `folder`. Directory names end in `/`."""
    return _flat_map_files(
        dirs_df, root, _Folder.children, ["folder"], schema(path=STRING)
    )


def probe_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add `size_bytes`, `stored_at`, the first non-empty line, its end offset and `compressed`.

    All are null for a missing file, and the last three are null for an unreadable one. Only the
    start of an uncompressed file is read; a compressed file is read in full to detect corruption.
    """
    result_schema = schema(
        size_bytes=LONG,
        stored_at=TIMESTAMP,
        first_line=STRING,
        body_start=LONG,
        compressed=BOOLEAN,
    )
    return _flat_map_files(files_df, root, _Folder.probe, ["path"], result_schema)


def stat_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add `size_bytes` and `stored_at` without opening the files; null for a missing file."""
    return _flat_map_files(
        files_df,
        root,
        _Folder.stat,
        ["path"],
        schema(size_bytes=LONG, stored_at=TIMESTAMP),
    )


def fetch_blocks(
    ranges_df: DataFrame, root: str, num_tasks: int | None = None
) -> DataFrame:
    """Add a `block` column with the bytes of the lines that begin in the range [`start`, `stop`).

    Compressed files are not splittable, so a single range yields all of a file's blocks. For each
    block, `records_passed` is the number of preceding records in the range.
    """
    result_schema = schema(block=BINARY, records_passed=LONG)
    input_cols = ["path", "start", "stop", "compressed"]
    return _flat_map_files(
        ranges_df, root, _Folder.blocks, input_cols, result_schema, 16, num_tasks
    )


def fetch_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read each small file once, adding its `first_line` and the remaining bytes as `block`.

    Files that are unreadable or have no content after the first line are dropped.
    """
    return _flat_map_files(
        files_df,
        root,
        _Folder.whole,
        ["path"],
        schema(first_line=STRING, block=BINARY),
        16,
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its `path`. Task retries are idempotent."""
    contents_df = files_df.select("path", F.col("content").cast(BINARY))
    written_df = _flat_map_files(
        contents_df, root, _Folder.write, ["path", "content"], schema(size_bytes=LONG)
    )
    written_df.write.format("noop").mode("append").save()


def move_files(files_df: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Move each `path` to `target_path`, adding `copy_bytes` on success or `error` on failure.

    Moves run lazily, when the result is evaluated, and are idempotent. Within a file system, a
    move is a rename. Across file systems, the file is copied and the copy is verified. Nothing is
    deleted or overwritten, so the source remains if it was copied or the target already exists;
    `left_behind` flags these cases. An existing target with different content is an error.
    """
    action = partial(
        _Folder.move, target_uri=paths.as_uri(files_df.sparkSession, target_root)
    )
    result_schema = schema(copy_bytes=LONG, error=STRING, left_behind=BOOLEAN)
    return _flat_map_files(
        files_df, source_root, action, ["path", "target_path"], result_schema
    )


def compare_files(files_df: DataFrame, root: str, other_root: str) -> DataFrame:
    """Add `identical`, true if `path` and `other_path` both exist and have the same content."""
    action = partial(
        _Folder.compare, other_uri=paths.as_uri(files_df.sparkSession, other_root)
    )
    return _flat_map_files(
        files_df, root, action, ["path", "other_path"], schema(identical=BOOLEAN)
    )


def _flat_map_files(
    files_df: DataFrame,
    root: str,
    action: Callable[..., Iterable[tuple]],
    input_cols: list[str],
    result_schema: StructType,
    batch_size: int = 256,
    num_tasks: int | None = None,
) -> DataFrame:
    """Repartition `files_df` and emit one row per result of `action(folder, *input_values)`.

    Tasks emit batches of up to `batch_size` rows. Binary input columns hold file contents, which
    are passed to the action but dropped from the output.
    """
    spark = files_df.sparkSession
    uri = paths.as_uri(spark, root)
    passthrough_schema = StructType(
        [field for field in files_df.schema if field.dataType != BINARY]
    )
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in result_schema}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = _Folder(uri)
        chunks = (
            b.slice(i, batch_size)
            for b in batches
            for i in range(0, b.num_rows, batch_size)
        )
        with ThreadPoolExecutor(_REMOTE_THREADS) as pool:
            map_fn = map if folder.is_local else pool.map
            for chunk in chunks:
                input_values = [chunk.column(name).to_pylist() for name in input_cols]
                outputs = enumerate(map_fn(partial(action, folder), *input_values))
                results = (
                    (index, *result) for index, output in outputs for result in output
                )
                for result_batch in batched(results, batch_size):
                    row_indices, *columns = zip(*result_batch)
                    output_batch = chunk.select(passthrough_schema.names).take(
                        pa.array(row_indices)
                    )
                    for (name, dtype), column in zip(arrow_types.items(), columns):
                        output_batch = output_batch.append_column(
                            name, pa.array(column, dtype)
                        )
                    yield output_batch

    partition_keys = [name for name in input_cols if name in passthrough_schema.names]
    repartitioned_df = files_df.repartition(
        num_tasks or get_task_count(spark), *partition_keys
    )
    return repartitioned_df.mapInArrow(
        process_partition, schema(passthrough_schema, result_schema)
    )


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI, which may use Hadoop's `s3a` scheme."""
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def _decompress_if_gzipped(raw_file: io.BufferedReader) -> io.BufferedIOBase:
    return (
        gzip.open(raw_file)
        if raw_file.peek(2).startswith(_GZIP_SIGNATURE)
        else raw_file
    )


def _read_first_line(file: io.BufferedIOBase) -> str | None:
    """Return the first non-empty line, leaving the file positioned after it."""
    line = file.readline().removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = file.readline()
    return (
        line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace") or None
    )


class _Folder:
    """Per-task file system client for the files under a root directory."""

    def __init__(self, uri: str):
        self.filesystem, base_path = open_filesystem(uri)
        self.prefix = base_path.rstrip("/") + "/" if base_path else ""
        self.is_local = self.filesystem.type_name == "local"
        self._others: dict[str, _Folder] = {}

    def walk(self, directory: str) -> Iterator[tuple[str]]:
        """Yield the files under a directory, plus any unvisited subdirectories, ending in `/`."""
        pending_dirs = deque([directory])
        dir_count = 0
        entry_count = 0
        while (
            pending_dirs
            and dir_count < _FOLDERS_PER_TASK
            and entry_count < _ENTRIES_PER_TASK
        ):
            dir_count += 1
            for entry_count, path in enumerate(
                self._children(pending_dirs.popleft()), entry_count + 1
            ):
                if path.endswith("/") and len(pending_dirs) < _FOLDERS_PER_TASK:
                    pending_dirs.append(path)
                else:
                    yield (path,)
        yield from zip(pending_dirs)

    def children(self, directory: str) -> Iterator[tuple[str]]:
        with suppress(FileNotFoundError):
            yield from zip(self._children(directory))

    def stat(self, path: str) -> list[tuple]:
        info = self._file_info(path)
        return [(info.size, info.mtime.replace(tzinfo=None)) if info else (None, None)]

    def probe(self, path: str) -> list[tuple]:
        [(size, stored_at)] = self.stat(path)
        try:
            return [
                (size, stored_at, *(self._header(path) if stored_at else [None] * 3))
            ]
        except _NON_RETRYABLE_ERRORS:
            return [(size, stored_at, None, None, None)]

    def blocks(
        self, path: str, start: int, stop: int, compressed: bool
    ) -> Iterable[tuple]:
        if compressed:
            return self._inflated_blocks(path, start)
        with self._open(path) as file:
            file.seek(start - 1)
            file.readline()
            if file.tell() >= stop:
                return [(b"", 0)]
            return [(file.read(stop - 1 - file.tell()) + file.readline(), 0)]

    def whole(self, path: str) -> list[tuple]:
        try:
            with self._open(path) as raw_file:
                file = _decompress_if_gzipped(raw_file)
                first_line = _read_first_line(file)
                body = file.read()
        except _NON_RETRYABLE_ERRORS:
            return []
        except OSError:
            if self._file_info(path):
                raise
            return []
        return [(first_line, body)] if body else []

    def write(self, path: str, content: bytes) -> list[tuple[int]]:
        with self._create(path) as file:
            file.write(content)
        return [(len(content),)]

    def move(self, path: str, target_path: str, target_uri: str) -> list[tuple]:
        target, error = self._other(target_uri), None
        try:
            if self._file_info(path):
                if not target._file_info(target_path):
                    self._transfer(path, target, target_path)
                elif not self._same_bytes(path, target, target_path):
                    error = "the target holds something else"
        except FileNotFoundError:
            # Another attempt of the same task may have already moved the file.
            pass
        except (OSError, pa.ArrowInvalid) as exc:
            error = str(exc)
        target_info = None if error else target._file_info(target_path)
        result = (
            (target_info.size, None) if target_info else (None, error or "no such file")
        )
        return [(*result, bool(self._file_info(path)))]

    def compare(
        self, path: str, other_path: str | None, other_uri: str
    ) -> list[tuple[bool]]:
        other = self._other(other_uri)
        both_exist = (
            other_path and self._file_info(path) and other._file_info(other_path)
        )
        return [(bool(both_exist) and self._same_bytes(path, other, other_path),)]

    def _children(self, directory: str) -> Iterator[str]:
        if self.is_local:
            with os.scandir(self.prefix + directory) as entries:
                for entry in entries:
                    yield directory + entry.name + "/" * entry.is_dir()
        else:
            for info in self.filesystem.get_file_info(
                fs.FileSelector(self.prefix + directory)
            ):
                yield directory + info.base_name + "/" * (not info.is_file)

    def _header(self, path: str) -> tuple[str | None, int, bool]:
        with self._open(path) as raw_file:
            file = _decompress_if_gzipped(raw_file)
            first_line = _read_first_line(file)
            body_start = file.tell()
            file.seek(0, io.SEEK_END)
        return first_line, body_start, file is not raw_file

    def _inflated_blocks(self, path: str, start: int) -> Iterator[tuple[bytes, int]]:
        with self._open(path) as raw_file, gzip.open(raw_file) as file:
            file.seek(start)
            record_offset = 0
            while block := file.read(_CHUNK_BYTES) + file.readline():
                yield block, record_offset
                lines = block.split(b"\n")
                record_offset += len(lines) - lines.count(b"") - lines.count(b"\r")

    def _transfer(self, path: str, target: "_Folder", target_path: str) -> None:
        """Rename the file if possible. Otherwise copy to a temporary path, verify, then rename."""
        target.filesystem.create_dir(posixpath.dirname(target.prefix + target_path))
        if self._renamed(path, target, target_path):
            return
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f"_copy-{uuid.uuid4().hex}"
        )
        with self._open(path) as source_file, target._create(temp_path) as temp_file:
            shutil.copyfileobj(source_file, temp_file, _CHUNK_BYTES)
        if not self._same_bytes(path, target, temp_path):
            raise OSError(f"the copy {temp_path} differs from its source")
        target.filesystem.move(target.prefix + temp_path, target.prefix + target_path)

    def _renamed(self, path: str, target: "_Folder", target_path: str) -> bool:
        if not self.filesystem.equals(target.filesystem):
            return False
        try:
            self.filesystem.move(self.prefix + path, target.prefix + target_path)
        except OSError as exc:
            if exc.errno == errno.EXDEV:
                return False
            raise
        return True

    def _same_bytes(self, path: str, other: "_Folder", other_path: str) -> bool:
        with self._open(path) as file, other._open(other_path) as other_file:
            while chunk := file.read(_CHUNK_BYTES):
                if chunk != other_file.read(_CHUNK_BYTES):
                    return False
            return not other_file.read(1)

    def _file_info(self, path: str) -> fs.FileInfo | None:
        """Return file metadata, or None if not a file. External keys may be invalid paths."""
        try:
            info = self.filesystem.get_file_info(self.prefix + path)
        except pa.ArrowInvalid:
            return None
        except OSError as exc:
            if exc.errno == errno.ENAMETOOLONG:
                return None
            raise
        return info if info.is_file else None

    def _other(self, uri: str) -> "_Folder":
        if uri not in self._others:
            self._others[uri] = _Folder(uri)
        return self._others[uri]

    def _open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(self.filesystem.open_input_file(self.prefix + path))

    def _create(self, path: str) -> pa.NativeFile:
        self.filesystem.create_dir(posixpath.dirname(self.prefix + path))
        return self.filesystem.open_output_stream(self.prefix + path, compression=None)
