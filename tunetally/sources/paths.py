"""Path utilities for table directories, backed by the Hadoop file system that Spark uses."""

import re
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an escaped URI. A bare scheme such as `s3a://` refers to all its buckets."""
    if path.endswith("://"):
        return path
    return resolve(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Write a flag file: one byte if set, otherwise empty. An interrupted write leaves it unset."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(b"1" if value else b"")


def flag_is_set(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).getLen() > 0
    )


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(f"{line}\n".encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the line written by `write_marker`, or an empty string if missing or incomplete."""
    if not flag_is_set(spark, path):
        return ""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).rpartition(b"\n")[0].decode()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = resolve(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def find_subfolders_containing(
    spark: SparkSession, directory: str, name: str
) -> list[str]:
    """Return the names of the subdirectories of `directory` that contain an entry called `name`."""
    filesystem, hadoop_path = resolve(spark, directory)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        f"{escape_glob(hadoop_path.toString())}/*/{name}"
    )
    return [
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(pattern)
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def stored_bytes(spark: SparkSession, directory: str) -> int:
    filesystem, hadoop_path = resolve(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_latest_complete_version(
    spark: SparkSession, directory: str, prefix: str
) -> int:
    """Return the highest `n` with a completed write at `<directory>/<prefix><n>`, or 0 if none."""
    names = [
        name for name in list_child_names(spark, directory) if name.startswith(prefix)
    ]
    versions = sorted((int(name.removeprefix(prefix)) for name in names), reverse=True)
    return next(
        (n for n in versions if is_complete(spark, f"{directory}/{prefix}{n}")), 0
    )


def require_no_overlap(
    spark: SparkSession, location: str, other_locations: Iterable[str]
) -> None:
    """Raise if `location` equals, contains or is nested under any of `other_locations`.

    Overwriting an output must never delete an input, and output written to a watched directory
    would be re-ingested as new input.
    """
    uri = as_uri(spark, location) + "/"
    for other_location in other_locations:
        other_uri = as_uri(spark, other_location) + "/"
        if uri.startswith(other_uri) or other_uri.startswith(uri):
            raise ValueError(
                f"Locations must not overlap: {location} and {other_location}"
            )


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise unless `location` is missing, empty, or holds complete or partial Spark output."""
    if is_complete(spark, location):
        return
    output_prefixes = ("part-", ".part-", "_temporary", "._SUCCESS")
    if not all(
        name.startswith(output_prefixes) for name in list_child_names(spark, location)
    ):
        raise FileExistsError(f"{location} holds other files and will not be replaced")
