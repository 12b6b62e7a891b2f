"""Move input files from the landing area to the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import path_in_bucket
from tunetally.operators.manifest import ARCHIVED
from tunetally.schemas import FILE_ID
from tunetally.scratch import materialize
from tunetally.sources import objects, paths


def archive_files(
    files: DataFrame, landing: str, archive: str, zone: Column | str = ARCHIVED
) -> DataFrame:
    """Move `<landing>/<bucket>/<key>` to `<archive>/<bucket>/<zone>/<key>`, on the executors.

    Returns a `status` for each file: `archived`, with the `archive_key` and `size_bytes` of the
    copy, or `skipped`, with the `error`. A failed move doesn't stop the others, and a file moved
    by an earlier call counts as archived. No file is ever deleted, so a source is flagged as
    `left_behind` if the archive is on another file system or already contains its copy.
    """
    paths.require_no_overlap(files.sparkSession, archive, [landing])
    bucket = F.col("bucket")
    archive_key = F.concat(F.lit(zone), F.lit("/"), "object_key")
    moves = files.select(
        *FILE_ID.names,
        archive_key.alias("archive_key"),
        path_in_bucket(bucket, F.col("object_key")).alias("path"),
        path_in_bucket(bucket, archive_key).alias("target_path"),
    )
    is_archived = F.col("error").isNull()
    move_results = objects.move_files(moves, landing, archive).select(
        *FILE_ID.names,
        F.when(is_archived, "archived").otherwise("skipped").alias("status"),
        F.when(is_archived, F.col("archive_key")).alias("archive_key"),
        F.col("copy_bytes").alias("size_bytes"),
        "error",
        "left_behind",
    )
    return materialize(move_results, "moves")


def with_waiting_files(move_results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the landed files for which no move was attempted, with the status `waiting`."""
    all_files = move_results.join(
        inventory.select(*FILE_ID.names), FILE_ID.names, "full"
    )
    return all_files.fillna({"status": "waiting"})
