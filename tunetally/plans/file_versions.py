"""Classify announced files as new, changed, unchanged or already processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import path_in_bucket
from tunetally.operators.manifest import ARCHIVED
from tunetally.plans.ledger import COUNTS, ENTRY
from tunetally.schemas import FILE_ID
from tunetally.sources import objects
from tunetally.sources.tables import conform_to_schema


def build_initial_entries(files: DataFrame, rejected_zone: str) -> DataFrame:
    """Build ledger entries from the validation results in `files`, treating each file as new."""
    is_valid = F.col("validated")
    status_cols = {
        "status": F.when(is_valid, "accepted").otherwise("rejected"),
        "archive_zone": F.when(is_valid, ARCHIVED).otherwise(rejected_zone),
    }
    return conform_to_schema(files.withColumns(status_cols), ENTRY)


def reconcile_with_previous_runs(
    entries: DataFrame,
    previous_entries: DataFrame,
    run: int,
    landing: str,
    archive: str,
) -> DataFrame:
    """Reconcile `build_initial_entries` output with `previous_entries` and add pending moves.

    A file with a known key is a new upload, unless one with the same size and timestamp was left
    in the landing area. If rows were published for that key, the upload `replaces` them when it is
    valid and its content differs; otherwise they are `kept`. Each upload gets its own archive path.
    """
    entry = F.struct(*ENTRY.names)
    is_live = F.col("status").isin("published", "replaced")
    seen = previous_entries.filter(F.col("size_bytes").isNotNull())
    known_files = seen.groupBy(*FILE_ID.names).agg(
        F.max_by(entry, "run").alias("last"),
        F.max_by(entry, F.when(is_live, F.col("run"))).alias("live"),
    )
    is_known = F.col("last").isNotNull()
    was_published = F.col("live").isNotNull()
    is_reupload = (
        ~F.col("last.left_behind")
        | _differs_from_previous("size_bytes")
        | _differs_from_previous("stored_at")
    )
    is_new = ~is_known | F.isnotnull("size_bytes") & is_reupload
    uploads = entries.join(known_files, FILE_ID.names, "left").filter(is_new)
    published_path = path_in_bucket(F.col("bucket"), F.col("live.archive_key"))
    compared = objects.compare_files(
        uploads.withColumn("other_path", published_path), landing, archive
    )

    is_kept = was_published & (F.col("identical") | ~F.col("validated"))
    reconciled = compared.withColumns(
        {
            "status": F.when(is_kept, "kept").otherwise(F.col("status")),
            "replaces": was_published & ~is_kept,
            "archive_zone": F.concat(
                "archive_zone", F.when(is_known, f"-{run}").otherwise("")
            ),
            **{name: F.when(is_kept, F.col("live")[name]) for name in COUNTS.names},
        }
    )
    unarchived = known_files.filter(
        F.col("last.archive_key").isNull() & F.col("last.left_behind")
    )
    pending_moves = unarchived.join(uploads, FILE_ID.names, "left_anti").select(
        "last.*"
    )
    return reconciled.select(*ENTRY.names).union(pending_moves)


def _differs_from_previous(col_name: str) -> Column:
    return F.col(col_name) != F.col("last")[col_name]
