"""Entry points that run the batch jobs on a dataset folder, each taking `(spark, data_dir)`.

Jobs that write output do so in a new scratch folder and return what they wrote. For file-based
jobs, the dataset's file snapshot is first restored to a scratch folder.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.dataset import Dataset
from tunetally.functions.times import day_of
from tunetally.operators import enrichment
from tunetally.operators.kpis import with_day
from tunetally.operators.versions import build_version_history
from tunetally.plans import archival, dimensions, enrichment_job, intake, kpi_job
from tunetally.plans.backfill import EnrichedHistory
from tunetally.plans.ingest import Ingest, Locations, Options
from tunetally.schemas import EVENT, FILE_ID, STRING
from tunetally.scratch import materialize, new_scratch_path
from tunetally.sources import csv_files, key_value, paths
from tunetally.sources.partitioned import PartitionedTable, has_many_partitions
from tunetally.sources.tables import store

RUN_TIME = datetime(2024, 8, 5, 6)


def clean_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated song details used for enrichment."""
    return enrichment.clean_songs(Dataset(spark, data_dir).songs())


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated user details used for enrichment."""
    return enrichment.clean_users(Dataset(spark, data_dir).users())


def join_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listens with song details only, without filling nulls."""
    data = Dataset(spark, data_dir)
    return enrichment.with_songs(data.listens(), data.songs())


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listens with user names only."""
    data = Dataset(spark, data_dir)
    return enrichment.with_users(data.listens(), data.users())


def enrich_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all listens with song and user details, write them as CSV and read them back."""
    return _run_enrichment(
        Dataset(spark, data_dir), new_scratch_path(spark, "enriched"), "csv"
    )


def song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play counts per day, genre and title from which every chart is computed."""
    return Dataset(spark, data_dir).song_plays()


def kpis_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre statistics and top songs separately for each delivered file."""
    data = Dataset(spark, data_dir)
    num_days = F.datediff(F.max(day_of("arrived_at")), F.min(day_of("arrived_at"))) + 1
    file_numbers_per_day = (
        F.max("file_no").cast("double") - F.min("file_no")
    ) / num_days
    range_width = int(data.listens().agg(file_numbers_per_day).first()[0] or 0) + 1
    results = kpi_job.PerFileResults(
        spark, new_scratch_path(spark, "per-file"), range_width
    )
    results.update(data.enriched(spread=True))
    return results.read()


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of malformed notifications and their rejection reasons."""
    messages = Dataset(spark, data_dir).queue_messages()
    return intake.store_dead_letters(messages, new_scratch_path(spark, "rejects"))


def quarantine_listen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records quarantined from valid files, with their location and raw text."""
    blocks = csv_files.split_snapshot_blocks(Dataset(spark, data_dir).landing_files())
    folder = new_scratch_path(spark, "records")
    return intake.quarantine_records(blocks, f"{folder}/clean", f"{folder}/quarantine")[
        1
    ]


def merge_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the song export files into the catalog and return the stored result."""
    data = Dataset(spark, data_dir)
    catalog = dimensions.song_catalog(spark, new_scratch_path(spark, "songs"))
    catalog.replace(data.songs())
    return catalog.merge(data.exported("songs"))


def merge_user_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user export files into the user table and return the stored result."""
    data = Dataset(spark, data_dir)
    catalog = dimensions.user_catalog(spark, new_scratch_path(spark, "users"))
    catalog.replace(data.users())
    return catalog.merge(data.exported("users"))


def backfill_enriched_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill, reload the latest day and return the match coverage per day."""
    data = Dataset(spark, data_dir)
    listens = data.listens()
    history = EnrichedHistory(
        listens, data.songs(), data.users(), new_scratch_path(spark, "history")
    )
    history.load()
    history.load([listens.agg(F.max(day_of()).cast(STRING)).first()[0]])
    return history.verified_coverage()


def _run_enrichment(data: Dataset, output: str, output_format: str) -> DataFrame:
    input_paths = [data.path(name) for name in ("listens", "songs", "users")]
    return enrichment_job.run_enrichment(
        data.spark, *input_paths, output, "parquet", output_format
    )


def _workflow(data: Dataset, locations: Locations, scope: str) -> Ingest:
    options = Options(scope=scope, retry_delay_seconds=1)
    return Ingest(
        data.songs(), data.users(), locations, options, inventory=data.landing_files()
    )
