"""Entry points that run each audit on a dataset directory, given `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.dataset import Dataset
from tunetally.operators.catalog import merge_exports
from tunetally.operators.enrichment import clean_songs
from tunetally.quality import deliveries, dimensions, kpi_audits
from tunetally.scratch import materialize
from tunetally.sources.csv_files import split_snapshot_lines


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts in use, with their validation status and record counts."""
    files = split_snapshot_lines(Dataset(spark, data_dir).landing_files())
    return deliveries.detect_header_drift(
        files.withColumn("record_count", F.array_size("lines"))
    )


def notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that have no notification, are missing, or match only after key decoding."""
    dataset = Dataset(spark, data_dir)
    return deliveries.reconcile_notifications(
        dataset.queue_messages(), dataset.landing_files()
    )


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and arrival time, per arrival date."""
    return deliveries.compute_daily_arrival_lag(Dataset(spark, data_dir).listens())


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track and user ids that enrichment can't match."""
    dataset = Dataset(spark, data_dir)
    return dimensions.find_unmatched_keys(
        dataset.listens(), dataset.songs(), dataset.users()
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks and users whose conflicting dimension rows duplicate their listens in joins."""
    dataset = Dataset(spark, data_dir)
    return dimensions.find_dimension_conflicts(
        dataset.listens(), dataset.songs(), dataset.users()
    )


def genre_stats_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily genre statistics after deduplicating events and conflicting catalogue rows."""
    dataset = Dataset(spark, data_dir)
    return kpi_audits.deduplicated_genre_stats(dataset.listens(), dataset.songs())


def restate_after_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published statistics that would change under the merged catalogue."""
    dataset = Dataset(spark, data_dir)
    merged = merge_exports(
        clean_songs(dataset.songs()), dataset.exported("songs"), "track_id"
    )
    merged = materialize(merged, "catalog")
    return kpi_audits.restated_genre_stats(
        dataset.listens(), dataset.songs(), merged, dataset.users()
    )


def genre_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving files revised each day's genre statistics."""
    return kpi_audits.genre_stats_revisions(Dataset(spark, data_dir).enriched())


def serving_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last-file-wins serving rows with the true daily KPIs."""
    return kpi_audits.compute_serving_drift(Dataset(spark, data_dir).enriched())


def genre_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily genre plays against the prior two weeks to find spikes, duplicate loads or missing files."""
    return kpi_audits.detect_genre_day_anomalies(Dataset(spark, data_dir).track_plays())
