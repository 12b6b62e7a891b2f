"""File delivery audits: header drift, notification reconciliation and data freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import day_of, whole_seconds
from tunetally.operators.notifications import file_events, with_decoded_keys
from tunetally.operators.quantiles import compute_exact_percentiles
from tunetally.operators.validation import with_verdict
from tunetally.schemas import FILE_ID
from tunetally.scratch import materialize

SECONDS_PER_DAY = 86_400


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return each header layout with its file and record counts and first and last seen times.

    `files` has one row per file, with its `header`, `modified_at` and `record_count`.
    """
    return (
        with_verdict(files)
        .groupBy(F.array_join("header", ",").alias("layout"))
        .agg(
            F.every("validated").alias("validated"),
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def reconcile_notifications(messages: DataFrame, inventory: DataFrame) -> DataFrame:
    """Classify each file in the notifications or inventory as `matched`, `missing` or `unannounced`.

    `needs_decoding` flags files that a workflow can only find by decoding the notification's key.
    """
    notified_files = (
        with_decoded_keys(file_events(messages))
        .groupBy(*FILE_ID.names)
        .agg(
            F.count_distinct("message_id").alias("message_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.every(F.col("raw_key") != F.col("object_key")).alias("always_encoded"),
        )
    )
    landed_files = inventory.select(
        *FILE_ID.names, "modified_at", F.lit(True).alias("landed")
    )
    status = (
        F.when(F.col("message_count").isNull(), "unannounced")
        .when(F.col("landed"), "matched")
        .otherwise("missing")
    )
    return notified_files.join(landed_files, FILE_ID.names, "full").select(
        *FILE_ID.names,
        status.alias("status"),
        F.coalesce("message_count", F.lit(0)).alias("message_count"),
        "first_sent_at",
        "modified_at",
        ((status == "matched") & F.col("always_encoded")).alias("needs_decoding"),
    )


def compute_daily_arrival_lag(listens: DataFrame) -> DataFrame:
    """Summarise the event-to-arrival lag in seconds per arrival date, with exact percentiles."""
    lag = F.col("lag")
    arrivals = listens.select(
        day_of("arrived_at").alias("arrival_day"),
        "file_no",
        whole_seconds(F.col("arrived_at") - F.col("listen_time")).alias("lag"),
    )
    histogram = materialize(arrivals.groupBy("arrival_day", "lag").count(), "lags")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    totals = histogram.groupBy("arrival_day").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(lag.isNull()).alias("untimed_rows"),
        count_rows_where(lag < 0).alias("early_rows"),
        count_rows_where(lag >= SECONDS_PER_DAY).alias("late_rows"),
        F.max(lag).alias("max_lag_s"),
    )
    file_counts = arrivals.groupBy("arrival_day").agg(
        F.count_distinct("file_no").alias("file_count")
    )
    percentiles = {"p50_lag_s": 50, "p95_lag_s": 95}
    lag_percentiles = compute_exact_percentiles(
        histogram, ["arrival_day"], "lag", percentiles
    )
    count_cols = ["row_count", "file_count", "untimed_rows", "early_rows", "late_rows"]
    return (
        totals.join(file_counts, "arrival_day")
        .join(lag_percentiles, "arrival_day", "left")
        .select("arrival_day", *count_cols, *percentiles, "max_lag_s")
    )
