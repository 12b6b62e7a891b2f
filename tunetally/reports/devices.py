"""Listening statistics by device, written as an analyst-style SQL query over the enriched rows."""

from pyspark.sql import DataFrame

DEVICE_DAILY_STATS_SQL = """
    SELECT *, listen_count / sum(listen_count) OVER (PARTITION BY day) AS day_share
    FROM (
        SELECT CAST(listen_time AS DATE) AS day,
               device,
               count(*) AS listen_count,
               count(DISTINCT user_id) AS unique_listeners,
               sum(duration_ms) AS total_listen_time
        FROM {enriched}
        GROUP BY ALL
    )
"""


def device_daily_stats(enriched: DataFrame) -> DataFrame:
    """Compute the daily KPIs by device. The device is null if the source file didn't provide one."""
    return enriched.sparkSession.sql(DEVICE_DAILY_STATS_SQL, enriched=enriched)
