"""Exact unique listener counts over periods and trailing windows, using a single sort.

The usual approach explodes every row into each period or window that contains it and then
deduplicates. A listener's previous active day is enough to avoid that: they are new to a period
exactly when that day precedes it. These flags are additive, so only small daily totals are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_days_since_last_active(
    listener_days: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `days_away`, the days since the listener's previous `day` in the group, or null if none.

    The input has one row per group, `user_id` and `day`, so the number of days bounds each sort.
    """
    previous_day = F.lag("day").over(
        Window.partitionBy(*group_cols, "user_id").orderBy("day")
    )
    return listener_days.withColumn("days_away", F.datediff("day", previous_day))


def explode_trailing_windows(daily: DataFrame, window_days: int) -> DataFrame:
    """Explode each row into the `window_days` trailing windows that contain it.

    `day` becomes the window's end date, and `age` is the number of days from the row's date to it.
    """
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.withColumn("day", F.date_add("day", "age"))


def is_first_in_window(window_days: int) -> Column:
    """Return whether an exploded row is its listeners' first activity in the trailing window."""
    previous_age = F.col("age") + F.col("days_away")
    return (F.col("age") < window_days) & (
        previous_age.isNull() | (previous_age >= window_days)
    )
