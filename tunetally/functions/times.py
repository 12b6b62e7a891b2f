"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetally.schemas import DATE, LONG, TIMESTAMP


def day_of(time_col: str = "listen_time") -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(time_col).try_cast(DATE)


def week_start(time_col: str = "listen_time") -> Column:
    """Truncate a timestamp or date column to the Monday of its week."""
    return F.trunc(day_of(time_col), "week")


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def whole_seconds(interval: Column) -> Column:
    """Convert `interval` to whole seconds, rounding toward negative infinity."""
    truncated = interval.cast(LONG)
    return truncated - (interval < truncated.cast("interval second")).cast(LONG)


def whole_millis(interval: Column) -> Column:
    """Convert `interval` to whole milliseconds, rounding toward negative infinity."""
    return F.floor(interval.cast("decimal(20,6)") * 1000).cast(LONG)


def epoch_seconds(time_col: str) -> Column:
    """Convert a timestamp column to whole seconds since the Unix epoch."""
    return whole_seconds(F.col(time_col) - F.lit("1970-01-01").cast(TIMESTAMP))


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains a timestamp."""
    return floor_div(epoch_seconds(time_col), int(width.total_seconds()))
