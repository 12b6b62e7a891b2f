"""Parse strings into typed values. Malformed input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tunetally.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP

_OFFSET_PATTERN = r"[+-]\d\d:\d\d"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|{_OFFSET_PATTERN})?)?\z"
)
_NUMBER_PATTERN = r"\A *([+-]?\d+)(?:\.\d*)? *\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a UTC timestamp, assuming UTC if there is no offset."""
    local_time = text.try_cast(TIMESTAMP)
    offset = F.substring(text, -6, 6)
    utc_time = F.convert_timezone(offset, F.lit("UTC"), local_time)
    has_offset = (
        F.octet_length(text) >= len("2000-01-01 00:00:00+00:00")
    ) & offset.rlike(_OFFSET_PATTERN)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.when(has_offset, utc_time).otherwise(local_time),
    )


def parse_whole_number(text: Column, kind: DataType = LONG) -> Column:
    """Parse a decimal number, truncating toward zero and ignoring surrounding spaces."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(kind)


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse `text` as the data type `kind`."""
    if kind == STRING:
        return text
    if kind == TIMESTAMP:
        return parse_time(text)
    if kind in (INT, LONG):
        return parse_whole_number(text, kind)
    return text.try_cast(kind)


def format_as_text(value: Column, kind: DataType) -> Column:
    """Format a value for output. Doubles use five decimal places and no scientific notation."""
    return (value.cast("decimal(38,5)") if kind == DOUBLE else value).cast(STRING)
