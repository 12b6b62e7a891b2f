"""Explicit schemas for inputs and published outputs. Schema inference is never used.

IDs are strings and are compared exactly. Timestamps are UTC values stored as TIMESTAMP_NTZ, so
results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from `bases`, then `columns`, deduplicated by name."""
    field_types = {
        field.name: field.dataType for base in bases for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


EVENT = schema(user_id=STRING, track_id=STRING, listen_time=TIMESTAMP)
LISTENS = schema(EVENT, device=STRING, file_no=LONG, arrived_at=TIMESTAMP)
LANDED_LISTENS = schema(EVENT, device=STRING, playlist=STRING, app_version=STRING)

SONG_DETAILS = schema(
    track_id=STRING,
    track_name=STRING,
    track_genre=STRING,
    artists=STRING,
    album_name=STRING,
    duration_ms=LONG,
)
SONGS = schema(SONG_DETAILS, popularity=INT)

USER_DETAILS = schema(user_id=STRING, user_name=STRING)
USERS = schema(USER_DETAILS, country=STRING)

FILE_ID = schema(bucket=STRING, object_key=STRING)
LANDING_FILES = schema(FILE_ID, modified_at=TIMESTAMP, content=STRING)
CATALOG_FILES = schema(
    object_key=STRING, kind=STRING, modified_at=TIMESTAMP, content=STRING
)
QUEUE_MESSAGES = schema(message_id=STRING, sent_at=TIMESTAMP, body=STRING)
REPAIRED_MESSAGES = schema(message_id=STRING, repaired_at=TIMESTAMP, body=STRING)
WITHDRAWAL_REQUESTS = schema(file_no=LONG, requested_at=TIMESTAMP, reason=STRING)

GENRE_STATS = schema(
    day=DATE,
    track_genre=STRING,
    listen_count=LONG,
    unique_listeners=LONG,
    total_listen_time=LONG,
    avg_listen_time_per_user=DOUBLE,
)
TOP_SONGS = schema(
    day=DATE, track_genre=STRING, track_name=STRING, play_count=LONG, rank=INT
)
