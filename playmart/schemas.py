"""Event and lookup schemas, declared once.

Each topic's wire fields are listed with their JSON name, column name and
type; the decoded lake schema, the staging schema and the JSON parsing schema
are all derived from these lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTEN = "listen_events"
PAGE_VIEW = "page_view_events"
AUTH = "auth_events"
TOPICS = (LISTEN, PAGE_VIEW, AUTH)

# (wire name, column name, type) shared by the three topics, in lake order.
_COMMON = [
    ("ts", "ts", T.LongType()),
    ("sessionId", "session_id", T.IntegerType()),
    ("itemInSession", "item_in_session", T.IntegerType()),
    ("userId", "user_id", T.LongType()),
    ("firstName", "first_name", T.StringType()),
    ("lastName", "last_name", T.StringType()),
    ("gender", "gender", T.StringType()),
    ("registration", "registration", T.LongType()),
    ("level", "level", T.StringType()),
    ("userAgent", "user_agent", T.StringType()),
    ("city", "city", T.StringType()),
    ("state", "state", T.StringType()),
    ("zip", "zip", T.IntegerType()),
    ("lat", "lat", T.DoubleType()),
    ("lon", "lon", T.DoubleType()),
]

_SONG_FIELDS = [
    ("artist", "artist", T.StringType()),
    ("song", "song", T.StringType()),
    ("duration", "duration", T.DoubleType()),
]

WIRE_FIELDS = {
    LISTEN: _COMMON + [("auth", "auth", T.StringType())] + _SONG_FIELDS,
    PAGE_VIEW: _COMMON + [
        ("auth", "auth", T.StringType()),
        ("page", "page", T.StringType()),
        ("method", "method", T.StringType()),
        ("status", "status", T.IntegerType()),
    ] + _SONG_FIELDS,
    AUTH: _COMMON + [("success", "success", T.BooleanType())],
}

# Time parts added to every lake and staging row, from ts in UTC.
TIME_PARTS = ("year", "month", "day", "hour")
CORRUPT_COLUMN = "corrupt_record"


def event_schema(topic: str) -> T.StructType:
    """Typed event columns as staged: ts is a timestamp, the rest as on the wire."""
    fields = []
    for _, name, dtype in WIRE_FIELDS[topic]:
        fields.append(T.StructField(name, T.TimestampType() if name == "ts" else dtype, True))
    return T.StructType(fields)


def event_columns(topic: str) -> list[str]:
    return [name for _, name, _ in WIRE_FIELDS[topic]]


def lake_schema(topic: str) -> T.StructType:
    """Decoded lake rows: event columns, UTC time parts and the raw corrupt text."""
    schema = event_schema(topic)
    for part in TIME_PARTS:
        schema = schema.add(part, T.IntegerType(), True)
    return schema.add(CORRUPT_COLUMN, T.StringType(), True)


def staging_schema(topic: str) -> T.StructType:
    schema = event_schema(topic)
    for part in TIME_PARTS:
        schema = schema.add(part, T.IntegerType(), True)
    return schema


def json_schema(topic: str) -> T.StructType:
    """Schema for parsing one topic's JSON value, by wire name."""
    return T.StructType([T.StructField(wire, dtype, True) for wire, _, dtype in WIRE_FIELDS[topic]])


# Catalogue columns the star schema reads, with their types.
SONG_COLUMNS = [
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_location", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("duration", T.DoubleType()),
    ("key", T.IntegerType()),
    ("key_confidence", T.DoubleType()),
    ("loudness", T.DoubleType()),
    ("song_hotttnesss", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("year", T.IntegerType()),
]
