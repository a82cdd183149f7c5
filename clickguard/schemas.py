"""Record layouts shared by every job.

Columns are always matched by name: the layouts below differ in field order,
just as the records they describe do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The JSON object a click producer sends.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("type", T.StringType()),
    ]
)

# A decoded click, in the order the sources emit it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
    ]
)

# The click record a writer binds to.
EVENT_RECORD = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# One row per address and window.
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("num_of_requests", T.LongType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

# A ban: the address and the instant the ban starts.
BAN_SCHEMA = T.StructType(
    [T.StructField("ip", T.StringType()), T.StructField("event_time", T.TimestampType())]
)

# A stored ban-list entry with its expiry.
BAN_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

# A row of the access log, keyed by (ip, event_time, url).
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
    ]
)
ACCESS_LOG_KEY = ("ip", "event_time", "url")

# A message as a broker delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


class MissingColumnError(ValueError):
    """Raised when a frame lacks a column its record needs."""


def conform(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind ``df`` to ``record`` by column name, as a typed write does.

    Columns are picked by name whatever their order, cast to the record's
    types; extra columns are dropped.  A missing column raises
    :class:`MissingColumnError` naming it, before any job runs.
    """
    present = set(df.columns)
    missing = [f.name for f in record.fields if f.name not in present]
    if missing:
        raise MissingColumnError(
            "cannot bind to record: missing column(s) " + ", ".join(missing)
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in record.fields])


def columns(record: T.StructType) -> list[Column]:
    return [F.col(f.name) for f in record.fields]
