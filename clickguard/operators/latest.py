"""Last-seen time per address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_seen(events: DataFrame) -> DataFrame:
    """Greatest event time per exact address; null addresses or times skipped."""
    return (
        events.where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("ip")
        .agg(F.max("event_time").alias("event_time"))
    )
