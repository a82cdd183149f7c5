"""Builders for small hand-made click tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = 1772409600  # epoch second that burst times count from


def ts(seconds: float | None) -> dt.datetime | None:
    if seconds is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def clicks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (url, ip, event_type, epoch seconds or None)."""
    return spark.createDataFrame(
        [(u, ip, et, ts(t)) for u, ip, et, t in rows],
        "url string, ip string, event_type string, event_time timestamp",
    )


def bans(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(ip, ts(t)) for ip, t in rows], "ip string, event_time timestamp")


def burst_scenario(spark: SparkSession) -> DataFrame:
    """One made-up address: 20 clicks in one window, 21 in a later one, and single clicks around them."""
    times = [3.0] + [10 + i * 0.5 for i in range(20)] + [50 + i * 0.4 for i in range(21)] + [300.0, 655.0, 700.0]
    return clicks(spark, [(f"/page/{i}", "10.7.7.7", "click", BASE + t) for i, t in enumerate(times)])


def seconds_of(df: DataFrame, col: str = "event_time") -> DataFrame:
    return df.withColumn(col, F.unix_micros(col) / F.lit(1e6))
