"""Operational reports over tagged clicks and detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_bot_share(tagged: DataFrame) -> DataFrame:
    """Per UTC hour: clicks, clicks inside a ban and their share.

    Clicks without a time are left out.  ``hour_start`` is the hour the
    clicks fall in; ``bot_share`` is ``bot_clicks / clicks``.
    """
    us = F.unix_micros("event_time")
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
    return (
        tagged.where(F.col("event_time").isNotNull())
        .groupBy(hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_bot")).alias("bot_clicks"))
        .withColumn("bot_share", F.col("bot_clicks") / F.col("clicks"))
    )


def top_offenders(counts: DataFrame, tagged: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with the most flagged windows, with their click totals.

    Columns: ``rank, ip, flagged_windows, first_ban, last_ban, clicks,
    bot_clicks``.  Ties go to more clicks, then the address by code point.
    Null addresses are not ranked.
    """
    flagged = (
        counts.where(F.col("is_bot") & F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("flagged_windows"),
            F.min("window_end").alias("first_ban"),
            F.max("window_end").alias("last_ban"),
        )
    )
    per_ip = (
        tagged.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_bot")).alias("bot_clicks"))
    )
    order = [F.col("flagged_windows").desc(), F.col("clicks").desc(), F.col("ip").asc()]
    top = flagged.join(per_ip, "ip").orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ip", "flagged_windows", "first_ban", "last_ban", "clicks", "bot_clicks")
