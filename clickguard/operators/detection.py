"""Request counts per address and window, and the detections they imply.

Counting groups by the exact address string and by a tumbling event-time
window aligned to the epoch.  Spark plans it as a partial count on every
input partition followed by a shuffle of one small row per (address, window)
and task, so even an address sending a third of all traffic only adds a
handful of rows per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE, DetectionRule


def window_counts(
    events: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
    time_column: str = "event_time",
    ip_column: str = "ip",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Rows per (ip, window) with the bot flag, apart for each value of the columns ``by``.

    Events without a time fall in no window.  Every other event counts,
    repeats and all event types included.  Output columns are ``ip,
    num_of_requests, is_bot, window_start, window_end``; ``is_bot`` is true
    when the count is strictly above ``rule.threshold``; ``by`` comes first.
    """
    slide = rule.slide or rule.window
    return (
        events.groupBy(
            *by,
            F.col(ip_column).alias("ip"),
            F.window(F.col(time_column), rule.window, slide).alias("window"),
        )
        .agg(F.count(F.lit(1)).alias("num_of_requests"))
        .select(
            *by,
            "ip",
            "num_of_requests",
            (F.col("num_of_requests") > F.lit(rule.threshold)).alias("is_bot"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
    )


def detections(counts: DataFrame, rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """One ban per flagged window: ``ip`` and the ban start ``event_time``.

    The ban starts at the window's end (``anchor="end"``) or start
    (``anchor="start"``).  An address flagged in several windows repeats.
    """
    anchor = {"end": "window_end", "start": "window_start"}[rule.anchor]
    return counts.where(F.col("is_bot")).select("ip", F.col(anchor).alias("event_time"))
