"""Ban coverage: does a ban that starts at ``d`` cover an event at ``t``?

A ban covers the event when ``t`` is at or after ``d`` at full precision and
the event's epoch second is below the ban's epoch second plus the ban length.
The lower bound keeps microseconds, the upper bound compares whole seconds.
The result is null when either time is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_second(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(ts)


def seconds(n: int) -> Column:
    """A day-time interval of ``n`` seconds."""
    return F.expr(f"INTERVAL {int(n)} SECONDS")


def ban_covers(event_time: Column, ban_start: Column, ban_seconds: int = 600) -> Column:
    return (event_time >= ban_start) & (
        epoch_second(event_time) < epoch_second(ban_start) + F.lit(ban_seconds)
    )
