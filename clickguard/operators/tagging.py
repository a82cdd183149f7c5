"""Tag events with whether a ban of their address covers them.

Two forms exist.

* :func:`tag_with_bans` joins events to a ban table on the address alone and
  evaluates coverage per pair, as the live job does against its keyed ban
  list.  An address without bans gets a null flag, and an address with *n*
  ban rows gives *n* rows per event.
* :func:`tag_with_history` gives exactly one row per event: true when any
  ban of the address covers it.  Time is cut into slots as long as a ban, so
  a ban reaches its own slot and the next.  Per address and slot it is enough
  to know the earliest ban that begins inside and the latest end of those
  begun in the slot before: one left join on a unique key, which Spark may
  broadcast, or split where an address is very busy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.bans import ban_covers, epoch_second
from clickguard.operators.broadcast import bounded_broadcast


def tag_with_bans(
    events: DataFrame,
    bans: DataFrame,
    ban_seconds: int = 600,
    time_column: str = "event_time",
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Left outer join of events to bans on ``ip``; adds ``is_bot``.

    ``bans`` needs ``ip`` and ``event_time`` (the ban start).  All event
    columns come back unchanged and in order, followed by ``is_bot``.  With
    ``broadcast_max_rows`` the ban table is broadcast when its row count is
    within that bound (see :func:`bounded_broadcast`); a stored ban list
    holds one row per address, so this avoids shuffling the events at all.
    """
    b = bans.select(F.col("ip").alias("_ban_ip"), F.col("event_time").alias("_ban_start"))
    if broadcast_max_rows is not None:
        b = bounded_broadcast(b, broadcast_max_rows)
    joined = events.join(b, events["ip"] == b["_ban_ip"], "left")
    flag = ban_covers(F.col(time_column), F.col("_ban_start"), ban_seconds)
    return joined.select(*[events[c] for c in events.columns], flag.alias("is_bot"))


def tag_with_history(
    events: DataFrame,
    bans: DataFrame,
    ban_seconds: int = 600,
    time_column: str = "event_time",
) -> DataFrame:
    """One row per event with ``is_bot``: covered by any ban of its address.

    A ban at ``d`` covers an event at ``t`` when ``d <= t`` and the event's
    epoch second is below ``d``'s plus ``ban_seconds``.  Events without an
    address or a time are never covered.  Bans without either are ignored.
    """

    def slot(time: Column) -> Column:
        second = epoch_second(time)
        return ((second - F.pmod(second, F.lit(ban_seconds))) / ban_seconds).cast("long")

    start = F.col("event_time")
    own = F.struct(slot(start).alias("slot"), start.alias("begins"), F.lit(None).cast("long").alias("ends"))
    following = F.struct(
        (slot(start) + 1).alias("slot"), F.lit(None).cast("timestamp").alias("begins"), (epoch_second(start) + ban_seconds).alias("ends")
    )
    reach = (
        bans.where(F.col("ip").isNotNull() & start.isNotNull())
        .select(F.col("ip").alias("_ban_ip"), F.inline(F.array(own, following)))
        .groupBy("_ban_ip", F.col("slot").alias("_ban_slot"))
        .agg(F.min("begins").alias("_ban_begins"), F.max("ends").alias("_ban_ends"))
    )
    time = events[time_column]
    joined = events.join(reach, (events["ip"] == F.col("_ban_ip")) & (slot(time) == F.col("_ban_slot")), "left")
    covered = F.coalesce(time >= F.col("_ban_begins"), F.lit(False)) | F.coalesce(epoch_second(time) < F.col("_ban_ends"), F.lit(False))
    return joined.select(*[events[c] for c in events.columns], covered.alias("is_bot"))
