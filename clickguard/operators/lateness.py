"""How late a click is, judged by when it arrived rather than by micro-batches.

A click is late by how far its time lies behind the greatest time among the
clicks that arrived before it.  Micro-batches fall differently in every run, so
Spark's own watermark lets other clicks through each time; arrival times stay
the same, and so does this answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greatest_before(events: DataFrame, arrival: str, time: str = "event_time") -> DataFrame:
    """For every value of ``arrival`` the greatest ``time`` with an earlier one: ``arrival, seen``.

    ``seen`` is null where nothing came before.  Arrivals without any time
    count for nothing, and rows without an arrival are left out.

    Only distinct arrivals are sorted, each minute of them in a task of its own;
    what came before a minute is read from one row per minute.
    """
    arrivals = events.filter(F.col(arrival).isNotNull()).groupBy(arrival).agg(F.max(time).alias("_greatest"))
    arrivals = arrivals.withColumn("_minute", F.date_trunc("minute", arrival))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = arrivals.groupBy("_minute").agg(F.max("_greatest").alias("_greatest"))
    minutes = minutes.select("_minute", F.max("_greatest").over(before.orderBy("_minute")).alias("_earlier"))
    inside = F.max("_greatest").over(before.partitionBy("_minute").orderBy(arrival))
    return arrivals.withColumn("_inside", inside).join(minutes, "_minute").select(arrival, F.greatest("_inside", "_earlier").alias("seen"))


def judged_by_place(
    batch: DataFrame, batch_id: int, clock: str, arrival: tuple[str, ...] = (), lateness_seconds: int = 60
) -> DataFrame:
    """A micro-batch with ``_late``: by how its rows' times compare with what arrived two places before.

    ``arrival`` names the columns that order the micro-batch, such as a file's
    time and path; each of their values is a place, and without any the
    micro-batch is one.  A row is late if its time is at or below the greatest
    of all places but the one just before, less the lateness.  That is Spark's
    rule for micro-batches of one place each, but it holds for any others too.

    The folder ``clock`` gets two rows per micro-batch, from which the next one
    goes on.  Places are sorted in one task: a micro-batch has few, such as the
    files that Spark lists for it.
    """
    greatest = batch.groupBy(*arrival).agg(F.max("event_time").alias("greatest"))
    place = F.struct(F.lit(batch_id).cast("long").alias("batch"), *arrival)
    places = greatest.select(place.alias("_place"), "greatest")
    if batch_id > 0:
        places = places.unionByName(batch.sparkSession.read.parquet(f"{clock}/batch-{batch_id - 1:012d}"))
    order = Window.orderBy("_place")
    until, before = (F.max("greatest").over(order.rowsBetween(Window.unboundedPreceding, n)) for n in (0, -2))
    places = places.select("_place", until.alias("greatest"), before.alias("_seen"))
    places.select("_place", "greatest").orderBy(F.desc("_place")).limit(2).write.mode("overwrite").parquet(f"{clock}/batch-{batch_id:012d}")

    late = F.col("event_time") <= F.col("_seen") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    judged = batch.withColumn("_place", place).join(F.broadcast(places.drop("greatest")), "_place", "left")
    return judged.withColumn("_late", F.coalesce(late, F.lit(False))).drop("_place", "_seen")
