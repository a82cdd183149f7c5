"""Banning an address as soon as it exceeds the limit.

Waiting for the watermark delays a ban by more than a minute.  This job keeps
the request counts of windows that may still grow, adds those of each
micro-batch, and bans at once.  Clicks are tagged as they arrive, by the bans
known then, those of their own file included, and are never corrected.  A
micro-batch may hold many files: each ban is known from the file that brings
the request too many, and earlier files' clicks go without it.

What one micro-batch leaves behind for the next is a small table of counts,
written anew each time: windows that a click in time can still enter, and those
whose ban can still cover one.  A repeated micro-batch starts from the same
table and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.functions.bans import ban_covers, epoch_second, seconds
from clickguard.operators.broadcast import bounded_broadcast
from clickguard.operators.detection import window_counts
from clickguard.sinks.ban_list import BanList

COUNTS = "ip string, window_end timestamp, n long"


def start_instant_bans(
    events: DataFrame,
    bans: BanList,
    folder: str,
    checkpoint: str,
    rule: DetectionRule = DEFAULT_RULE,
    name: str = "instant",
    arrival: tuple[str, ...] = (),
) -> StreamingQuery:
    """Tag clicks on arrival, under ``folder``/tagged, and put new bans into the ban list at once.

    ``arrival`` names the columns by which the clicks of a micro-batch arrived
    one after another, such as a file's time and path.  Without any they arrived
    together.
    """

    def put(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns, types = batch.columns, {f.name: f.dataType for f in batch.schema.fields}
        batch = batch.withColumn("_place", F.struct(F.lit(batch_id).cast("long").alias("batch"), *arrival)).persist()
        earlier = F.struct(F.lit(-1).cast("long").alias("batch"), *[F.lit(None).cast(types[c]).alias(c) for c in arrival])
        known = spark.createDataFrame([], COUNTS)
        if batch_id > 0:
            known = spark.read.schema(COUNTS).parquet(f"{folder}/counts/batch-{batch_id - 1:012d}")
        try:
            now = window_counts(batch, rule, by=("_place",)).filter("ip IS NOT NULL")
            now = now.select("_place", "ip", "window_end", F.col("num_of_requests").alias("n")).unionByName(known.withColumn("_place", earlier)).persist()
            # What was over before each file.  The newest window's start is never ahead of the newest click.
            before = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
            over = F.max("newest").over(before) - seconds(rule.window_seconds) - F.expr(f"INTERVAL {rule.watermark}")
            places = F.broadcast(now.groupBy("_place").agg(F.max("window_end").alias("newest")).select("_place", over.alias("_over")))

            # A window that was over is forgotten, so that late clicks count for their own file only.
            late = F.when(F.col("window_end") <= F.col("_over"), F.col("_place"))
            running = Window.partitionBy("ip", "window_end", "_late").orderBy("_place")
            counts = now.join(places, "_place").withColumn("_late", late).withColumn("_sum", F.sum("n").over(running))
            first = F.min(F.when(F.col("_sum") > rule.threshold, F.col("_place"))).alias("known")
            counts = counts.groupBy("ip", "window_end", "_late").agg(F.sum("n").alias("n"), first).persist()
            flagged = counts.filter("known IS NOT NULL").select("ip", F.col("window_end").alias("event_time"), "known")
            tagged = _tagged(batch.join(places, "_place", "left"), flagged, rule.ban_seconds)
            tagged.select(*columns, "is_bot").write.mode("overwrite").parquet(f"{folder}/tagged/batch_id={batch_id}")
            new = flagged.groupBy("ip", "event_time").agg(F.min("known.batch").alias("batch")).filter("batch >= 0").select("ip", "event_time")
            if not new.isEmpty():
                bans.upsert(new, batch_id=batch_id, writer=name)

            latest = counts.agg(F.max("window_end")).first()[0]
            needed = F.when(F.col("n") > rule.threshold, F.col("window_end") + seconds(rule.ban_seconds)).otherwise(F.col("window_end"))
            closed = F.lit(latest) - seconds(rule.window_seconds) - F.expr(f"INTERVAL {rule.watermark}")
            kept = counts.groupBy("ip", "window_end").agg(F.max("n").alias("n")).filter(needed > closed)
            kept.coalesce(1).write.mode("overwrite").parquet(f"{folder}/counts/batch-{batch_id:012d}")
            counts.unpersist()
            now.unpersist()
        finally:
            batch.unpersist()

    return events.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint).start()


def _tagged(clicks: DataFrame, bans: DataFrame, ban_seconds: int) -> DataFrame:
    """Clicks with ``is_bot``: covered by a ban that was known in their ``_place`` and not yet forgotten.

    Time is cut into slots as long as a ban, so that a click joins one row with
    the bans of its own slot and the one before, of which there are few.
    """

    def slot(time: Column) -> Column:
        return F.floor(epoch_second(time) / ban_seconds)

    slots = F.explode(F.array(slot(F.col("event_time")), slot(F.col("event_time")) + 1))
    reach = bans.select(F.col("ip").alias("_ban_ip"), slots.alias("_ban_slot"), F.struct("event_time", "known").alias("ban"))
    reach = bounded_broadcast(reach.groupBy("_ban_ip", "_ban_slot").agg(F.collect_list("ban").alias("_bans")))

    def covers(ban: Column) -> Column:
        own = ban["known"] == F.col("_place")
        kept = F.col("_over").isNull() | (ban["event_time"] + seconds(ban_seconds) > F.col("_over"))
        return ban_covers(F.col("event_time"), ban["event_time"], ban_seconds) & (own | ((ban["known"] < F.col("_place")) & kept))

    joined = clicks.join(reach, (F.col("ip") == F.col("_ban_ip")) & (slot(F.col("event_time")) == F.col("_ban_slot")), "left")
    return joined.withColumn("is_bot", F.coalesce(F.exists("_bans", covers), F.lit(False)))
