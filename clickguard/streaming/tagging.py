"""Tagging clicks on a stream.

Two forms, matching the batch operators:

* :func:`start_store_tagging` tags each micro-batch against the ban list as
  stored at that moment.  The store is read again in every micro-batch, so a
  list that changes while the stream runs takes effect at once.  Nothing is
  dropped as late.
* :func:`history_tagged_stream` tags clicks against the detections found in
  the same stream and emits every click once its possible bans are final.
  Counts per window feed a second aggregation, which keeps for each address and
  slot of time the earliest ban that begins inside and the latest end of those
  begun before.  A click thus joins one row at most.  Clicks older than the
  watermark are dropped, which makes the tags repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.functions.bans import seconds
from clickguard.operators.broadcast import BROADCAST_MAX_ROWS
from clickguard.operators.tagging import tag_with_bans


def start_store_tagging(
    events: DataFrame,
    read_bans,
    path: str,
    checkpoint: str,
    ban_seconds: int = 600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Tag each micro-batch against ``read_bans()`` and write it under ``path``.

    ``read_bans`` is called once per micro-batch and returns the current
    bans (``ip, event_time``).  Each batch lands in ``batch_id=<n>``; a
    replayed batch overwrites its own folder.
    """

    def put(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_with_bans(batch, read_bans(), ban_seconds, broadcast_max_rows=BROADCAST_MAX_ROWS)
        tagged.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = events.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def history_tagged_stream(
    events: DataFrame,
    id_columns: tuple[str, ...],
    rule: DetectionRule = DEFAULT_RULE,
    salts: int = 16,
    slot_seconds: int = 60,
) -> DataFrame:
    """Clicks tagged against the stream's own detection history.

    ``events`` is a click stream.  Returns an append-mode stream of the clicks
    that were not late, each once, with ``is_bot``.  Clicks without a time
    cannot be placed in a window; they pass through untagged (``is_bot``
    false).  Clicks without an address are never covered.

    A click is held until the watermark passes the end of its slot of
    ``slot_seconds``, which must divide the ban's length.  Keyed by address
    alone, one busy address (a carrier gateway) would hold all of its clicks in
    one task, so clicks are spread over ``salts`` sub-keys by a hash of
    ``id_columns``, and each ban is copied to every sub-key.
    """
    if rule.anchor != "end":
        raise ValueError("stream history tagging supports bans anchored at the window end")
    if rule.ban_seconds % slot_seconds:
        raise ValueError("the slot must divide the ban's length")
    slot, ban = f"{slot_seconds} seconds", seconds(rule.ban_seconds)
    # window_time is a window's last microsecond, and a ban begins right after
    # it.  Slots shifted by a microsecond thus hold a ban and the first click
    # that it covers alike.
    shift = "1 microsecond"

    timed = events.where(F.col("event_time").isNotNull()).withWatermark("event_time", rule.watermark)
    flagged = (
        timed.groupBy("ip", F.window("event_time", rule.window, rule.slide or rule.window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > F.lit(rule.threshold)) & F.col("ip").isNotNull())
        .select(F.col("ip").alias("_ban_ip"), F.window_time("w").alias("_before"))
    )
    reach = F.window("_before", f"{rule.ban_seconds + slot_seconds} seconds", slot, shift)
    opens = F.col("_reach.end") - seconds(slot_seconds)
    bans = (
        flagged.withColumn("_reach", reach)
        .groupBy("_ban_ip", "_reach")
        .agg(
            F.min(F.when(F.col("_before") >= opens, F.col("_before"))).alias("_begins"),
            F.max(F.when(F.col("_before") < opens, F.col("_before") + ban)).alias("_ends"),
        )
        .select("_ban_ip", F.window_time("_reach").alias("_ban_slot"), "_begins", "_ends", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_ban_salt"))
    )
    # The slot is now the time that the watermark rules; the click's own is a plain column.
    plain = F.timestamp_micros(F.unix_micros("event_time")).alias("event_time")
    clicks = timed.withColumn("_w", F.window("event_time", slot, slot, shift)).select(
        *[plain if c == "event_time" else F.col(c) for c in events.columns],
        F.window_time("_w").alias("_slot"),
        F.pmod(F.xxhash64(*id_columns), F.lit(salts)).cast("int").alias("_salt"),
    )
    same = (F.col("ip") == F.col("_ban_ip")) & (F.col("_slot") == F.col("_ban_slot")) & (F.col("_salt") == F.col("_ban_salt"))
    covered = (F.col("event_time") > F.col("_begins")) | (F.col("event_time") <= F.col("_ends"))
    tagged = clicks.join(bans, same, "leftOuter").select(*events.columns, F.coalesce(covered, F.lit(False)).alias("is_bot"))
    untimed = events.where(F.col("event_time").isNull()).withColumn("is_bot", F.lit(False))
    return tagged.unionByName(untimed)
