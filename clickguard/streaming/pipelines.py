"""End-to-end streaming jobs.

* :func:`start_stop_bot` - the main job.  Query one counts clicks per window
  and writes the detections to an exactly-once Parquet folder; query two
  merges newly arrived detections into the ban list every 10 seconds; query
  three tags clicks and appends them to an exactly-once folder; query four
  upserts newly arrived tagged clicks into the access log every 10 seconds,
  so the cost of a merge is shared by all micro-batches of the period.  With
  ``tagging="store"`` the clicks are tagged against the ban list as stored
  when their micro-batch runs (fast, but racing with detection, and late
  clicks are logged too); with ``tagging="history"`` they are tagged against
  the stream's own detections once those are final, and late clicks are
  dropped.  Naming the broker's time as ``arrival`` puts an intake in front,
  which settles lateness by it, so that every run gives the same tables.
  Clicks missing a key field go to a rejects folder.
* :func:`load_then_follow` - logs a topic's history in one batch and follows the
  topic as a stream from there.
* :func:`start_detection_check` - running window counts of a file stream,
  printed per micro-batch.
* :func:`start_decode_check` - decoded clicks of a topic, printed per
  micro-batch.
* :func:`start_last_seen` - clicks of a file stream put into the keyed store
  without detection, in effect each address's last-seen time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.operators.detection import detections
from clickguard.operators.tagging import tag_with_bans
from clickguard.schemas import ACCESS_LOG_SCHEMA, BAN_SCHEMA, conform
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sinks.console import preview
from clickguard.storage import MAX_FILE_AGE, mkdirs
from clickguard.streaming.counts import stream_window_counts
from clickguard.streaming.intake import start_intake, taken_in
from clickguard.streaming.tagging import history_tagged_stream


@dataclass(frozen=True)
class StopBotLayout:
    """Folders of the main job: stores, intermediate folders and checkpoints."""

    ban_list: str
    access_log: str
    detections: str
    tagged: str
    rejects: str
    checkpoints: str
    intake: str

    @staticmethod
    def under(folder: str) -> "StopBotLayout":
        return StopBotLayout(
            f"{folder}/ban_list",
            f"{folder}/access_log",
            f"{folder}/detections",
            f"{folder}/tagged",
            f"{folder}/rejects",
            f"{folder}/checkpoints",
            f"{folder}/intake",
        )


def start_detection(
    events: DataFrame, layout: StopBotLayout, rule: DetectionRule = DEFAULT_RULE
) -> StreamingQuery:
    """Windowed counts -> detections, appended once per closed window."""
    dets = detections(stream_window_counts(events, rule), rule).where(F.col("ip").isNotNull())
    return (
        dets.writeStream.outputMode("append")
        .format("parquet")
        .option("path", layout.detections)
        .option("checkpointLocation", f"{layout.checkpoints}/detection")
        .start()
    )


def start_ban_list_feed(
    spark: SparkSession, layout: StopBotLayout, rule: DetectionRule = DEFAULT_RULE, trigger: str = "10 seconds"
) -> StreamingQuery:
    """Merge newly written detections into the ban list every ``trigger``."""
    mkdirs(spark, layout.detections)
    dets = spark.readStream.schema(BAN_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(layout.detections)
    return BanList(spark, layout.ban_list, rule.ttl_seconds).write_stream(
        dets, f"{layout.checkpoints}/ban_list", trigger=trigger
    )


def start_access_log_feed(
    spark: SparkSession, layout: StopBotLayout, trigger: str = "10 seconds"
) -> StreamingQuery:
    """Upsert newly written tagged clicks into the access log every ``trigger``.

    Rows missing a key field go to the rejects folder.
    """
    rows = spark.readStream.schema(ACCESS_LOG_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE).parquet(layout.tagged)
    return AccessLog(spark, layout.access_log).write_stream(
        rows,
        f"{layout.checkpoints}/access_log",
        rejects_path=layout.rejects,
        trigger=trigger,
        name="stop_bot",
    )


def start_tagging(
    spark: SparkSession,
    events: DataFrame,
    layout: StopBotLayout,
    tagging: str = "store",
    id_columns: tuple[str, ...] = ("partition", "offset"),
    rule: DetectionRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Tag clicks and append them, as access-log rows, to ``layout.tagged``."""
    if tagging == "store":
        bans = BanList(spark, layout.ban_list, rule.ttl_seconds)

        def put(batch: DataFrame, batch_id: int) -> None:
            rows = tag_by_list(batch, bans.scan(), rule)
            # A plain folder name, so the feed sees no partition column.
            rows.write.mode("overwrite").parquet(f"{layout.tagged}/batch-{batch_id:012d}")

        return (
            events.writeStream.foreachBatch(put)
            .option("checkpointLocation", f"{layout.checkpoints}/tagging")
            .start()
        )
    if tagging == "history":
        tagged = conform(history_tagged_stream(events, id_columns, rule), ACCESS_LOG_SCHEMA)
        return (
            tagged.writeStream.outputMode("append")
            .format("parquet")
            .option("path", layout.tagged)
            .option("checkpointLocation", f"{layout.checkpoints}/tagging")
            .start()
        )
    raise ValueError("tagging must be 'store' or 'history'")


def start_stop_bot(
    spark: SparkSession,
    events: DataFrame,
    layout: StopBotLayout,
    tagging: str = "store",
    id_columns: tuple[str, ...] = ("partition", "offset"),
    rule: DetectionRule = DEFAULT_RULE,
    ban_trigger: str = "10 seconds",
    log_trigger: str = "10 seconds",
    arrival: str | None = None,
) -> list[StreamingQuery]:
    """Start the main job's queries over the click stream ``events``.

    The stores must exist.  For ``tagging="history"`` ``events`` must carry
    ``id_columns`` identifying each click.  ``arrival`` names their broker time
    if it is to settle which clicks are late.  Returns the started queries:
    intake (with ``arrival``), detection, tagging, ban-list feed and access-log
    feed.
    """
    # The feeds watch the intermediate folders, which must exist when they start.
    for path in (layout.detections, layout.tagged):
        mkdirs(spark, path)
    intake = []
    if arrival is not None:
        intake = [start_intake(events, layout.intake, f"{layout.checkpoints}/intake", arrival, rule)]
        events = taken_in(spark, layout.intake, events.schema)
    detection = start_detection(events, layout, rule)
    tagger = start_tagging(spark, events, layout, tagging, id_columns, rule)
    ban_feed = start_ban_list_feed(spark, layout, rule, ban_trigger)
    log_feed = start_access_log_feed(spark, layout, log_trigger)
    return [*intake, detection, tagger, ban_feed, log_feed]


def tag_by_list(events: DataFrame, bans: DataFrame, rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """Access-log rows of a table or stream of clicks, flagged by a ban list with one row per address."""
    tagged = tag_with_bans(events, bans, rule.ban_seconds)
    return conform(tagged.withColumn("is_bot", F.coalesce("is_bot", F.lit(False))), ACCESS_LOG_SCHEMA)


def load_then_follow(
    history: DataFrame,
    live: DataFrame,
    cutover: dt.datetime,
    to_rows: Callable[[DataFrame], DataFrame],
    log: AccessLog,
    checkpoint: str,
    rejects_path: str,
    arrival: str = "timestamp",
) -> StreamingQuery:
    """Log a topic's history in one batch, then follow the topic from there.

    ``history`` and ``live`` are the same topic as a table and as a stream.
    Messages that arrived before ``cutover`` are taken from the first and all
    others from the second, so each is logged once whatever the cutover.
    ``to_rows`` makes access-log rows of either.  Running this again after a stop
    skips the history and goes on with the stream.
    """
    before = F.col(arrival) < F.lit(cutover)
    log.write(to_rows(history.where(before)), name="history", batch_id=0, rejects_path=f"{rejects_path}/history")
    return log.write(to_rows(live.where(~before)), name="live", checkpoint=checkpoint, rejects_path=f"{rejects_path}/live")


def start_detection_check(
    events: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
    timeout_seconds: float | None = 20.0,
    checkpoint: str | None = None,
    capture_path: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Print the running per-address window counts and flags of a click stream."""
    return preview(
        stream_window_counts(events, rule),
        "update",
        timeout_seconds,
        checkpoint=checkpoint,
        capture_path=capture_path,
        wait=wait,
    )


def start_decode_check(
    events: DataFrame,
    timeout_seconds: float | None = 20.0,
    checkpoint: str | None = None,
    capture_path: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Print every decoded click of a stream as it arrives."""
    return preview(events, "append", timeout_seconds, checkpoint=checkpoint, capture_path=capture_path, wait=wait)


def start_last_seen(
    spark: SparkSession,
    events: DataFrame,
    store_path: str,
    checkpoint: str,
    trigger: str = "10 seconds",
    ttl_seconds: int = 600,
) -> StreamingQuery:
    """Put every click's (ip, event_time) into the keyed store every ``trigger``."""
    pairs = conform(events, BAN_SCHEMA)
    return BanList(spark, store_path, ttl_seconds).write_stream(pairs, checkpoint, trigger=trigger, name="last_seen")
