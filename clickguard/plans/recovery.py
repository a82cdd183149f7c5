"""Recover clicks that the main job rejected for want of an address, time or URL.

Many rejected messages hold a whole click in a form that the decoder does not
read: an object that was not quoted again, a time written as a string, or an
address that stands only in the message's key.  Such clicks are repaired and
logged.  As rejected requests were never counted, the bots among their senders
were missed; all requests of the topic are therefore counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.functions.payload import clean_key, repaired_click
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.quality import split_rejects
from clickguard.operators.tagging import tag_with_history
from clickguard.plans.backfill import BackfillTargets, prepare_stores
from clickguard.schemas import ACCESS_LOG_KEY, ACCESS_LOG_SCHEMA, EVENT_SCHEMA, conform
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sources.messages import decode_messages, read_messages
from clickguard.storage import exists, work_folder

_EVENT = [f.name for f in EVENT_SCHEMA.fields]


def repaired_messages(messages: DataFrame) -> DataFrame:
    """One click per message, repaired where the decoder's lacks a key field.

    Returns ``partition, offset, value`` (as text), the event columns and
    ``was_rejected``.  A repaired click without an address takes that of the
    message's key.  What cannot be repaired is null.
    """
    named = messages.withColumns({"value_text": F.col("value").cast("string"), "client_id": clean_key(F.col("key").cast("string"))})
    decoded = decode_messages(named, keep=("partition", "offset", "value_text", "client_id"))
    rejected = F.greatest(*[F.col(c).isNull() for c in ACCESS_LOG_KEY])
    as_decoded = F.struct("url", "ip", "event_time", F.col("event_type").alias("type"))
    click = F.when(rejected, repaired_click("value_text")).otherwise(as_decoded)
    # The generator keeps Spark from repairing once per field.
    found = decoded.select("partition", "offset", "value_text", "client_id", rejected.alias("was_rejected"), F.inline(F.array(click)))
    return found.select(
        "partition",
        "offset",
        F.col("value_text").alias("value"),
        "url",
        F.when(F.col("was_rejected"), F.coalesce("ip", "client_id")).otherwise(F.col("ip")).alias("ip"),
        "event_time",
        F.col("type").alias("event_type"),
        "was_rejected",
    )


def run_recovery(
    spark: SparkSession,
    messages: DataFrame,
    targets: BackfillTargets,
    batch_id: int = 0,
    writer: str = "reject_recovery",
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Repair, ban and log; returns the recovered clicks with ``is_bot``.

    The stores must exist and ``messages`` be the whole topic.  Messages that
    stay rejected go to the rejects folder.  The stores record ``batch_id``, so
    that running it again changes nothing.
    """
    clicks = repaired_messages(messages).persist()
    try:
        recovered, lost = split_rejects(clicks.where("was_rejected"))
        rejects = f"{targets.rejects}/recovery={batch_id}"
        if not exists(spark, f"{rejects}/_SUCCESS"):
            lost.select("partition", "offset", *_EVENT, "value").write.mode("append").parquet(rejects)
        bans = detections(window_counts(clicks, rule), rule).where(F.col("ip").isNotNull())
        tagged = tag_with_history(recovered.select("partition", "offset", *_EVENT), bans, rule.ban_seconds)
        # Kept as a table, so that the result needs neither the cache nor another pass.
        folder = f"{work_folder(spark, 'recovered_clicks')}/clicks"
        tagged.write.parquet(folder)
        BanList(spark, targets.ban_list, rule.ttl_seconds).upsert(bans, batch_id=batch_id, writer=writer)
    finally:
        clicks.unpersist()
    tagged = spark.read.schema(tagged.schema).parquet(folder)
    AccessLog(spark, targets.access_log).upsert(conform(tagged, ACCESS_LOG_SCHEMA), batch_id=batch_id, writer=writer)
    return tagged


def reject_recovery(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Recover the topic's rejected clicks into the stored log and ban the bots that were missed."""
    targets = BackfillTargets.under(folder or work_folder(spark, "reject_recovery"))
    prepare_stores(spark, sf_dir, targets)
    return run_recovery(spark, read_messages(spark, f"{sf_dir}/click_messages.parquet"), targets)
