"""The main job rerun in one batch: detect, keep the ban list, tag and log.

A backfill decodes every click, splits off rows that cannot be stored,
detects bots over all rows with a time, merges the detections into the ban
list, tags each accepted click against the full detection history and
upserts the tagged clicks into the access log.  Both stores publish new
versions atomically and record the batch, so running the backfill again
leaves them unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.quality import split_rejects
from clickguard.operators.tagging import tag_with_history
from clickguard.schemas import ACCESS_LOG_SCHEMA, EVENT_SCHEMA, conform
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sources.messages import decode_messages, read_messages
from clickguard.sources.tables import read_table
from clickguard.storage import exists, work_folder


@dataclass(frozen=True)
class BackfillTargets:
    """Where a backfill keeps its tables."""

    ban_list: str
    access_log: str
    rejects: str

    @staticmethod
    def under(folder: str) -> "BackfillTargets":
        return BackfillTargets(f"{folder}/ban_list", f"{folder}/access_log", f"{folder}/rejects")


def run_backfill(
    spark: SparkSession,
    events: DataFrame,
    targets: BackfillTargets,
    batch_id: int = 0,
    writer: str = "backfill",
    rule: DetectionRule = DEFAULT_RULE,
) -> None:
    """Detect, merge bans, tag and upsert ``events`` into the target stores.

    The stores must exist.  ``events`` has the event columns; decoding
    happens before.
    """
    events = conform(events, EVENT_SCHEMA).persist()
    try:
        accepted, rejected = split_rejects(events)
        rejected.write.mode("overwrite").parquet(f"{targets.rejects}/batch={batch_id}")
        dets = detections(window_counts(events, rule), rule).where(F.col("ip").isNotNull())
        BanList(spark, targets.ban_list, rule.ttl_seconds).upsert(dets, batch_id=batch_id, writer=writer)
        tagged = tag_with_history(accepted, dets, rule.ban_seconds)
        AccessLog(spark, targets.access_log).upsert(
            conform(tagged, ACCESS_LOG_SCHEMA), batch_id=batch_id, writer=writer
        )
    finally:
        events.unpersist()


def prepare_stores(spark: SparkSession, sf_dir: str, targets: BackfillTargets, rule=DEFAULT_RULE) -> None:
    """Create the stores from the dataset's ban_entries and access_log, once."""
    if not exists(spark, f"{targets.ban_list}/_manifest"):
        BanList(spark, targets.ban_list, rule.ttl_seconds).create(read_table(spark, sf_dir, "ban_entries"))
    if not exists(spark, f"{targets.access_log}/_manifest"):
        AccessLog.create_from(spark, targets.access_log, read_table(spark, sf_dir, "access_log"))


def stop_bot_backfill(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Rerun the main job over the whole topic; returns the access log afterwards."""
    targets = BackfillTargets.under(folder or work_folder(spark, "stop_bot_backfill"))
    prepare_stores(spark, sf_dir, targets)
    events = decode_messages(read_messages(spark, f"{sf_dir}/click_messages.parquet"))
    run_backfill(spark, events, targets, writer="click_messages")
    return AccessLog(spark, targets.access_log).scan()
