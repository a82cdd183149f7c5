"""Jobs that decode the click topic and report on its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.payload import clean_key
from clickguard.operators.quality import decode_error_counts as _error_counts
from clickguard.operators.quality import split_rejects
from clickguard.sources.messages import decode_messages, key_view, payload_view, read_messages
from clickguard.storage import work_folder


def _messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_messages(spark, f"{sf_dir}/click_messages.parquet")


def message_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click events from the topic with lenient unwrapping, one per message."""
    return decode_messages(_messages(spark, sf_dir))


def message_decode_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click events from the topic decoded by JSON rules, one per message."""
    return decode_messages(_messages(spark, sf_dir), strict=True)


def payload_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per message: raw key and value text, unwrapped payload, parsed struct."""
    return payload_view(_messages(spark, sf_dir))


def key_unescape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per message: the key cleaned into a plain address."""
    return key_view(_messages(spark, sf_dir))


def decode_error_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of undecodable, timeless, mismatched and keyless messages."""
    msgs = _messages(spark, sf_dir)
    decoded = decode_messages(
        msgs.withColumn("client_id", clean_key(F.col("key").cast("string"))), keep=("client_id",)
    )
    return _error_counts(decoded)


def decode_rejects(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Decoded messages that lack ip, event_time or url, written to a rejects folder.

    Returns the rejects as written, identified by partition and offset, with
    the raw value text.
    """
    msgs = _messages(spark, sf_dir).withColumn("value_text", F.col("value").cast("string"))
    decoded = decode_messages(msgs, keep=("partition", "offset", "value_text"))
    _, rejected = split_rejects(decoded)
    out = rejects_path or f"{work_folder(spark, 'decode_rejects')}/rejects"
    rejected.select(
        "partition", "offset", "url", "ip", "event_time", "event_type", F.col("value_text").alias("value")
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
