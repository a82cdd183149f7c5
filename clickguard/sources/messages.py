"""Click messages from a topic: batch tables, streams and decoding.

A message carries a binary key (the client address, usually JSON-quoted
twice) and a binary value (the click object, usually re-quoted as a JSON
string).  :func:`decode_messages` turns messages into click events with one
event per message, keeping bad messages as rows of nulls so that nothing is
silently lost; data-quality operators count and quarantine them later.

Streams come either from Kafka (``source="kafka"``) or, where no broker is
reachable, from Parquet files of message rows dropped into a folder
(``source="files"``); both feed the same decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.payload import (
    clean_key,
    explode_click,
    lenient_payload,
    parse_click,
    strict_click,
)
from clickguard.schemas import MESSAGE_SCHEMA, WIRE_SCHEMA
from clickguard.storage import MAX_FILE_AGE

CLICK_TOPIC = "click-events"


def read_messages(spark: SparkSession, path: str, topic: str | None = CLICK_TOPIC) -> DataFrame:
    """A batch table of messages, restricted to ``topic`` (pushed to the scan)."""
    df = spark.read.parquet(path)
    return df.where(F.col("topic") == topic) if topic is not None else df


def message_stream(
    spark: SparkSession,
    source: str = "kafka",
    topic: str = CLICK_TOPIC,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_messages_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    retry_interval_ms: int = 10000,
    extra_options: dict | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` and return the raw message stream.

    ``source="kafka"`` subscribes through Spark's Kafka source from
    ``starting_offsets``; ``max_messages_per_batch`` becomes
    ``maxOffsetsPerTrigger`` (no cap by default).  ``source="files"`` reads
    Parquet files of message rows from ``path`` in modification order, at
    most ``max_files_per_batch`` per micro-batch, keeping the topic's rows.  A
    file that arrives after the first micro-batch and is older than the newest
    one by more than ``max_file_age`` is skipped; by default none is.
    """
    if source == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("fetchOffset.retryIntervalMs", str(retry_interval_ms))
        )
        if max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_messages_per_batch))
        for k, v in (extra_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if source == "files":
        if path is None:
            raise ValueError("a file-backed message stream needs a path")
        if max_messages_per_batch:
            raise ValueError("files are taken whole: cap them with max_files_per_batch")
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", max_file_age)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
        for k, v in (extra_options or {}).items():
            reader = reader.option(k, v)
        return reader.parquet(path).where(F.col("topic") == topic)
    raise ValueError(f"unknown message source {source!r}")


def message_envelope(
    messages: DataFrame,
    key_column: str = "client_id",
    value_column: str = "json_string",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cast the binary key and value to UTF-8 text under the given names."""
    return messages.select(
        *keep,
        F.col("key").cast("string").alias(key_column),
        F.col("value").cast("string").alias(value_column),
    )


def decode_messages(
    messages: DataFrame,
    strict: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode messages into click events ``url, ip, event_time, event_type``.

    One event per message.  ``keep`` names message columns (for example
    ``partition`` and ``offset``) to carry in front of the event columns.
    The key plays no part: the address comes from the payload.
    """
    text = F.col("value").cast("string")
    parsed = strict_click(text) if strict else parse_click(lenient_payload(text))
    return messages.select(*keep, explode_click(parsed)).withColumnRenamed("type", "event_type")


def payload_view(messages: DataFrame) -> DataFrame:
    """Per message: key and value text, the unwrapped payload and its parse.

    ``parsed`` is null when the payload is null or empty; any other payload
    that is not one JSON object parses to a struct of nulls, so bad rows stay
    visible.
    """
    env = message_envelope(messages, keep=("partition", "offset"))
    unwrapped = env.select("partition", "offset", "client_id", "json_string",
                           lenient_payload("json_string").alias("payload"))
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in WIRE_SCHEMA.fields])
    parsed = (
        F.when(F.col("payload").isNull() | (F.col("payload") == F.lit("")), F.lit(None).cast(WIRE_SCHEMA))
        .otherwise(F.coalesce(parse_click(F.col("payload")), nothing))
    )
    return unwrapped.select("partition", "offset", "client_id", "json_string", "payload", parsed.alias("parsed"))


def key_view(messages: DataFrame) -> DataFrame:
    """Per message: the key cleaned of backslashes and double quotes."""
    return messages.select(
        "partition", "offset", clean_key(F.col("key").cast("string")).alias("client_id")
    )
