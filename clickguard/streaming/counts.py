"""Windowed request counts on a stream of clicks.

The stream carries a one-minute event-time watermark, which bounds the state
Spark keeps per (address, window) and drops clicks for windows already
closed.  In append mode each window is emitted once, after the watermark has
passed its end; in update mode every micro-batch emits the windows whose count
changed, so a flag can turn true before its window closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.operators.detection import window_counts


def stream_window_counts(events: DataFrame, rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """Watermarked window counts of a click stream."""
    return window_counts(events.withWatermark("event_time", rule.watermark), rule)


def write_counts(
    counts: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Persist a count stream.

    Append mode goes to an exactly-once Parquet file sink.  Update mode
    writes every micro-batch's changed rows under ``batch_id=<n>`` (a replayed
    batch overwrites its own folder), so :func:`latest_updates` can rebuild
    the latest row per window.
    """
    if output_mode == "append":
        w = counts.writeStream.outputMode("append").format("parquet").option("path", path)
    else:

        def put(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

        w = counts.writeStream.outputMode(output_mode).foreachBatch(put)
    w = w.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def latest_updates(updates: DataFrame, key: tuple[str, ...] = ("ip", "window_start")) -> DataFrame:
    """The last emitted row per key of an update-mode capture with ``batch_id``."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return (
        updates.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r", "batch_id")
    )
