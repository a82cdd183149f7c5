"""Report the clicks a watermarked stream leaves out as late.

Spark drops a row from a windowed count when its event time is at or below
the watermark that was in force for the previous micro-batch, i.e. the
greatest event time seen up to two micro-batches earlier minus the allowed
lateness.  Spark does not expose the dropped rows, so this report follows the
same rule on its own copy of the stream.  Told how the rows of a micro-batch
arrived, it judges them file by file, as if each file had been a micro-batch of
its own.  Late rows still flow on to tagging and logging; only the counts leave
them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickguard import storage
from clickguard.operators.lateness import judged_by_place


def start_late_report(
    spark: SparkSession,
    events: DataFrame,
    path: str,
    checkpoint: str,
    lateness_seconds: int = 60,
    arrival: tuple[str, ...] = (),
) -> StreamingQuery:
    """Write the late rows of ``events`` to ``path`` (one folder per batch).

    ``arrival`` names the columns by which the rows of a micro-batch arrived one
    after another; ``file_time`` is not written.
    """

    def put(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            judged = judged_by_place(batch, batch_id, f"{path}/_clock", arrival, lateness_seconds)
            judged.filter("_late").drop("_late", "file_time", "is_blank").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (
        events.writeStream.foreachBatch(put)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_late_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """All late rows written by :func:`start_late_report`."""
    parts = [n for n in storage.list_names(spark, path) if n.startswith("batch_id=")]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(*[f"{path}/{p}" for p in parts]).drop("batch_id")
