"""Taking in clicks so that the same ones are late in every run.

Spark drops a click when its time lies behind the watermark, which moves between
micro-batches.  How messages fall into these depends on load, restarts and
backlog.  The intake judges each click by its broker minute instead: it is late
when its time lies more than the allowed lateness behind the greatest time of
all earlier minutes.  Clicks in time are written once, for the stateful jobs to
follow.  Their own watermark is never ahead of this rule as long as a
micro-batch ends with a minute.

Clicks from a landing folder are judged file by file, so that a micro-batch may
take any number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.operators.lateness import greatest_before, judged_by_place
from clickguard.storage import MAX_FILE_AGE, exists, mkdirs, rename, work_folder

REMEMBERED = "1 hour"
"""Greatest times are remembered for each minute this far back, for partitions that fall behind; older minutes count as one."""


def start_intake(
    events: DataFrame, folder: str, checkpoint: str, arrival: str = "timestamp", rule: DetectionRule = DEFAULT_RULE
) -> StreamingQuery:
    """Write the clicks of ``events`` that are in time, or have no time, to ``folder``/clicks.

    Late ones go to ``folder``/late.  ``arrival`` is the broker's time.  A
    micro-batch that runs again after a crash adds nothing twice.
    """

    def put(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks, clock = f"{folder}/clicks/batch-{batch_id:012d}", f"{folder}/clock/batch-{batch_id:012d}"
        if exists(spark, clicks):
            return
        batch = batch.withColumn("_minute", F.date_trunc("minute", arrival)).persist()
        try:
            minutes = batch.groupBy("_minute").agg(F.max("event_time").alias("event_time"))
            if batch_id > 0:
                minutes = minutes.unionByName(spark.read.parquet(f"{folder}/clock/batch-{batch_id - 1:012d}"))
            newest = minutes.agg(F.max("_minute").alias("_newest"))
            kept = minutes.join(F.broadcast(newest)).select(
                F.greatest("_minute", F.col("_newest") - F.expr(f"INTERVAL {REMEMBERED}")).alias("_minute"), "event_time"
            )
            kept.groupBy("_minute").agg(F.max("event_time").alias("event_time")).coalesce(1).write.mode("overwrite").parquet(clock)

            late = F.col("event_time") <= F.col("seen") - F.expr(f"INTERVAL {rule.watermark}")
            judged = batch.join(greatest_before(minutes, "_minute"), "_minute", "left").withColumn("_late", F.coalesce(late, F.lit(False)))
            _publish(judged.drop("_minute", "seen"), folder, batch_id)
        finally:
            batch.unpersist()

    return events.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint).start()


def start_file_intake(files: DataFrame, folder: str, checkpoint: str, lateness_seconds: int = 60) -> StreamingQuery:
    """The same for the clicks of a landing folder, each file being late or not by those before it.

    ``files`` is a click file stream with arrivals.
    """

    def put(batch: DataFrame, batch_id: int) -> None:
        if exists(batch.sparkSession, f"{folder}/clicks/batch-{batch_id:012d}"):
            return
        batch = batch.persist()
        try:
            judged = judged_by_place(batch, batch_id, f"{folder}/clock", ("file_time", "file_path"), lateness_seconds)
            _publish(judged.filter("NOT is_blank").drop("is_blank", "file_time"), folder, batch_id)
        finally:
            batch.unpersist()

    return files.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint).start()


def _publish(judged: DataFrame, folder: str, batch_id: int) -> None:
    judged.filter("_late").drop("_late").write.mode("overwrite").parquet(f"{folder}/late/batch-{batch_id:012d}")
    # The finished folder appears at once, so that followers never see a part of it, nor a second version.
    draft = work_folder(judged.sparkSession, "intake")
    judged.filter("NOT _late").drop("_late").write.parquet(draft)
    rename(judged.sparkSession, draft, f"{folder}/clicks/batch-{batch_id:012d}")


def taken_in(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The stream of clicks that an intake lets through."""
    mkdirs(spark, f"{folder}/clicks")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    return reader.parquet(f"{folder}/clicks")
