"""The ban list: one entry per address with its ban start and expiry.

Stored as a small versioned Parquet table of ``ip, event_time, created_at,
expires_at``.  A put keeps the greatest ban start per address whatever the
arrival order.  An entry lives ``ttl`` from its creation; a put on a live
entry keeps its creation time, a put after it expired starts a new entry.
Expiry is applied when reading against an explicit instant, so replays and
reruns give the same list.  The table holds one row per address, so every
upsert rewrites it whole with one shuffle on the address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.operators.expiry import replayed
from clickguard.schemas import BAN_ENTRY_SCHEMA, conform
from clickguard.sinks.versioned import TableExistsError, VersionedTable


class BanList:
    def __init__(self, spark: SparkSession, path: str, ttl_seconds: int = 600):
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.ttl_seconds = ttl_seconds

    def create(self, entries: DataFrame | None = None) -> "BanList":
        """Create the store, optionally seeded with stored entries."""
        if self.table.exists():
            raise TableExistsError(self.table.path)
        if entries is None:
            entries = self.spark.createDataFrame([], BAN_ENTRY_SCHEMA)
        self.table.commit(conform(entries, BAN_ENTRY_SCHEMA), None)
        return self

    def entries(self) -> DataFrame:
        return self.table.read()

    def scan(self, as_of=None) -> DataFrame:
        """Live bans ``ip, event_time``: entries expiring strictly after ``as_of``."""
        df = self.entries()
        if as_of is not None:
            at = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
            df = df.where(F.col("expires_at") > at)
        return df.select("ip", "event_time")

    def merged(self, detections: DataFrame) -> DataFrame:
        """The list after putting ``detections`` (``ip, event_time``)."""
        old = self.entries()
        put = replayed(detections, self.ttl_seconds, stored=old)
        newest = F.max_by(F.struct("event_time", "created_at", "expires_at"), "created_at").alias("entry")
        put = put.groupBy("ip").agg(newest, F.max("event_time").alias("greatest"))
        return old.join(put, "ip", "full").select(
            "ip",
            F.coalesce("greatest", "event_time").alias("event_time"),
            F.coalesce("entry.created_at", "created_at").alias("created_at"),
            F.coalesce("entry.expires_at", "expires_at").alias("expires_at"),
        )

    def upsert(self, detections: DataFrame, batch_id: int | None = None, writer: str = "batch") -> bool:
        """Merge ``detections`` and publish; returns False for a replayed batch."""
        if batch_id is not None:
            last = self.table.last_batch(writer)
            if last is not None and batch_id <= last:
                return False
        merged = self.merged(detections).select(*[f.name for f in BAN_ENTRY_SCHEMA.fields])
        self.table.commit(merged, None, writer=writer, batch_id=batch_id, sort_by=["ip"])
        return True

    def write(self, detections: DataFrame, name: str = "ban_list", checkpoint: str | None = None, trigger: str = "10 seconds") -> StreamingQuery | None:
        """Merge a table or a stream of detections; a stream needs a ``checkpoint`` and returns its query."""
        if not detections.isStreaming:
            self.upsert(detections)
            return None
        if checkpoint is None:
            raise ValueError("a stream needs a checkpoint folder")
        return self.write_stream(detections, checkpoint, trigger, name=name)

    def compact(self, before) -> int:
        """Drop entries that expired at or before ``before``; returns the version.

        A time-to-live cache forgets expired entries; the store keeps them
        until compacted, so that scans at earlier instants stay repeatable.
        """
        at = before if isinstance(before, F.Column) else F.lit(before)
        kept = self.entries().where(F.col("expires_at") > at)
        return self.table.commit(kept, None, sort_by=["ip"])

    def write_stream(
        self,
        detections: DataFrame,
        checkpoint: str,
        trigger: str = "10 seconds",
        output_mode: str = "append",
        name: str = "ban_list",
    ) -> StreamingQuery:
        """Upsert a stream of detections every ``trigger`` period."""

        def put(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id=batch_id, writer=name)

        return (
            detections.writeStream.foreachBatch(put)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger)
            .start()
        )
