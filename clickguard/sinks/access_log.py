"""The access log: every click with its bot flag, keyed by (ip, event_time, url).

Stored as a versioned Parquet table in folders by UTC event date and by a hash
of the address, files ordered by ``ip``, ``event_time`` descending and ``url``.
Looking up an address opens one folder per date, and there the blocks whose
range of addresses includes it.  An upsert changes only the folders its batch
touches: stored rows whose key is not in the batch are kept, batch rows replace
the rest.  Small folders are rewritten for that, and large ones get the batch as
an addition, merged later.  Rows with a null key field cannot be stored and go
to a rejects folder instead.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.operators.quality import split_rejects
from clickguard.operators.tagging import tag_with_history
from clickguard.schemas import ACCESS_LOG_KEY, ACCESS_LOG_SCHEMA, conform
from clickguard.sinks.versioned import TableExistsError, VersionedTable

_PARTS = ("dt", "bucket")
_NO_DATE = "none"
BUCKETS = 8
MODES = ("append", "errorifexists", "overwrite", "ignore")


def _order() -> list:
    """Order inside a file: address, newest first, then URL."""
    return [F.col("ip"), F.col("event_time").desc(), F.col("url")]


_COLS = [f.name for f in ACCESS_LOG_SCHEMA.fields]


def _date_key(text: str) -> tuple[int, int, int]:
    """A date's text as numbers: years above 9999 have a sign and sort wrongly as text."""
    year, month, day = text.rsplit("-", 2)
    return int(year), int(month), int(day)


def _event_date(ts: F.Column) -> F.Column:
    """UTC calendar date of ``ts`` as text, independent of the session zone."""
    date = F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")), "yyyy-MM-dd")
    return F.coalesce(date, F.lit(_NO_DATE))


def collapse_keys(rows: DataFrame) -> DataFrame:
    """One row per key: the greatest ``(is_bot, event_type)`` wins.

    True ranks above false, a null event type lowest, strings by code point.
    """
    key = list(ACCESS_LOG_KEY)
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct("is_bot", "event_type")).alias("_w"))
        .select(
            "ip",
            F.col("_w.event_type").alias("event_type"),
            "event_time",
            "url",
            F.col("_w.is_bot").alias("is_bot"),
        )
    )


class AccessLog:
    """``buckets`` is how many folders the addresses of a date spread over, settled when the table is made."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.table = VersionedTable(spark, path, _PARTS, key=ACCESS_LOG_KEY)
        self.buckets = buckets

    # -- table lifecycle --------------------------------------------------
    def exists(self) -> bool:
        return self.table.exists()

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with the folders they belong in."""
        address = F.crc32(F.coalesce("ip", F.lit("")).cast("binary"))
        return rows.withColumns({"dt": _event_date(F.col("event_time")), "bucket": (address % self._bucket_count()).cast("string")})

    def _bucket_count(self) -> int:
        made = self.table.manifest()
        return self.buckets if made is None else made["properties"]["buckets"]

    def _commit(self, placed: DataFrame, parts: list[str] | None, **options) -> None:
        properties = {"buckets": self._bucket_count()}
        self.table.commit(placed.select(*_COLS, *_PARTS), parts, sort_by=_order(), cluster_by=[*_PARTS, *ACCESS_LOG_KEY], properties=properties, **options)

    def save(self, rows: DataFrame, mode: str = "errorifexists") -> bool:
        """Write ``rows`` as they are (no key collapse) with a Spark save mode.

        ``errorifexists`` fails on an existing table, ``ignore`` leaves it
        alone, ``overwrite`` publishes a version holding only ``rows``.
        Returns whether anything was written.
        """
        exists = self.table.exists()
        if mode in ("errorifexists", "error") and exists:
            raise TableExistsError(f"table already exists: {self.table.path}")
        if mode == "ignore" and exists:
            return False
        if mode not in ("errorifexists", "error", "ignore", "overwrite"):
            raise ValueError(f"unsupported save mode {mode!r}")
        self._commit(self._placed(conform(rows, ACCESS_LOG_SCHEMA)), None, replace_all=True)
        return True

    def scan(self, ip: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """The stored rows, optionally of one address and with times in [start, end).

        Folders of other dates and addresses are not opened.  Rows without a
        time are in no range.
        """
        low, high = (None if t is None else _date_key(_utc(t).strftime("%Y-%m-%d")) for t in (start, end))
        bucket = None if ip is None else str(zlib.crc32(ip.encode()) % self._bucket_count())

        def wanted(part: str) -> bool:
            date, at = (level.split("=", 1)[1] for level in part.split("/"))
            if bucket is not None and at != bucket:
                return False
            if low is None and high is None:
                return True
            return date != _NO_DATE and (low is None or _date_key(date) >= low) and (high is None or _date_key(date) <= high)

        df = self.table.read([p for p in self.table.partitions() if wanted(p)])
        if ip is not None:
            df = df.where(F.col("ip") == ip)
        if start is not None:
            df = df.where(F.col("event_time") >= F.lit(_utc(start)))
        if end is not None:
            df = df.where(F.col("event_time") < F.lit(_utc(end)))
        return df

    def write(
        self,
        rows: DataFrame,
        mode: str = "append",
        name: str = "access_log",
        checkpoint: str | None = None,
        rejects_path: str | None = None,
        batch_id: int | None = None,
    ) -> StreamingQuery | None:
        """Write a table or a stream of tagged clicks with a save mode.

        Appending upserts by key.  A table with another mode is saved as it is.
        A stream needs a ``checkpoint`` and returns its query.
        """
        if rows.isStreaming:
            if checkpoint is None:
                raise ValueError("a stream needs a checkpoint folder")
            return self.write_stream(rows, checkpoint, rejects_path, name=name, mode=mode)
        if mode == "append":
            self.upsert(rows, batch_id, name, rejects_path)
        else:
            self.save(rows, mode)
        return None

    # -- upserts ------------------------------------------------------------
    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        writer: str = "batch",
        rejects_path: str | None = None,
    ) -> bool:
        """Upsert tagged clicks; returns False when ``batch_id`` was applied before."""
        if batch_id is not None:
            last = self.table.last_batch(writer)
            if last is not None and batch_id <= last:
                return False
        # Kept, so that tagging runs once for the rejects and the batch.
        rows = conform(rows, ACCESS_LOG_SCHEMA).persist()
        accepted, rejected = split_rejects(rows)
        batch = self._placed(collapse_keys(accepted)).persist()
        try:
            if rejects_path is not None:
                tag = "full" if batch_id is None else str(batch_id)
                rejected.write.mode("overwrite").parquet(f"{rejects_path}/batch={tag}")
            touched = _part_names(batch)
            grown = self.table.growing(touched)
            merged = batch
            if self.table.exists() and (rewritten := sorted(set(touched) - set(grown))):
                old = self.table.read(rewritten, keep_partition=True)
                merged = old.join(batch.select(*ACCESS_LOG_KEY), list(ACCESS_LOG_KEY), "left_anti").unionByName(batch)
            self._commit(merged, touched, writer=writer, batch_id=batch_id, add_to=grown)
        finally:
            batch.unpersist()
            rows.unpersist()
        return True

    def reflag(self, bans: DataFrame, ban_seconds: int = 600) -> int:
        """Set every flag anew by ``bans`` (``ip, event_time``); returns how many folders had to be rewritten."""
        if not self.table.partitions():
            return 0
        changed = _part_names(self._reflagged(None, bans, ban_seconds).where(~F.col("is_bot").eqNullSafe(F.col("_was"))))
        if changed:
            self._commit(self._reflagged(changed, bans, ban_seconds), changed)
        return len(changed)

    def _reflagged(self, parts: list[str] | None, bans: DataFrame, ban_seconds: int) -> DataFrame:
        rows = self.table.read(parts, keep_partition=True).withColumnRenamed("is_bot", "_was")
        return tag_with_history(rows, bans, ban_seconds)

    def write_stream(
        self,
        rows: DataFrame,
        checkpoint: str,
        rejects_path: str | None = None,
        trigger: str | None = None,
        output_mode: str = "append",
        name: str = "access_log",
        mode: str = "append",
    ) -> StreamingQuery | None:
        """Upsert a stream of tagged clicks one micro-batch at a time.

        The micro-batch id is recorded with each version under ``name``, so a
        batch replayed after a restart is skipped.

        The save ``mode`` applies once, when the stream called ``name`` first
        starts: ``overwrite`` empties the table, ``errorifexists`` fails if
        there is one, and ``ignore`` then starts nothing and returns None.  A
        restart keeps the rows written so far.
        """
        if not self._first_start(mode, name):
            return None

        def put(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id=batch_id, writer=name, rejects_path=rejects_path)

        w = rows.writeStream.foreachBatch(put).outputMode(output_mode).option("checkpointLocation", checkpoint)
        if trigger:
            w = w.trigger(processingTime=trigger)
        return w.start()

    def _first_start(self, mode: str, name: str) -> bool:
        """Apply ``mode`` unless the stream has started before; false if it shall not run."""
        if mode not in MODES:
            raise ValueError(f"unsupported save mode {mode!r}")
        made = self.table.manifest()
        if made is not None and name in made["writers"]:
            return True
        if made is not None and mode == "errorifexists":
            raise TableExistsError(f"table already exists: {self.table.path}")
        if made is not None and mode == "ignore":
            return False
        if made is None or mode == "overwrite":
            # This version also records that the stream has started.
            none = self._placed(self.spark.createDataFrame([], ACCESS_LOG_SCHEMA))
            self._commit(none, None, replace_all=True, writer=name, batch_id=-1)
        return True

    @staticmethod
    def create_from(spark: SparkSession, path: str, rows: DataFrame) -> "AccessLog":
        log = AccessLog(spark, path)
        log.save(rows, "errorifexists")
        return log


def _part_names(placed: DataFrame) -> list[str]:
    """The folders that ``placed`` has rows for."""
    return sorted(f"dt={r.dt}/bucket={r.bucket}" for r in placed.select(*_PARTS).distinct().collect())


def _utc(value: dt.datetime) -> dt.datetime:
    """``value`` in UTC, which times without a zone are taken to be in."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
