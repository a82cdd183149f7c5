"""Ban-list entries with expiry, replayed from a history of detections.

A ban-list entry is created by a detection when its address has no live
entry.  Two expiry policies exist:

* ``"created"``: an entry lives ``ttl`` from its creation; later detections
  while it is live only move its ban start (``event_time``).
* ``"refreshed"``: every detection while the entry is live also pushes the
  expiry back to that detection plus ``ttl``.

Both are replayed in event time, so a replay up to a given instant always
gives the same list.  Under the refreshed policy an entry ends exactly where
two consecutive detections lie at least ``ttl`` apart, which is one windowed
pass.  Under the created policy whether a detection opens an entry depends on
the entry before it, so sorted detections are read in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.bans import seconds

_POLICIES = ("created", "refreshed")


def _runs(detections: DataFrame, ttl_seconds: int) -> DataFrame:
    ttl = seconds(ttl_seconds)
    d = (
        detections.where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
        .select("ip", F.col("event_time").alias("d"))
        .dropDuplicates()
    )
    w = Window.partitionBy("ip").orderBy("d")
    prev = F.lag("d").over(w)
    starts = F.when(prev.isNull() | (F.col("d") >= prev + ttl), 1).otherwise(0)
    return d.withColumn("_new", starts).withColumn(
        "run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def replayed(detections: DataFrame, ttl_seconds: int = 600, stored: DataFrame | None = None) -> DataFrame:
    """Entries that live ``ttl_seconds`` from their creation, by replaying detections in time order.

    An address of ``stored`` (``ip, created_at, event_time``; one row each)
    starts with that entry, which is returned too, brought up to date.
    Addresses without a detection are left out.  Each task reads its sorted
    detections once and remembers only the open entry.
    """
    ttl = ttl_seconds * 1_000_000
    puts = (
        detections.where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
        .select("ip", F.unix_micros("event_time").alias("at"))
        .distinct()
    )
    if stored is None:
        puts = puts.withColumns({"created": F.lit(None).cast("long"), "latest": F.lit(None).cast("long")})
    else:
        open_entries = stored.select("ip", F.unix_micros("created_at").alias("created"), F.unix_micros("event_time").alias("latest"))
        puts = puts.join(open_entries, "ip", "left")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ip, created, latest = None, 0, 0
        for batch in batches:
            found = []
            at = batch["at"].to_numpy()
            addresses = pc.run_end_encode(batch["ip"])
            i = 0
            for address, end in zip(addresses.values.to_pylist(), addresses.run_ends.to_pylist()):
                if address != ip:
                    if ip is not None:
                        found.append((ip, created, latest))
                    ip, created, latest = address, batch["created"][i].as_py(), batch["latest"][i].as_py()
                    if created is None:
                        created = latest = int(at[i])
                while i < end:
                    if at[i] >= created + ttl:
                        found.append((ip, created, latest))
                        created = latest = int(at[i])
                    i += int(np.searchsorted(at[i:end], created + ttl))
                    latest = max(latest, int(at[i - 1]))
            yield _batch(found)
        if ip is not None:
            yield _batch([(ip, created, latest)])

    ordered = puts.repartition("ip").sortWithinPartitions("ip", "at")
    found = ordered.mapInArrow(entries, "ip string, created long, latest long")
    created, latest = F.timestamp_micros("created"), F.timestamp_micros("latest")
    return found.select(
        "ip", created.alias("created_at"), (created + seconds(ttl_seconds)).alias("expires_at"), latest.alias("event_time")
    )


def _batch(rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
    ip, created, latest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(ip, pa.string()), pa.array(created, pa.int64()), pa.array(latest, pa.int64())], ["ip", "created", "latest"])


def ban_entries(
    detections: DataFrame, ttl_seconds: int = 600, expiry: str = "created"
) -> DataFrame:
    """Every entry ever created: ``ip, created_at, expires_at, event_time``.

    ``detections`` holds ``ip`` and ``event_time`` (a ban start); null
    addresses are dropped, as a store key cannot be null.
    """
    if expiry not in _POLICIES:
        raise ValueError(f"expiry must be one of {_POLICIES}")
    ttl = seconds(ttl_seconds)
    if expiry == "refreshed":
        return _runs(detections, ttl_seconds).groupBy("ip", "run").agg(
            F.min("d").alias("created_at"), F.max("d").alias("event_time")
        ).select("ip", "created_at", (F.col("event_time") + ttl).alias("expires_at"), "event_time")

    return replayed(detections, ttl_seconds)


def live_entries(
    detections: DataFrame, as_of, ttl_seconds: int = 600, expiry: str = "created"
) -> DataFrame:
    """The ban list as it stood at ``as_of``: one row per address with a live entry.

    Only detections at or before ``as_of`` are replayed.  Columns are ``ip,
    event_time, created_at, expires_at``.
    """
    at = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    entries = ban_entries(detections.where(F.col("event_time") <= at), ttl_seconds, expiry)
    return entries.where((F.col("created_at") <= at) & (at < F.col("expires_at"))).select(
        "ip", "event_time", "created_at", "expires_at"
    )
