"""A Parquet table whose versions become visible all at once.

Plain Parquet has no transactions, so a table here is a folder of immutable
data directories plus a manifest per version:

``<path>/data/v=<version id>/[<column>=<value>/...]part-*.parquet``
``<path>/_manifest/<version, zero-padded>.json``

Writing a version writes only the partitions it changes, under a new ``v=``
directory, with an ordinary Spark job.  Only after that job has
committed is the manifest written; it maps every live partition to its data
directory and records, per writer, the last batch id applied.  The manifest
itself appears by a rename.  Readers use the newest manifest, so they never
see a half-written version, and a writer
that replays a batch id it already applied is skipped.  One writer per table
is assumed, as for any single-writer Parquet pipeline.

A partition of a table with a ``key`` may also have additions: directories with
newer rows, which replace those with the same key.  So a small batch costs no
rewrite of a large partition.  Once the additions have outgrown the directory
that they add to, or are many, the next write merges them, so that each row is
rewritten only a few times however many batches come.

A writer that keeps running removes what it wrote itself once newer versions
have replaced it for an hour, which is the time a reader has to finish.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard import storage

_WHOLE = ""  # the only partition of an unpartitioned table
GRACE_SECONDS = 3600

SMALL_BYTES = 256 << 10
"""A partition up to this size is rewritten by every batch that touches it."""

MOST_ADDITIONS = 32


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class VersionedTable:
    """``partition_columns`` make folders; a partition is named by its path, such as ``dt=2026-03-02/bucket=5``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_columns: tuple[str, ...] = (),
        grace_seconds: float = GRACE_SECONDS,
        key: tuple[str, ...] = (),
        small_bytes: int = SMALL_BYTES,
    ):
        self.spark = spark
        self.key = key
        self.small_bytes = small_bytes
        self.path = path.rstrip("/")
        self.partition_columns = partition_columns
        self.grace_seconds = grace_seconds
        self._written: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    # -- metadata ---------------------------------------------------------
    @property
    def _manifests(self) -> str:
        return f"{self.path}/_manifest"

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    def exists(self) -> bool:
        return self.manifest() is not None

    def manifest(self) -> dict | None:
        names = [n for n in storage.list_names(self.spark, self._manifests) if n.endswith(".json")]
        if not names:
            return None
        return json.loads(storage.read_text(self.spark, f"{self._manifests}/{names[-1]}"))

    def last_batch(self, writer: str) -> int | None:
        m = self.manifest()
        return None if m is None else m["writers"].get(writer)

    # -- reading ----------------------------------------------------------
    def _part_dir(self, part: str, vid: str) -> str:
        return f"{self._data}/v={vid}/{part}".rstrip("/")

    def read(self, parts: list[str] | None = None, keep_partition: bool = False) -> DataFrame:
        """The current version; ``parts`` limits it to those partitions."""
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        stored = T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in self.partition_columns)])
        entries = m["parts"]
        chosen = entries if parts is None else {p: entries[p] for p in parts if p in entries}
        added = {p: [v for v, _ in a] for p, a in m.get("added", {}).items() if p in chosen}
        columns = [f.name for f in (stored if keep_partition else schema).fields]
        found = []
        if dirs := [self._part_dir(p, v) for p, v in sorted(chosen.items()) if p not in added]:
            found.append(self.spark.read.schema(stored).option("basePath", self._data).parquet(*dirs).select(*columns))
        if dirs := [self._part_dir(p, v) for p in sorted(added) for v in (chosen[p], *added[p])]:
            rows = self.spark.read.schema(T.StructType([*stored.fields, T.StructField("v", T.StringType())])).option("basePath", self._data).parquet(*dirs)
            version = F.substring_index("v", "_", 1).cast("long")
            rows = rows.withColumn("v", version).withColumn("_newest", F.max("v").over(Window.partitionBy(*self.key)))
            found.append(rows.where("v = _newest").select(*columns))
        if not found:
            return self.spark.createDataFrame([], stored).select(*columns)
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def partitions(self) -> list[str]:
        m = self.manifest()
        return [] if m is None else sorted(m["parts"])

    def growing(self, parts: list[str]) -> list[str]:
        """Those of ``parts`` that a batch should add to instead of rewriting them."""
        m = self.manifest()
        if m is None or not self.key:
            return []

        def grows(part: str) -> bool:
            size = m.get("bytes", {}).get(part, 0)
            more = [n for _, n in m.get("added", {}).get(part, [])]
            return size + sum(more) > self.small_bytes and sum(more) < size and len(more) < MOST_ADDITIONS

        return [p for p in parts if p in m["parts"] and grows(p)]

    # -- writing ----------------------------------------------------------
    def commit(
        self,
        df: DataFrame,
        parts: list[str] | None,
        replace_all: bool = False,
        writer: str | None = None,
        batch_id: int | None = None,
        sort_by: list | None = None,
        cluster_by: list[str] | None = None,
        properties: dict | None = None,
        add_to: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the new content of ``parts`` and publish a version.

        For a partitioned table ``df`` carries the partition columns and
        ``parts`` lists every partition it rewrites (partitions it has no
        rows for become empty).  ``replace_all`` drops every other partition.
        ``cluster_by`` range-partitions the rows before writing and
        ``sort_by`` orders them inside each file.  ``properties`` are kept with
        the table until others are given.  Rows of the partitions ``add_to``
        are added to them, replacing those with the same key.  Returns the new
        version number.
        """
        m = self.manifest()
        version = 1 if m is None else m["version"] + 1
        vid = f"{version}_{uuid.uuid4().hex[:8]}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*[F.col(c) for c in cluster_by])
        if sort_by:
            # Lead with the partition columns, which the writer needs sorted
            # first, so it keeps this order instead of sorting again.
            out = out.sortWithinPartitions(*[F.col(c) for c in self.partition_columns], *sort_by)
        out.write.partitionBy(*self.partition_columns).mode("errorifexists").parquet(f"{self._data}/v={vid}")

        written = [_WHOLE]
        for column in self.partition_columns:
            names = {p: storage.list_names(self.spark, self._part_dir(p, vid)) for p in written}
            written = [f"{p}/{n}".lstrip("/") for p in written for n in names[p] if n.startswith(f"{column}=")]
        old_parts = {} if (m is None or replace_all) else dict(m["parts"])
        added, sizes = ({p: v for p, v in (m or {}).get(k, {}).items() if p in old_parts} for k in ("added", "bytes"))
        for p in set(parts or []) - set(add_to or []):
            for known in (old_parts, added, sizes):
                known.pop(p, None)
        for p in written:
            size = storage.total_bytes(self.spark, self._part_dir(p, vid)) if self.key else 0
            if p in (add_to or []):
                added[p] = [*added.get(p, []), [vid, size]]
            else:
                old_parts[p], sizes[p] = vid, size
                added.pop(p, None)
        writers = {} if m is None else dict(m["writers"])
        if writer is not None and batch_id is not None:
            writers[writer] = batch_id
        schema = T.StructType([f for f in df.schema.fields if f.name not in self.partition_columns])
        manifest = {
            "version": version,
            "parts": old_parts,
            "added": added,
            "bytes": sizes,
            "writers": writers,
            "schema": schema.json(),
            "properties": properties or ({} if m is None else m.get("properties", {})),
        }
        storage.publish_text(self.spark, f"{self._manifests}/{version:010d}.json", json.dumps(manifest))
        self._tidy(m, manifest, vid, version)
        return version

    @staticmethod
    def _folders(manifest: dict) -> list[tuple[str, str]]:
        """Partition and version id of every directory that a version consists of."""
        return [*manifest["parts"].items(), *((p, v) for p, a in manifest.get("added", {}).items() for v, _ in a)]

    def _tidy(self, before: dict | None, after: dict, vid: str, version: int) -> None:
        """Remove this writer's own folders that newer ones replaced long enough ago."""
        now = time.monotonic()
        if before is not None:
            live = set(self._folders(after))
            gone = [(p, v) for p, v in self._folders(before) if (p, v) not in live and v in self._written]
            self._replaced += [(now, self._part_dir(p, v)) for p, v in gone]
            if f"manifest {before['version']}" in self._written:
                self._replaced.append((now, f"{self._manifests}/{before['version']:010d}.json"))
        self._written |= {vid, f"manifest {version}"}
        while self._replaced and self._replaced[0][0] <= now - self.grace_seconds:
            storage.delete(self.spark, self._replaced.pop(0)[1])
