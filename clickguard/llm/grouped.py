"""Reading sorted rows group by group inside a task, without holding a group's texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Tables that each end where a group ends; rows of one key must follow one another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = pc.sum(pc.equal(batch[key], batch[key][-1])).as_py()
        cut = batch.num_rows - same
        if held and (cut or held[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def joined_sha256(rows: DataFrame, key: str, piece: str, separator: str) -> DataFrame:
    """For each ``key`` the SHA-256 of its pieces, joined by ``separator``: ``key, sha256``.

    Rows of one key must lie in one partition, one after another and in the
    order in which to join them.  They are hashed as they are read, so a group
    may be of any size.  Null keys are left out; a null piece counts as empty.
    """
    kind, between = rows.schema[key].dataType.simpleString(), separator.encode()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, found = [], []
            for name, data in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
                if digest is not None and name == current:
                    digest.update(between)
                else:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256()
                digest.update(data)
            yield pa.record_batch([pa.array(keys, batch.schema.field("key").type), pa.array(found, pa.string())], ["key", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], batch.schema.field("key").type), pa.array([digest.hexdigest()])], ["key", "sha256"])

    pieces = rows.select(F.col(key).alias("key"), F.coalesce(F.col(piece), F.lit("")).cast("binary").alias("piece")).filter("key IS NOT NULL")
    return pieces.mapInArrow(hashed, f"key {kind}, sha256 string").withColumnRenamed("key", key)
