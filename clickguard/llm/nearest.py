"""Exact nearest neighbours by a block matrix join.

Vectors are packed into tiles of small integers, each vector with its own
scale and with the known length of what rounding took away.  A tile of queries
meets a tile of candidates in one matrix product, which gives all their
distances up to the sum of the two errors.  Only pairs that these bounds leave
among the ``k`` nearest are measured again on the original numbers and merged
into a heap for each query, whose farthest member narrows the next tile.
The answer is exact.

The queries are a stated set: each meets every row, tile by tile.  Spark sends
the smaller side's tiles to every task while they are few, and otherwise pairs
the tiles' partitions, so neither side has to fit anywhere as a whole.

Vectors that are null or zero, or hold a null or a number that isn't finite,
take no part.  Vectors of different lengths are never compared.  A row is never
near another of its own id.  Rows of equal id and vector count once; other rows
that repeat an id each count.  Of queries that repeat an id, the least vector is
searched for.  Ties go to the
smaller id.  Empty tables give an empty result, and other columns play no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches, stored

QUERY_TILE, TILE = 1024, 4096
"""Most vectors in a tile."""

TILE_NUMBERS = 1 << 18
"""Most numbers in a tile, unless one vector has more."""

EXACT_PRODUCTS = 1024
"""Sums of this many products of small integers are exact in single precision."""

MEASURED = 1 << 16
"""Pairs measured again at a time."""

_TILE = "size int, ids binary, codes binary, scales binary, errors binary, vectors binary"


def _tiles(vectors: DataFrame, id_column: str, vector_column: str, rows: int, copies: int) -> DataFrame:
    """Pack usable vectors into tiles of at most ``rows``, with at most ``copies`` of equal ones.

    Copies are as near as each other, so those with the least ids are enough.
    """
    plain = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    # Not-a-number is above infinity here.
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = plain.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids, offsets, numbers = batch["id"].to_numpy(), batch["vector"].offsets.to_numpy(), batch["vector"].values.to_numpy()
            sizes = np.diff(offsets)
            for size in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == size)
                part = ids[chosen], numbers[offsets[chosen, None] + np.arange(size)]
                if size in held:
                    part = tuple(np.concatenate(x) for x in zip(held[size], part))
                full = max(1, min(rows, TILE_NUMBERS // size))
                while len(part[0]) >= full:
                    yield _pack(part[0][:full], part[1][:full], copies)
                    part = part[0][full:], part[1][full:]
                held[size] = part
        for ids, numbers in held.values():
            if len(ids):
                yield _pack(ids, numbers, copies)

    return usable.mapInArrow(pack, _TILE)


def _pack(ids: np.ndarray, vectors: np.ndarray, copies: int) -> pa.RecordBatch:
    # Adding zero gives both zeros the same sign.
    rows = pd.DataFrame({"id": ids, "vector": [v.tobytes() for v in vectors + 0.0]}).drop_duplicates().sort_values("id")
    kept = rows.index[rows.groupby("vector").cumcount() < copies]
    ids, vectors = ids[kept], vectors[kept]
    scales = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / np.maximum(scales, np.finfo(float).tiny)[:, None]).clip(-127, 127)
    errors = np.sqrt(((vectors - codes * scales[:, None]) ** 2).sum(1))
    values = [ids.astype("<i8"), codes.astype(np.int8), scales, errors, vectors]
    return pa.record_batch(
        [pa.array([vectors.shape[1]], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
        ["size", "ids", "codes", "scales", "errors", "vectors"],
    )


class Tile:
    """A packed tile's arrays, and the squared lengths of its rounded vectors."""

    def __init__(self, row: dict, prefix: str):
        size = row[prefix + "size"]
        self.ids = np.frombuffer(row[prefix + "ids"], "<i8")
        self.codes = np.frombuffer(row[prefix + "codes"], np.int8).reshape(-1, size).astype(np.float32)
        self.scales, self.errors = (np.frombuffer(row[prefix + c]) for c in ("scales", "errors"))
        self.vectors = np.frombuffer(row[prefix + "vectors"]).reshape(-1, size)
        self.squares = (self.codes.astype(float) ** 2).sum(1) * self.scales**2

    def distances(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Distances between rounded vectors, and how far the true ones may lie from them."""
        products = np.zeros((len(self.ids), len(other.ids)))
        for i in range(0, self.codes.shape[1], EXACT_PRODUCTS):
            products += self.codes[:, i : i + EXACT_PRODUCTS] @ other.codes[:, i : i + EXACT_PRODUCTS].T
        products *= -2 * self.scales[:, None] * other.scales
        products += self.squares[:, None] + other.squares
        # Room for the rounding of these sums themselves.
        room = 1e-6 * (np.sqrt(self.squares)[:, None] + np.sqrt(other.squares))
        return np.sqrt(np.maximum(products, 0)), self.errors[:, None] + other.errors + room


def _merge(heaps: list[list[tuple[float, int]]], queries: Tile, others: Tile, k: int) -> None:
    """Put the candidates of one tile that may be among the ``k`` nearest into the queries' heaps."""
    near, error = queries.distances(others)
    near[queries.ids[:, None] == others.ids] = np.inf
    farthest = np.array([-h[0][0] if len(h) == k else np.inf for h in heaps])
    if len(others.ids) >= k:
        # The k-th least upper bound; at least k candidates are no farther.
        farthest = np.minimum(farthest, np.partition(near + error, k - 1, axis=1)[:, k - 1])
    query, other = np.nonzero((near - error <= farthest[:, None]) & (near < np.inf))
    for i in range(0, len(query), MEASURED):
        q, o = query[i : i + MEASURED], other[i : i + MEASURED]
        exact = np.sqrt(((queries.vectors[q] - others.vectors[o]) ** 2).sum(1))
        for heap, entry in zip(q.tolist(), zip((-exact).tolist(), (-others.ids[o]).tolist())):
            if entry not in heaps[heap]:
                (heapq.heappushpop if len(heaps[heap]) == k else heapq.heappush)(heaps[heap], entry)


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` by Euclidean distance.

    Returns ``query_id, rank`` (from 1)``, <id_column>, score``; fewer rows
    where there are fewer candidates.
    """
    spark = vectors.sparkSession
    bounded_batches(spark)
    asked = queries.groupBy(id_column).agg(F.min(vector_column).alias(vector_column))
    # Stored, as every pairing reads the tiles again.
    asked = stored(_tiles(asked, id_column, vector_column, QUERY_TILE, QUERY_TILE), "nearest")
    tiles = stored(_tiles(vectors, id_column, vector_column, TILE, k + 1), "nearest")
    asked = asked.select([F.col(c).alias(f"query_{c}") for c in asked.columns])
    # Two bounds, as an equation would gather all tiles of one size in one task.
    pairs = tiles.join(asked, (F.col("size") <= F.col("query_size")) & (F.col("size") >= F.col("query_size")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, tuple[np.ndarray, list]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                asking = Tile(row, "query_")
                ids, heaps = found.setdefault(row["query_ids"], (asking.ids, [[] for _ in asking.ids]))
                _merge(heaps, asking, Tile(row, ""), k)
        for ids, heaps in found.values():
            counts = [len(h) for h in heaps]
            entries = [e for h in heaps for e in h]
            yield pa.record_batch(
                [np.repeat(ids, counts), np.array([-i for _, i in entries], np.int64), np.array([-d for d, _ in entries], float)],
                ["query_id", "id", "score"],
            )

    found = pairs.mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
