"""Near-duplicate embeddings by product quantisation.

Unit vectors are sorted into coarse lists by their nearest centre, and what is
left of each is stored as a few codes.  A query looks into all lists that are
nearly as close as its own.  There, distances read from a small table for each
part of the query, less the known error of the codes, leave few vectors to
compare exactly.

Centres and codes are fitted on a bounded sample, for each length of vectors by
itself; every vector is indexed and every vector is a query.  How close a list
must be is fitted too: so that ``RECALL`` of all pairs at the least cosine meet,
from one side or the other.  Closer pairs meet more often.

Equal vectors are compared once.  Long lists are cut into blocks that are
compared pairwise, each by a task of its own, and only counts and one link per
linked vector leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches, stored, uniform
from clickguard.llm.components import components

LEAST_COSINE = 0.93
SAMPLE = 16_000
"""Most vectors, on average, that centres and codes are fitted on; up to twice as many if lengths differ."""

PARTS, CODES = 8, 32
RECALL = 0.999
"""The share of pairs at the least cosine that the lists searched shall bring together."""

BLOCK = 2048


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1))


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _margin(x: np.ndarray, centres: np.ndarray, least: float, pairs: int = 8192) -> float:
    """By how much a list's squared distance may exceed that of a vector's own list to be searched.

    Measured on partners at the least cosine, each a sampled vector turned
    towards another one.
    """
    draw = np.random.default_rng(0)
    x = x[draw.integers(len(x), size=pairs)]
    aside = x[draw.permutation(pairs)]
    aside = aside - (aside * x).sum(1, keepdims=True) * x
    partners = least * x + np.sqrt(1.0 - least**2) * aside / np.maximum(1e-9, np.linalg.norm(aside, axis=1, keepdims=True))
    ours, theirs = _squares(x, centres), _squares(partners, centres)
    row = np.arange(pairs)
    excess = np.minimum(ours[row, theirs.argmin(1)] - ours.min(1), theirs[row, ours.argmin(1)] - theirs.min(1))
    return float(np.quantile(excess, RECALL, method="higher"))


@dataclass
class Quantiser:
    centres: np.ndarray
    books: list[np.ndarray]
    """For each part of a vector, the values its codes stand for."""
    first: int
    """The number of the first centre's list; no two indexes share a number."""
    margin: float
    """A vector looks into lists whose squared distance exceeds that of its own by at most this."""

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, first: int, least: float) -> Quantiser:
        centres = _centres(x, lists)
        rest = x - centres[_squares(x, centres).argmin(1)]
        books = [_centres(p, CODES) for p in np.array_split(rest, min(PARTS, x.shape[1]), axis=1)]
        return cls(centres, books, first, _margin(x, centres, least))

    def parts(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.books), axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of residuals and the distance that they are off."""
        found = [_squares(p, b) for p, b in zip(self.parts(rest), self.books)]
        codes = np.stack([f.argmin(1) for f in found], axis=1).astype(np.uint8)
        return codes, np.sqrt(sum(f.min(1) for f in found))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of exact query residuals to coded ones, summed from a table for each part."""
        return np.sqrt(sum(_squares(p, b)[:, codes[:, i]] for i, (p, b) in enumerate(zip(self.parts(rest), self.books))))


def _unit(rows: list[bytes]) -> np.ndarray:
    x = np.stack([np.frombuffer(r, "<f8") for r in rows])
    x = x / np.abs(x).max(1, keepdims=True)  # squares of tiny or huge components stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows, those with vectors of one length at a time."""
    lengths = pc.list_value_length(batch["v"])
    for length in lengths.unique():
        yield batch.filter(pc.equal(lengths, length))


def _compare(index: Quantiser, number: int, queries, known, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of queries among known vectors of list ``number``: nodes, link counts and a linked node of each.

    A known vector counts the link too if it does not search the query's list.
    """
    (q_ids, q, q_copies, homes), (ids, x, copies) = queries, known
    centre = index.centres[number - index.first]
    codes, off = index.encode(x - centre)
    near = index.distances(q - centre, codes) <= np.sqrt(2.0 - 2.0 * least) + off + 1e-6
    near &= q_ids[:, None] != ids
    rows = np.flatnonzero(near.any(1))
    linked = near[rows] & (q[rows] @ x.T >= least)
    rows, linked = rows[linked.any(1)], linked[linked.any(1)]
    counts = (linked * copies).sum(1)
    lists, at = np.unique(homes[rows], return_inverse=True)
    searches = _squares(x, index.centres[lists - index.first]) <= _squares(x, centre[None]) + index.margin
    unseen = ((linked & ~searches.T[at]) * q_copies[rows, None]).sum(0)
    mine, theirs, none = q_ids[rows], ids.copy(), np.iinfo(np.int64).max
    while True:  # spread the least id along the links
        new_mine = np.minimum(mine, np.where(linked, theirs, none).min(1, initial=none))
        new_theirs = np.minimum(theirs, np.where(linked, new_mine[:, None], none).min(0, initial=none))
        if (new_mine == mine).all() and (new_theirs == theirs).all():
            break
        mine, theirs = new_mine, new_theirs
    told = (theirs != ids) | (unseen > 0)
    return np.concatenate([q_ids[rows], ids[told]]), np.concatenate([counts, unseen[told]]), np.concatenate([mine, theirs[told]])


def near_vectors(rows: DataFrame, key: str, vector: str, label: str, least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of the same label and length whose cosine is at least ``least``.

    Returns for every row ``key``, ``n_links``, the vectors linked to it, and
    ``component_id``, the least key that links reach.  A row is linked with
    nothing if its label or vector is null, or if the vector is zero or holds a
    component that is null or not finite.  Rows with a null key are left out.
    """
    spark = rows.sparkSession
    bounded_batches(spark)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label")).filter("id IS NOT NULL")
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    valid = rows.filter(F.col("label").isNotNull() & ~bad & F.exists("v", lambda c: c != 0))
    lone = rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    distinct = stored(valid.groupBy("label", "v").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")

    lengths = distinct.groupBy(F.size("v").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"))
    sizes = {r["d"]: r["n"] for r in lengths.orderBy("d").collect()}
    if not sizes:
        return lone
    # Every length has its part of the sample, and one vector at least.
    share = F.greatest(F.lit(SAMPLE / sum(sizes.values())), SAMPLE / len(sizes) / F.col("n"))
    drawn = distinct.withColumn("d", F.size("v")).join(F.broadcast(lengths), "d").filter((uniform(F.col("node")) < share) | (F.col("node") == F.col("least")))
    samples: dict[int, list[bytes]] = {d: [] for d in sizes}
    for v in drawn.orderBy("node").select("v").toPandas()["v"]:
        samples[len(v)].append(np.asarray(v, "<f8").tobytes())
    indexes: dict[int, Quantiser] = {}
    first = 0
    for d, sample in samples.items():
        indexes[d] = Quantiser.fit(_unit(sample), int(np.clip(np.sqrt(sizes[d]) / 4, 1, max(1, len(sample) // 8))), first, least)
        first += len(indexes[d].centres)
    shared = spark.sparkContext.broadcast(indexes)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for mixed in batches for part in _by_length(mixed)):
            x = _unit([np.asarray(v, "<f8").tobytes() for v in batch["v"].to_pylist()])
            index = shared.value[x.shape[1]]
            squares = _squares(x, index.centres)
            own = squares.argmin(1)
            row, number = np.nonzero(squares <= squares.min(1, keepdims=True) + index.margin)
            take = np.concatenate([np.arange(len(x)), row])
            is_query = np.repeat([False, True], [len(x), len(row)])
            data = [v.tobytes() for v in x]
            yield pa.record_batch(
                [
                    *(batch[c].take(pa.array(take)) for c in ("label", "node", "copies")),
                    pa.array(np.concatenate([own, number]) + index.first),
                    pa.array(own[take] + index.first),
                    pa.array(is_query),
                    pa.array([data[i] for i in take], pa.binary()),
                ],
                ["label", "node", "copies", "list", "home", "is_query", "x"],
            )

    kind = distinct.schema["label"].dataType.simpleString()
    placed = distinct.mapInArrow(listed, f"label {kind}, node long, copies long, list long, home long, is_query boolean, x binary")
    placed = stored(placed, "vectors")
    blocks = lambda of: F.greatest(F.lit(1), F.ceil(F.count_if(of) / BLOCK)).cast("int")
    cut = placed.groupBy("label", "list").agg(blocks(F.col("is_query")).alias("across"), blocks(~F.col("is_query")).alias("down"))
    # Each block of queries meets each block of known vectors in one group.
    own_block = F.pmod(F.xxhash64("node"), F.when(F.col("is_query"), F.col("across")).otherwise(F.col("down"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("is_query"), F.col("down")).otherwise(F.col("across")) - 1)
    dealt = placed.join(cut, ["label", "list"]).withColumn("own", own_block).withColumn("other", F.explode(others))
    dealt = dealt.withColumn("i", F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other"))).withColumn(
        "j", F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own"))
    )

    def compared(group: pa.Table) -> pa.Table:
        asks = group["is_query"].to_numpy()
        ids, copies, homes = (group[c].to_numpy() for c in ("node", "copies", "home"))
        if asks.all() or not asks.any():
            found = (np.zeros(0, np.int64),) * 3
        else:
            x = np.stack([np.frombuffer(v, "<f8") for v in group["x"].to_pylist()])
            queries, known = (ids[asks], x[asks], copies[asks], homes[asks]), (ids[~asks], x[~asks], copies[~asks])
            found = _compare(shared.value[x.shape[1]], group["list"][0].as_py(), queries, known, least)
        return pa.table(dict(zip(("node", "links", "near"), map(pa.array, found))))

    columns = ["label", "list", "i", "j", "node", "copies", "home", "is_query", "x"]
    found = dealt.select(*columns).groupBy("label", "list", "i", "j").applyInArrow(compared, "node long, links long, near long")
    found = stored(found, "vectors")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    per_node = distinct.join(counts, "node", "left").join(groups, "node", "left")
    per_node = per_node.select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = valid.join(per_node, ["label", "v"]).select(F.col("id").alias(key), "n_links", "component_id")
    return linked.unionByName(lone).groupBy(key).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
