"""Groups of documents whose sets of word shingles nearly agree.

Two documents are linked if their Jaccard similarity reaches ``LEAST_PERCENT``.
Shingles are put in one order, rare ones first.  Linked documents then share
shingles near the start of that order: at least L among the first ``n - o + L``
of a document of n shingles, if o is the overlap that a link needs.  A larger L
means longer prefixes but fewer candidates.  Documents whose shingles are
common, and would bring many candidates, get a larger L; a pair goes by the
smaller of both.

Candidates are verified on their whole sets, each shingle cut to about one byte.
That gives the most shingles two sets can share, so too few settle a pair, and
so do clearly enough.  Pairs near the limit are decided on 64-bit hashes.

Large groups are joined in two steps.  First each document is compared with a
few others that stand for the shingles it shares, which joins most of a group
by as many comparisons as it has documents.  Then groups that share a shingle
are paired, and only candidates of different groups are compared, so that no
link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm import membership
from clickguard.llm.common import bounded_batches, stored
from clickguard.llm.components import components
from clickguard.llm.shingles import mix, shingle_set
from clickguard.operators.broadcast import bounded_broadcast

LEAST_PERCENT = 80

COUNTER_BITS = 20
"""Shingles are counted over all documents in 2**COUNTER_BITS hashed counters."""

SLICES = 16
MOST_SHARED = 4
"""The largest L."""

GAP = 64
"""About how far apart a set's shingles lie once they are cut."""

MOST_SENT = 2_000_000
"""Most ids sent to every task; beyond that they are joined by a shuffle."""

SALTS = 16
"""How many tasks may share the copies of one document."""

FIRST_TRIES = 4
"""How many others a document is compared with in the first step."""


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """About how many documents have a shingle of each counter, over all of ``text``."""
    width = (1 << COUNTER_BITS) // SLICES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(total, _counter(shingle_set(text)), 1)
        parts = [np.minimum(p, 65535).astype("<u2").tobytes() for p in total.reshape(SLICES, width)]
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            sums[row["slice"]] = sums.get(row["slice"], 0) + np.frombuffer(row["counts"], "<u2").astype(np.int64)
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    total = np.zeros((SLICES, width), dtype=np.int64)
    for row in docs.select("text").mapInArrow(counted, schema).repartition(SLICES, "slice").mapInArrow(added, schema).collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document the size and fingerprint of its set, its L and its prefix in the common order."""
    usual = counts.mean()
    # Shingles that aren't clearly frequent are all alike: the counters are shared.
    rank = np.where(counts > 3 * usual + 20, np.log2(np.maximum(counts, 1)) + 1, 0).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                s = shingle_set(text)
                n = len(s)
                ranks = shared.value[_counter(s)]
                shortest = n - (LEAST_PERCENT * n + 99) // 100 + 1 if n else 0
                order = np.lexsort((s, ranks))
                # The share of frequent shingles in the shortest prefix stands for the cost of its candidates.
                common = float((ranks[order[:shortest]] > 0).mean()) if n else 0.0
                most = min(MOST_SHARED, 2 + round(common * (MOST_SHARED - 2)), max(1, (LEAST_PERCENT * n + 99) // 100))
                prefix = s[order[: shortest + most - 1]].view(np.int64)
                whole = int(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)).view(np.int64)[0])
                rows.append((n, whole, most, prefix))
            n, whole, most, prefix = zip(*rows) if rows else ((), (), (), ())
            ends = np.cumsum([0, *map(len, prefix)]).astype(np.int32)
            flat = np.concatenate(prefix) if prefix else np.zeros(0, np.int64)
            yield pa.record_batch(
                [batch["doc"], pa.array(n, pa.int64()), pa.array(whole, pa.int64()), pa.array(most, pa.int32()), pa.ListArray.from_arrays(ends, flat)],
                ["doc", "n", "whole", "most", "prefix"],
            )

    return docs.mapInArrow(signed, "doc long, n long, whole long, most int, prefix array<long>")


def _postings(signed: DataFrame) -> DataFrame:
    """One row for each prefix shingle that may occur in several documents' prefixes."""
    shingle = signed.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    bits = signed.sparkSession.sparkContext.broadcast(membership.build(shingle.filter("docs > 1").select("shingle")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prefix"]
            flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            row = np.repeat(np.arange(len(lists)), np.diff(ends))
            keep = np.flatnonzero(membership.may_contain(bits.value, flat))
            place = (keep - ends[row[keep]]).astype(np.int32)
            per_doc = [batch[c].take(pa.array(row[keep])) for c in ("doc", "n", "most")]
            yield pa.record_batch([pa.array(flat[keep]), pa.array(place), *per_doc], ["shingle", "place", "doc", "n", "most"])

    return signed.select("doc", "n", "most", "prefix").mapInArrow(kept, "shingle long, place int, doc long, n long, most int")


def _cut_bits(n: int) -> int:
    return (n * GAP).bit_length()


def cut_set(shingles: np.ndarray) -> bytes:
    """A sorted set's leading bits, as steps from one to the next; 255 means that more follows."""
    steps = np.diff((shingles >> np.uint64(64 - _cut_bits(len(shingles)))).astype(np.int64), prepend=0)
    out = np.full(len(steps) + int((steps // 255).sum()), 255, dtype=np.uint8)
    out[np.cumsum(steps // 255 + 1) - 1] = steps % 255
    return out.tobytes()


def most_shared(x: bytes, y: bytes) -> tuple[int, int, int]:
    """The sizes of two cut sets, and the most shingles that they can share."""
    sets = []
    for data in (x, y):
        steps = np.frombuffer(data, np.uint8)
        sets.append(np.cumsum(steps, dtype=np.int64)[steps < 255])
    n, m = map(len, sets)
    bits = min(_cut_bits(n), _cut_bits(m))
    (x, x_times), (y, y_times) = (np.unique(s >> (_cut_bits(len(s)) - bits), return_counts=True) for s in sets)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return n, m, int(np.minimum(x_times[i], y_times[j]).sum())


def judged(x: bytes, y: bytes) -> bool | None:
    """Whether two cut sets are linked; null if that takes their whole hashes."""
    n, m, both = most_shared(x, y)
    needed = -(-LEAST_PERCENT * (n + m) // (100 + LEAST_PERCENT))
    if both < needed:
        return False
    # How many shingles may only seem shared, but for one pair in 10**10.
    expected = (n - needed) * (m - needed) / 2 ** min(_cut_bits(n), _cut_bits(m))
    seeming, chance = 1, expected
    while chance > 1e-10:
        seeming += 1
        chance *= expected / seeming
    return True if both >= needed + seeming else None


def linked(x: bytes, y: bytes) -> bool:
    """Whether two sets of 64-bit hashes are linked."""
    x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= LEAST_PERCENT * (len(x) + len(y) - both)


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are linked; only their documents leave the scan."""
    pairs = stored(pairs.select("a", "b"), "jaccard")
    ids = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(membership.build(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.flatnonzero(membership.may_contain(bits.value, batch["doc"].to_numpy()))))
            rows = [shingle_set(t) for t in batch["text"].to_pylist()]
            columns = [pa.array([encode(r) for r in rows], pa.binary()) for encode in (cut_set, bytes)]
            yield pa.record_batch([batch["doc"], *columns], ["doc", "cut", "whole"])

    found = stored(docs.mapInArrow(sets, "doc long, cut binary, whole binary"), "jaccard")

    def compared(pairs: DataFrame, found: DataFrame, column: str, compare: Callable[[bytes, bytes], bool | None]) -> DataFrame:
        def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                verdict = [compare(x, y) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
                yield pa.record_batch([batch["a"], batch["b"], pa.array(verdict, pa.bool_())], ["a", "b", "linked"])

        side = lambda key, out: found.select(F.col("doc").alias(key), F.col(column).alias(out))
        both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
        return both.mapInArrow(verdicts, "a long, b long, linked boolean")

    settled = stored(compared(pairs, found, "cut", judged), "jaccard")
    close = settled.filter("linked IS NULL")
    # Whole sets are long, so that only those needed leave the scan while their ids are few enough to send along.
    needed = close.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    close = compared(close, found.join(bounded_broadcast(needed, MOST_SENT), "doc", "left_semi"), "whole", linked)
    return stored(settled.unionByName(close).filter("linked").select("a", "b"), "jaccard")


def near_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Group documents by near equality of their texts.

    ``key`` is a whole number that names a document.  Returns ``key``,
    ``n_shingles`` and ``component_id``, the least key that a chain of links
    reaches.  Texts without words, or null, are linked with nothing.  Rows with
    a null key are left out.  Rows that repeat a key are one document: the links
    of each count for all.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc IS NOT NULL")
    signed = stored(_prefixes(docs, shingle_counts(docs)), "jaccard")

    # Documents with equal sets are compared only once, by the first of them.
    worded = signed.filter("n > 0").select("doc", "whole", "n", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).alias("salt"))
    equal = worded.groupBy("whole", "n").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    equal = equal.select("whole", "n", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    known = worded.join(equal, ["whole", "n", "salt"], "left").select("doc", F.coalesce("first", "doc").alias("first"))
    known = stored(known, "jaccard")
    postings = stored(_postings(signed).join(known.filter("doc = first").select("doc").distinct(), "doc"), "jaccard")

    alike = "least(n, m) * 100 >= greatest(n, m) * {}".format(LEAST_PERCENT)
    by_hash = F.min_by(F.struct("doc", "n"), F.xxhash64("doc"))
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("doc", "n")).alias("low"), by_hash.alias("any"))
    hubs = hubs.select("shingle", F.explode(F.array_distinct(F.array("low", "any"))).alias("hub"))
    tried = postings.join(hubs, "shingle").select("doc", "n", F.col("hub.doc").alias("b"), F.col("hub.n").alias("m")).filter(f"doc <> b AND {alike}")
    best = Window.partitionBy("doc").orderBy(F.desc("count"), "b")
    tried = tried.groupBy("doc", "b").count().withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= FIRST_TRIES)
    tried = tried.select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()
    links = _links(docs, tried)

    groups = stored(components(links), "jaccard")
    placed = postings.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    placed = stored(placed.join(several.select("shingle"), "shingle"), "jaccard")
    # A pair must agree in size and have enough shingles left, which a group's extremes tell for all its pairs.
    reach = [F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("place")).alias("rest"), F.max("most").alias("most")]
    sharing = placed.groupBy("shingle", "component").agg(*reach)
    beside = sharing.select("shingle", *(F.col(c).alias(f"{c}_b") for c in sharing.columns if c != "shingle"))
    needed = f"ceil({LEAST_PERCENT} * ({{}} + {{}}) / {100 + LEAST_PERCENT}.0D - 1e-9) - least(most, most_b) + 1"
    possible = f"high * 100 >= low_b * {LEAST_PERCENT} AND high_b * 100 >= low * {LEAST_PERCENT} AND least(rest, rest_b) >= {needed.format('low', 'low_b')}"
    groups = sharing.join(beside, "shingle").filter(f"component < component_b AND {possible}").select("shingle", "component", "component_b")
    other = placed.select("shingle", *(F.col(c).alias(d) for c, d in (("component", "component_b"), ("doc", "b"), ("n", "m"), ("place", "at"), ("most", "most_b"))))
    met = placed.join(groups, ["shingle", "component"]).join(other, ["shingle", "component_b"])
    met = met.filter(f"{alike} AND least(n - place, m - at) >= {needed.format('n', 'm')}")
    candidates = met.groupBy(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).agg(F.count(F.lit(1)).alias("met"), F.min(F.least("most", "most_b")).alias("least_met"))
    links = links.unionByName(_links(docs, candidates.filter("met >= least_met")))

    # A key that occurs several times may stand in several groups of copies.
    one = known.groupBy("doc").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    again = one.filter("first < last").select("doc").join(known, "doc").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    groups = components(links.unionByName(again)).withColumnRenamed("node", "first")
    known = one.select("doc", "first")
    result = signed.select("doc", "n").join(known, "doc", "left").join(groups, "first", "left")
    return result.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc").alias("component_id"))
