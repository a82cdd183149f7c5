"""Nearest neighbours against distances between all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, queries, k):
    usable = {(i, tuple(v)) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = set()
    for q, v in usable:
        if q in queries:
            near = sorted((float(np.sqrt(((np.array(v, float) - np.array(w, float)) ** 2).sum())), i) for i, w in usable if i != q and len(w) == len(v))
            out |= {(q, r + 1, i, d) for r, (d, i) in enumerate(near[:k])}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    points = draw.normal(size=(900, 24)).astype("f4")
    points[300:600] = points[300:301] + draw.normal(size=(300, 24)).astype("f4") * 1e-4
    points[600:800] = points[7]
    points[800:820] *= 1e6
    rows = [(i, p.tolist(), i % 3) for i, p in enumerate(points)]
    rows += [(1000 + i, draw.normal(size=5).astype("f4").tolist(), 1) for i in range(12)]
    rows += [(2000, None, 1), (2010, [0.0] * 24, 1), (2020, [None] * 24, 1), (2030, [float("nan")] * 24, 1), (2040, [float("inf")] * 24, 1), (2050, [], 1)]
    return rows + rows[600:610]


@pytest.mark.parametrize("tile", [50, 4096])
def test_finds_exactly_the_nearest(spark, rows, tile, monkeypatch):
    monkeypatch.setattr(nearest, "TILE", tile)
    monkeypatch.setattr(nearest, "QUERY_TILE", tile // 2)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = nearest.nearest(vectors, vectors.filter("vec_id % 10 = 0"), "vec_id", "embedding", 10).collect()
    want = expected(rows, {i for i, _, _ in rows if i % 10 == 0}, 10)
    assert {tuple(r)[:3] for r in found} == {w[:3] for w in want}
    scores = {w[:3]: w[3] for w in want}
    assert all(r.score == pytest.approx(scores[tuple(r)[:3]], rel=1e-12, abs=1e-12) for r in found)


def test_most_pairs_are_settled_by_the_bounds(monkeypatch):
    draw = np.random.default_rng(1)
    names = ["size", "ids", "codes", "scales", "errors", "vectors"]
    packed = [nearest._pack(np.arange(n) + at, draw.normal(size=(n, 64)), 11).to_pylist()[0] for n, at in ((20, 0), (4000, 100))]
    queries, others = (nearest.Tile({c: p[c] for c in names}, "") for p in packed)
    near, error = queries.distances(others)
    exact = np.sqrt(((queries.vectors[:, None] - others.vectors) ** 2).sum(-1))
    assert (abs(exact - near) <= error).all()
    kth = np.partition(near + error, 9, axis=1)[:, 9:10]
    assert (near - error <= kth).sum() < 20 * 40


def test_few_candidates_clashing_names_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], SCHEMA).withColumn("rank", F.lit(7)).withColumn("id", F.lit("x"))
    assert [tuple(r)[:3] for r in nearest.nearest(vectors, vectors.filter("vec_id = 1"), "vec_id", "embedding").collect()] == [(1, 1, 2)]
    assert nearest.nearest(vectors, vectors.limit(0), "vec_id", "embedding").collect() == []
    assert nearest.nearest(vectors.limit(0), vectors, "vec_id", "embedding").collect() == []
