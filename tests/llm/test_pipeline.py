"""The whole corpus pipeline over small tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline(spark, folder):
    folder = data_dir(folder)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()

    kept = {p.doc_id for p in pieces}
    assert kept <= docs.keys() and len(kept) > len(docs) / 10
    assert len({docs[i] for i in kept}) == len(kept)
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("best"), F.min("quality").alias("worst")).collect()
    good, bad = {r.doc_id for r in labels if r.worst == 1}, {r.doc_id for r in labels if r.best == 0}
    assert len(kept & bad) * 10 < len(kept & good)

    sequences, lengths = defaultdict(list), defaultdict(int)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        lengths[p.doc_id] += p.length
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    # A document that the mix repeats is packed whole each time.
    assert all(lengths[p.doc_id] % p.doc_tokens == 0 for p in pieces)
