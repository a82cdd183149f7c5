"""The tree of conversation beginnings against one built from all prefixes.

All conversations are made up for these tests.
"""

import hashlib
import random

from pyspark.sql import functions as F

from clickguard.llm import tries
from clickguard.llm.grouped import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in subtree) for n in subtree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved, digest))
    return out


def rows_of(trie: tries.Trie) -> set[tuple]:
    found = trie.nodes.join(joined_sha256(tries.end_lists(trie), "node", "ids", ","), "node", "left")
    rows = found.select("first", "depth", "parent_first", "n_convs", "n_children", "n_leaves", "saved", "sha256").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_nodes_equal_those_of_all_prefixes(spark):
    draw = random.Random(2)
    said = ["Hi.", "Go on", "", "é\U0001f600"]
    convs = {c: [(draw.choice("ua"), draw.choice(said)) for _ in range(draw.randint(0, 6))] for c in range(0, 900, 3)}
    convs |= {c: [("u", f"{n}") for n in range(40)] for c in (1, 400, 700)}
    rows = [(c, t, *turn) for c, turns in convs.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    # Small batches make many shards, so that most beginnings lie in several.
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in ("60", before):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            assert rows_of(tries.build(turns, ids)) == expected(convs)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_missing_values_clashing_names_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (2, 5, "", ""), (2, 6, "u", "a"), (None, 1, "u", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit(1)).withColumn("size", F.lit("x"))
    same = [("", ""), ("u", "a")]
    assert rows_of(tries.build(turns)) == expected({1: same, 2: same})
    assert rows_of(tries.build(turns.limit(0))) == set()
