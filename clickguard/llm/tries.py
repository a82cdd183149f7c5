"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node, from the empty one at the
root.  It shows which beginnings a cache of prompts could reuse, and how much
text that saves.

Conversations are sorted by key and cut into shards of a few thousand turns.  In
a shard, each turn at each position has a bitmap of the conversations that hold
it.  Going down from the root, a node's bitmap and those of the next turns give
its children.  Bits are counted for members, and those whose conversation ends
here form the end list.

Nodes of different shards are the same when a digest of their turns is.  Below a
node that only one shard has, all counts are final in that shard.  The others,
mostly a few common beginnings, add up what lies below them by doubling: in
each round a node passes its sums to the ancestor twice as far up as before.

Nulls: rows without a conversation are left out; a missing role or text counts
as empty; turns without a number come first.  Turns of equal number are ordered
by role, then by a digest of their text; repeated rows are repeated turns.  An
empty table gives an empty result, and other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import stored
from clickguard.llm.grouped import whole_groups

ROOT = bytes(16)

_PART = pa.schema(
    [
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("depth", pa.int64()),
        ("size", pa.int64()),
        ("first", pa.int64()),
        ("parent_first", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved", pa.int64()),
        ("ends", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row per node, ``ends`` lists the conversations that have no turns beyond their node's.

    ``nodes``: ``node`` and ``parent`` (digests), ``depth``, ``first`` and
    ``parent_first`` (their least conversations), ``n_convs``, ``n_children``;
    for the subtree with its top, ``n_leaves`` and ``saved``, the characters of
    last turns times the members beyond the first.  ``ends``: ``node`` and
    ascending ``ends``; where a node has several lists, one lies wholly before
    the other.
    """

    nodes: DataFrame
    ends: DataFrame


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> Trie:
    """The tree over ``turns``; ``conversations`` may name further ones, which have no turns."""
    said = F.coalesce(text, F.lit(""))
    by = F.coalesce(role, F.lit(""))
    content = F.concat(F.char_length(by).cast("string"), F.lit(":"), by, said)
    rows = turns.select(
        F.col(conversation).cast("long").alias("key"),
        F.col(turn).alias("turn"),
        by.alias("role"),
        F.unhex(F.md5(content.cast("binary"))).alias("content"),
        F.char_length(said).cast("long").alias("size"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).cast("long").alias("key")), allowMissingColumns=True)
    rows = rows.filter("key IS NOT NULL")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "content")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            yield _shard(table.combine_chunks())

    parts = ordered.select("key", "content", "size").mapInArrow(
        shards,
        "node binary, parent binary, depth long, size long, first long, parent_first long, "
        "n_convs long, n_children long, n_leaves long, saved long, ends array<long>",
    )
    parts = stored(parts, "trie")
    return Trie(_merged(parts), parts.filter(F.size("ends") > 0).select("node", "ends"))


def _shard(table: pa.Table) -> pa.RecordBatch:
    """All nodes of some conversations, with the sums of their subtrees."""
    keys, contents, sizes = table["key"].to_numpy(), table["content"].to_pylist(), table["size"].to_pylist()
    convs, number = np.unique(keys, return_inverse=True)
    turns: list[list[int]] = [[] for _ in convs]
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    for row, conv in enumerate(number.tolist()):
        if contents[row] is not None:
            postings[len(turns[conv]), contents[row]] |= 1 << conv
            turns[conv].append(row)
    ending: defaultdict[int, int] = defaultdict(int)
    for conv, rows in enumerate(turns):
        ending[len(rows)] |= 1 << conv

    nodes: list[dict] = []
    waiting = [((1 << len(convs)) - 1, ROOT, None, 0)]
    while waiting:
        members, name, above, size = waiting.pop()
        depth = 0 if above is None else nodes[above]["depth"] + 1
        ends = rest = members & ending[depth]
        done = []
        while rest:
            done.append(int(convs[(rest & -rest).bit_length() - 1]))
            rest &= rest - 1
        count, children = members.bit_count(), 0
        first = int(convs[(members & -members).bit_length() - 1])
        rest = members & ~ends
        while rest:
            row = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, contents[row]]
            rest &= ~child
            children += 1
            waiting.append((child, hashlib.md5(name + contents[row]).digest(), len(nodes), sizes[row]))
        nodes.append(
            {
                "node": name,
                "parent": None if above is None else nodes[above]["node"],
                "depth": depth,
                "size": size,
                "first": first,
                "parent_first": None if above is None else nodes[above]["first"],
                "n_convs": count,
                "n_children": children,
                "n_leaves": int(not children),
                "saved": (count - 1) * size,
                "ends": done,
                "above": above,
            }
        )
    for node in reversed(nodes):
        if node["above"] is not None:
            for total in ("n_leaves", "saved"):
                nodes[node["above"]][total] += node[total]
    return pa.RecordBatch.from_pylist(nodes, _PART)


def _merged(parts: DataFrame) -> DataFrame:
    """One row per node from those of all shards."""
    finals = [F.max(c).alias(c) for c in ("n_children", "n_leaves", "saved")]
    nodes = parts.groupBy("node", "parent", "depth", "size").agg(
        F.min("first").alias("first"), F.min("parent_first").alias("parent_first"), F.sum("n_convs").alias("n_convs"), F.count("*").alias("shards"), *finals
    )
    nodes = stored(nodes, "trie")
    common = nodes.filter("shards > 1").select("node", "parent", "depth", "size", "first", "n_convs")

    above = common.select(F.col("node").alias("parent"), F.col("first").alias("common_first"))
    linked = nodes.join(above, "parent", "left").withColumn("parent_first", F.coalesce("common_first", "parent_first"))
    own = F.col("shards") == 1
    below = (
        linked.filter("common_first IS NOT NULL")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("n_children"), F.sum(F.when(own, F.col("n_leaves"))).alias("leaves"), F.sum(F.when(own, F.col("saved"))).alias("saved"))
    )
    sums = common.join(below, "node", "left").select(
        "node",
        F.col("parent").alias("up"),
        "depth",
        F.coalesce("n_children", F.lit(0)).alias("all_children"),
        (F.coalesce("leaves", F.lit(0)) + F.col("n_children").isNull().cast("long")).alias("all_leaves"),
        (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("size")).alias("all_saved"),
    )
    sums = stored(sums, "trie")
    deepest = sums.agg(F.max("depth")).first()[0] or 0
    for _ in range(deepest.bit_length()):
        passed = sums.filter("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.sum("all_leaves").alias("l"), F.sum("all_saved").alias("s"))
        farther = sums.select(F.col("node").alias("up"), F.col("up").alias("farther"))
        sums = sums.join(passed, "node", "left").join(farther, "up", "left").select(
            "node",
            F.col("farther").alias("up"),
            "depth",
            "all_children",
            (F.col("all_leaves") + F.coalesce("l", F.lit(0))).alias("all_leaves"),
            (F.col("all_saved") + F.coalesce("s", F.lit(0))).alias("all_saved"),
        )
        sums = stored(sums, "trie")
    return linked.join(sums.drop("depth"), "node", "left").select(
        "node",
        "parent",
        "depth",
        "first",
        "parent_first",
        "n_convs",
        F.coalesce("all_children", "n_children").alias("n_children"),
        F.coalesce("all_leaves", "n_leaves").alias("n_leaves"),
        F.coalesce("all_saved", "saved").alias("saved"),
    )


def end_lists(trie: Trie) -> DataFrame:
    """The end lists as text, ids joined by commas: ``node, ids``, the lists of a node in order and together."""
    ids = F.array_join(F.transform("ends", lambda x: x.cast("string")), ",")
    return trie.ends.repartition("node").sortWithinPartitions("node", F.col("ends")[0]).select("node", ids.alias("ids"))
