"""Repair the turn structure of conversations at the least cost.

A sound conversation may open with one system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept (free), given
the other speaker (3), deleted (4), or added with an empty text (3).  Blank
turns and repeats must be deleted; keeping one that breaks off costs 3 more.

A conversation's edits are found in two steps.  A table of least costs, filled
from the last turn to the first, shows which edits lie on a cheapest way to the
end.  Among these ways the one whose letters come first in the alphabet is
chosen by doubling: places in a conversation are ranked by the next letter,
then by the next two, four and so on, each round joining the rank of a place
with that of the place its letters lead to.  The same pointers spell out the
letters of the chosen way.

Nulls: rows without a conversation are left out; a missing role or text counts
as one space; turns without a number come first.  Turns of equal number are
ordered by role, then by a digest of their text.  Repeated rows are repeats of a
turn.  An empty table gives an empty result, and other columns play no part.

Texts never gather in a task: edits are found from a few bytes for each turn,
and turns are then read in order beside them.  A task holds about 500 bytes for
each turn of its longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches
from clickguard.llm.grouped import whole_groups

SPACES = " \t\n\x0b\f\r"
CHANGE, REMOVE, ADD, BROKEN_OFF = 3, 4, 3, 3

LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
"""The letters of delete, insert, keep and rerole, after a mark for the end."""

# What has been read so far: nothing, and a system turn must follow; a system
# turn; a user turn; nothing or an assistant turn.  Speakers are numbered
# system, user, assistant, other.
AWAITED = np.array([0, 1, 2, 1])
FOLLOWING = np.array([1, 2, 3, 2])
NEVER = 1 << 40

_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns in use under plain names, with a digest that tells equal turns of a conversation."""
    space = F.lit(" ")
    rows = turns.select(
        F.col(conversation).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text")
    )
    same = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    return rows.filter("key IS NOT NULL").withColumn("same", same)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("same")]


def find_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours whose
    speakers don't follow one another.  ``audit`` has a letter per edit: Keep,
    Rerole, Delete, Insert.
    """
    bounded_batches(turns.sparkSession)
    rows = _turns(turns, conversation, turn, role, text)
    core, initial = F.rtrim("text", F.lit(SPACES)), F.left("role", F.lit(1))
    facts = rows.select(
        "key",
        "turn",
        "role",
        "same",
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("speaker"),
        F.when(core == "", 1).when(~F.right(core, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).alias("fault"),
    )
    ordered = facts.repartition("key").sortWithinPartitions("key", *_order()).drop("role")
    kind = rows.schema["key"].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            yield _report(table.combine_chunks())

    return ordered.mapInArrow(reports, f"key {kind}, {_REPORT}").withColumnRenamed("key", conversation)


def _report(table: pa.Table) -> pa.RecordBatch:
    keys = table["key"].to_pandas()
    number = keys.ne(keys.shift()).cumsum().to_numpy() - 1
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    lengths = np.diff(starts, append=len(number))
    inside = np.diff(number, prepend=-1) == 0

    speaker, fault = (table[c].to_numpy().astype(np.int64) for c in ("speaker", "fault"))
    repeated = pd.DataFrame({"number": number, "same": table["same"].to_pandas()}).duplicated().to_numpy()
    fault = np.where((fault != 1) & repeated, 2, fault)
    pairs = np.concatenate([[0], speaker[:-1] * 4 + speaker[1:]])
    illegal = inside & ~np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])

    turn, missing = table["turn"].fill_null(0).to_numpy(), table["turn"].is_null().to_numpy()
    new = ~missing & ~(inside & (turn == np.roll(turn, 1)) & ~np.roll(missing, 1))
    least = np.minimum.reduceat(np.where(missing, np.iinfo(np.int64).max, turn), starts)
    most = np.maximum.reduceat(np.where(missing, np.iinfo(np.int64).min, turn), starts)
    distinct = np.add.reduceat(new.astype(np.int64), starts)
    gaps = np.where(distinct > 0, most - least + 1 - distinct, 0)

    cost, audit = np.zeros(len(starts), np.int64), np.empty(len(starts), object)
    size = np.ceil(np.log2(lengths)).astype(int)
    for n in np.unique(size):
        chosen = np.flatnonzero(size == n)
        # Conversations of similar length form a block, aligned at their ends.
        width = lengths[chosen].max()
        at = starts[chosen, None] + lengths[chosen, None] - width + np.arange(width)
        used = at >= starts[chosen, None]
        at = np.where(used, at, 0)
        cost[chosen], audit[chosen] = cheapest_edits(np.where(used, speaker[at], 3), np.where(used, fault[at], 0), lengths[chosen])
    counts = [np.add.reduceat((fault == f).astype(np.int64), starts) for f in (1, 2, 3)]
    columns = [table["key"].combine_chunks().take(pa.array(starts)), gaps, *counts, np.add.reduceat(illegal.astype(np.int64), starts), cost]
    names = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns] + [pa.array(audit, pa.string())], names)


def cheapest_edits(speaker: np.ndarray, fault: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The least cost and first letters for conversations in rows, aligned at their ends."""
    count, width = speaker.shape
    extra, dead = np.where(fault == 3, BROKEN_OFF, 0), (fault == 1) | (fault == 2)

    def takes(after: np.ndarray, i) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The costs of deleting, keeping and changing turns ``i``, given those after them."""
        led = np.where(dead[:, i, None], NEVER, after[..., FOLLOWING] + extra[:, i, None])
        changed = led + CHANGE
        changed[..., 0] = NEVER
        return after + REMOVE, np.where(speaker[:, i, None] == AWAITED, led, NEVER), changed

    best = np.full((count, width + 1, 4), NEVER)
    best[:, width, 3] = 0
    for i in range(width, -1, -1):
        here = best[:, i]
        if i < width:
            here[:] = np.minimum.reduce(takes(best[:, i + 1], i))
        here[:, 2], here[:, 3] = np.minimum(here[:, 2], here[:, 3] + ADD), np.minimum(here[:, 3], here[:, 2] + ADD)
        here[:, 1] = np.minimum(here[:, 1], here[:, 2] + ADD)
        np.minimum(here, NEVER, out=here)

    # Each place has one edit of each letter; the first on a cheapest way leads on.
    choices = np.full((4, *best.shape), NEVER + 1)
    choices[[0, 2, 3], :, :-1] = takes(best[:, 1:], slice(None))
    choices[1, ..., 1:] = best[..., FOLLOWING[1:]] + ADD
    cheapest = choices == best
    ends = (best >= NEVER) | ~cheapest.any(0)
    letter = np.where(ends, 0, cheapest.argmax(0) + 1)
    end = best.size
    place, state = np.arange(end).reshape(best.shape), np.arange(4)
    onward = place - state + np.where(letter == 1, state, FOLLOWING) + np.where(letter == 2, 0, 4)
    onward[ends] = end

    start = place[np.arange(count), width - lengths][:, [0, 3]]
    letters, rank, onward = (np.append(a, last) for a, last in ((letter, 0), (letter, 0), (onward, end)))
    path = start[..., None]
    while (onward[start] != end).any():
        path = np.concatenate([path, onward[path]], axis=-1)
        rank = np.unique(rank * (rank.max() + 1) + rank[onward], return_inverse=True)[1]
        onward = onward[onward]
    total, order = best.reshape(-1)[start], rank[start]
    second = (total[:, 1] < total[:, 0]) | ((total[:, 1] == total[:, 0]) & (order[:, 1] < order[:, 0]))
    row, side = np.arange(count), second.astype(int)
    text = LETTERS[letters[path[row, side]]]
    return total[row, side], [t.tobytes().rstrip(b"\0").decode() for t in text]


def apply_edits(
    turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The mended conversations: ``conversation``, ``position`` from 0, ``role`` and ``text``.

    ``edits`` comes from :func:`find_edits` over the same turns.  Turns of one
    conversation follow one another in one partition, in order.
    """
    bounded_batches(turns.sparkSession)
    rows = _turns(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = edits.select(F.col(conversation).alias("key"), "audit")
    # A conversation's edits come right before its turns.
    both = rows.unionByName(plans, allowMissingColumns=True).repartition("key")
    ordered = both.sortWithinPartitions("key", F.col("audit").isNull(), *_order()).select("key", "audit", "role", "text")
    kind = rows.schema["key"].dataType.simpleString()

    def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, at, position, speaker = None, "", 0, 0, ""
        out: list[tuple] = []

        def put(name: str, text: str) -> None:
            nonlocal position, speaker
            out.append((key, position, name, text))
            position, speaker = position + 1, name[:1]

        def awaited() -> str:
            return "assistant" if speaker == "u" else "user"

        def add_missing() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(awaited(), "")
                at += 1

        for batch in batches:
            for name, plan, said_by, said in zip(*(batch[c].to_pylist() for c in ("key", "audit", "role", "text"))):
                if plan is not None:
                    key, audit, at, position, speaker = name, plan, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(said_by if edit == "K" else awaited(), said)
                add_missing()
            keys, positions, roles, texts = zip(*out) if out else ((), (), (), ())
            out.clear()
            yield pa.record_batch(
                [pa.array(keys, batch.schema.field("key").type), pa.array(positions, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                ["key", "position", "role", "text"],
            )

    return ordered.mapInArrow(mended, f"key {kind}, position long, role string, text string").withColumnRenamed("key", conversation)
