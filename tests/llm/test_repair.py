"""Conversation repair against a search over all edits.

All conversations are made up for these tests.
"""

import hashlib
import heapq
import random
import re
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from clickguard.llm import repair
from clickguard.llm.grouped import joined_sha256

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def fault_of(seen: set, role: str, text: str) -> str:
    core = text.strip(repair.SPACES)
    if not core:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if core[-1] in ".!?" else "truncated"


def least_edits(rows: list[tuple[str, str]]) -> tuple[int, str, list[str], dict]:
    """Cost, letters, mended turns and faults, by trying edits in order of cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        faults.append(fault_of(seen, role, text))
        seen.add((role, text))
    counts = {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, letters, list(turns), counts
        if (at, roles[-1:], len(roles) > 0) in done:
            continue
        done.add((at, roles[-1:], len(roles) > 0))
        steps = [("I", 3, at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            steps.append(("D", 4, at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                steps.append(("K", extra, at + 1, role, text))
                steps += [("R", 3 + extra, at + 1, r, text) for r in ("user", "assistant")]
        for letter, price, to, role, text in steps:
            new = roles if role is None else roles + role[0]
            # Only beginnings of a sound order can be completed.
            if re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(queue, (cost + price, letters + letter, to, new, turns if role is None else (*turns, f"{role}:{text}")))


def made_up(count: int, longest: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "well", "Fine. ", "", " ", "so on"]
    return [
        (c, t, draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(texts) + draw.choice(["", f" {t}."]))
        for c in range(count)
        for t in sorted(draw.sample(range(longest + 3), draw.randint(1, longest)))
    ]


def test_edits_are_the_first_of_the_cheapest(spark):
    rows = made_up(400, 9, 5)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    edits = repair.find_edits(turns).persist()
    mended = repair.apply_edits(turns, edits)
    hashes = joined_sha256(mended.withColumn("line", F.concat("role", F.lit(":"), "text")), "conv_id", "line", "\n")
    found = {r.conv_id: r for r in edits.join(hashes, "conv_id", "left").collect()}
    for conv, group in groupby(rows, key=lambda r: r[0]):
        group = list(group)
        cost, letters, lines, faults = least_edits([r[2:] for r in group])
        r = found.pop(conv)
        assert (r.cost, r.audit) == (cost, letters), (group, r)
        assert {f: r[f] for f in faults} == faults
        numbers = [x[1] for x in group]
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        roles = "".join(x[2][0] for x in group)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert r.sha256 == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    assert not found


def test_long_conversation_costs_as_much_as_its_halves():
    n = 20_000
    speaker = np.tile([1, 1, 2, 2], n // 4)[None]
    cost, audit = repair.cheapest_edits(speaker, np.zeros((1, n), np.int64), np.array([n]))
    short, letters = repair.cheapest_edits(speaker[:, :8], np.zeros((1, 8), np.int64), np.array([8]))
    assert cost[0] == short[0] * n // 8
    assert len(audit[0].replace("I", "")) == n and audit[0].startswith(letters[0][:4])


def test_missing_values_and_empty_tables(spark):
    rows = [(1, None, None, "Hi."), (1, None, "user", None), (1, 3, "user", "Hi."), (None, 1, "user", "Hi."), (2, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("x")).withColumn("key", F.lit(1))
    found = {r.conv_id: r for r in repair.find_edits(turns).collect()}
    assert set(found) == {1, 2}
    assert (found[1].gaps, found[1].blank, found[1].illegal) == (0, 1, 2)
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 4, "D")
    none = turns.limit(0)
    assert repair.find_edits(none).collect() == []
    assert repair.apply_edits(none, repair.find_edits(none)).collect() == []
