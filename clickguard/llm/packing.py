"""Packing documents into training sequences of equal cost.

Attention takes time in proportion to a document's length and to its square.
Documents are placed longest first, each into the sequence of least estimated
cost that still has room.  A document is cut only where it doesn't fit whole.

Each task packs its own documents in groups of bounded size, so nothing is
shuffled.  A group's sequences have exactly as much room as its documents
need: full ones, and for the rest short ones whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches
from clickguard.llm.tokens import CACHED_UNITS, encoder

SEQUENCE = 2048
GROUP_TOKENS = 1 << 20
"""Tokens that are gathered before they are packed."""

LINEAR, QUADRATIC = 1.0, 1.0 / 1024
"""Estimated cost of a document's token, and of each pair of its tokens."""


def rooms(total: int, size: int) -> np.ndarray:
    """Lengths of sequences that hold ``total`` tokens without padding."""
    rest = total % size
    return np.array([size] * (total // size) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], dtype=np.int64)


def place(lengths: np.ndarray, size: int = SEQUENCE, linear: float = LINEAR, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths.

    Returns pieces (document, start, length, sequence, offset).  Every token is
    in one piece and every sequence is filled from 0.
    """
    room = rooms(int(lengths.sum()), size)
    cost, used, pieces = np.zeros(len(room)), np.zeros(len(room), dtype=np.int64), []

    def put(doc: int, start: int, n: int, seq: int) -> None:
        pieces.append((doc, start, n, seq, int(used[seq])))
        used[seq] += n
        room[seq] -= n
        cost[seq] += linear * n + quadratic * n * n

    # Whole sequences of a long document come first: they fit nowhere else.
    full, starts = 0, {}
    for doc in np.flatnonzero(lengths >= size):
        for start in range(0, int(lengths[doc]) - size + 1, size):
            put(int(doc), start, size, full)
            full += 1
        starts[int(doc)] = int(lengths[doc]) // size * size
    rest = np.where(lengths >= size, lengths % size, lengths)
    for doc in np.argsort(-rest, kind="stable"):
        left, start = int(rest[doc]), starts.get(int(doc), 0)
        while left:
            fits = np.where(room[full:] >= left, cost[full:], np.inf)
            seq = full + int(fits.argmin())
            if np.isinf(fits[seq - full]):  # cut it: fill the sequence with the most room
                seq = full + int(room[full:].argmax())
            n = min(left, int(room[seq]))
            put(int(doc), start, n, seq)
            start, left = start + n, left - n
    return pieces


def pack(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int = SEQUENCE, words: int = CACHED_UNITS) -> DataFrame:
    """Tokenise and pack every document, each followed by ``end_id``.

    ``tokenizer`` is the tokenizer's definition.  Each worker remembers the ids
    of up to ``words`` words; fewer take less memory and more time.

    Returns one row per piece: ``key``, ``start`` and ``length`` in the
    document's ids, ``ids`` as little-endian 32-bit integers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Null texts count as empty;
    null and repeated keys are packed like any other.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[key].dataType

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value, words).encode
        next_id = TaskContext.get().partitionId() << 33
        keys, ids, held, key_type = [], [], 0, None

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            lengths = np.array([len(x) + 1 for x in ids], dtype=np.int64)
            pieces = place(lengths, size)
            doc, start, length, seq, offset = map(np.array, zip(*pieces))
            parts = [np.append(ids[d][s : s + n], end_id) if s + n > len(ids[d]) else ids[d][s : s + n] for d, s, n, _, _ in pieces]
            out = pa.record_batch(
                [
                    pa.array([keys[d] for d in doc], key_type),
                    pa.array(start),
                    pa.array(length),
                    pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                    pa.array(lengths[doc]),
                    pa.array(next_id + seq),
                    pa.array(offset),
                ],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            next_id += int(seq.max()) + 1
            return out

        for batch in batches:
            key_type = batch["key"].type
            for k, found in zip(batch["key"].to_pylist(), encode(batch["text"].to_pylist())):
                keys.append(k)
                ids.append(found)
                held += len(found) + 1
                if held >= GROUP_TOKENS:
                    yield flush()
                    keys, ids, held = [], [], 0
        if ids:
            yield flush()

    schema = f"key {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(packed, schema).withColumnRenamed("key", key)
