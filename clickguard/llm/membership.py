"""A filter that tells which numbers may belong to a set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import stored
from clickguard.llm.shingles import mix

BITS_PER_NUMBER = 16
LEAST_BITS, MOST_BITS = 20, 28
"""The filter has at least 2**LEAST_BITS and at most 2**MOST_BITS bits, which are 32 MB.

Between these it grows with its set.  Larger sets are filtered less: results
stay right, but more rows are shuffled, up to all of them.
"""

SLICES = 64


def _places(numbers: np.ndarray, bits: int) -> np.ndarray:
    return (mix(numbers.astype(np.int64).view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def build(numbers: DataFrame) -> np.ndarray:
    """The filter for the only column of ``numbers``, made slice by slice in separate tasks."""
    single = stored(numbers.select(F.col(numbers.columns[0]).cast("long").alias("number")).filter("number IS NOT NULL"), "membership")
    bits = min(MOST_BITS, max(LEAST_BITS, (single.count() * BITS_PER_NUMBER).bit_length()))
    width = (1 << bits) // SLICES

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_places(batch["number"].to_numpy(), bits))
            yield pa.record_batch([pa.array((at // width).astype(np.int32)), pa.array((at % width).astype(np.int32))], ["slice", "at"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            slices, at = batch["slice"].to_numpy(), batch["at"].to_numpy()
            for n in np.unique(slices).tolist():
                # One task may get every slice, so the marks are kept as bits.
                marks = found.setdefault(n, np.zeros(width // 8, dtype=np.uint8))
                here = at[slices == n]
                np.bitwise_or.at(marks, here >> 3, (128 >> (here & 7)).astype(np.uint8))
        packed = [marks.tobytes() for marks in found.values()]
        yield pa.record_batch([pa.array(list(found), pa.int32()), pa.array(packed, pa.binary())], ["slice", "bits"])

    out = np.zeros((SLICES, width // 8), dtype=np.uint8)
    places = single.mapInArrow(placed, "slice int, at int").repartition("slice")
    for row in places.mapInArrow(marked, "slice int, bits binary").toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def may_contain(filter_: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """True for every member, and for few others while the set is much smaller than the filter."""
    at = _places(numbers, len(filter_).bit_length() + 2)
    return (filter_[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
