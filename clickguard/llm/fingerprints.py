"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed share of all hash values.  Its
size therefore follows the document's, and any two sketches can be merged or
compared: the share of one document contained in another can be estimated even
if one is a hundred times longer.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.common import WHITE_SPACE, stored

SHINGLE_WORDS = 5
HASH_BITS = 60
KEPT_SHARE = 1 / 8

GROUP_IDS = 2048
"""How many successive ids one group of :func:`with_next` spans."""


def with_sketch(df: DataFrame, text: str, out: str, share: float = KEPT_SHARE) -> DataFrame:
    """Add the sketch of a text column: distinct hashes in ascending order.

    Letter case and the kind of white space don't matter.  A text of fewer than
    five words is one shingle.  If no hash is low enough the least is kept, so
    that only a text without words, or null, has an empty sketch.
    """
    words, hashes, kept = f"_{out}_words", f"_{out}_hashes", f"_{out}_kept"
    of_word = lambda w, i: F.shiftrightunsigned(F.xxhash64(w, *(F.get(F.col(words), i + k) for k in range(1, SHINGLE_WORDS))), 64 - HASH_BITS)
    whole = F.greatest(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
    return (
        df.withColumn(words, F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), f"[{WHITE_SPACE}]+"), ""))
        .withColumn(hashes, F.slice(F.transform(F.col(words), of_word), F.lit(1), whole))
        .withColumn(kept, F.filter(F.col(hashes), lambda h: h < int(share * (1 << HASH_BITS))))
        .withColumn(out, F.when((F.size(kept) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(F.array_sort(F.array_distinct(kept))))
        .drop(words, hashes, kept)
    )


def as_text(sketch: Column) -> Column:
    """A sketch as one string of hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among those of either text; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has as well; 1 if ``a`` is empty."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_next(
    df: DataFrame, key: str, columns: list[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows, prefix: str = "next_"
) -> DataFrame:
    """Add ``columns`` of the row that follows in descending order of ``key``.

    The first row follows the last.  ``key`` is a whole number; a null one comes
    last, and rows of equal keys stand in the order of ``columns``.  ``derive``
    may add columns to ``df`` first, among them some of ``columns``.

    Rows are grouped by stretches of keys, each of which also gets the row that
    the next lower stretch begins with, so no task sees more than a stretch.
    """
    at, group = F.coalesce(F.col(key), F.lit(-(1 << 62))), "_group"
    placed = df.withColumn("_at", at).withColumn(group, F.floor(F.col("_at") / GROUP_IDS))
    heads = placed.groupBy(group).agg(F.max("_at").alias("_head"))
    down = Window.orderBy(F.desc(group))  # one row per stretch
    follows = F.coalesce(F.lead("_head").over(down), F.max("_head").over(Window.partitionBy()))
    heads = stored(heads.select(F.col(group).alias("_serves"), follows.alias("_at")), "successors")
    guests = placed.join(heads, "_at").drop(group).withColumnRenamed("_serves", group).withColumn("_guest", F.lit(1))
    order = Window.partitionBy(group).orderBy("_guest", F.desc("_at"), *columns)
    every = derive(placed.withColumn("_guest", F.lit(0)).unionByName(guests))
    following = {f"{prefix}{c}": F.lead(c).over(order) for c in columns}
    return every.withColumns(following).filter("_guest = 0").drop("_guest", "_at", group)
