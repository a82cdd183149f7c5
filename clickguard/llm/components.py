"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The least node that each node reaches.

    ``links`` has whole numbers ``a`` and ``b``; nulls and loops are left out.
    Returns ``node`` and ``component`` for every node with a link to another.

    Every round moves links towards the least neighbour, first those to larger
    nodes and then those to smaller ones, until each node is linked to the
    least of its component alone.  The links are written after each round, so a
    lost executor never costs more than one.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("a <> b").distinct()
    edges, before = stored(edges, "components"), None
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before and state[0]:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u")
        small = moved.select("u", F.col("m").alias("v")).unionByName(moved.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v"))
        edges = stored(small.distinct(), "components")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
