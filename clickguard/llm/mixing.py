"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and the whole is
cut into equal blocks of words.  Multiples of the golden ratio, taken modulo 1
and mapped through the cumulative targets, name a source for each slot of the
mix, so that any stretch of the mix holds the sources in about the wanted
proportion.  The n-th slot of a source takes its n-th block, starting over
when its blocks are used up.  A source's last block is cut where its target
is met.

All steps are DataFrame operations.  Running sums are taken in small buckets
first and over the buckets' totals second, so a source of any size is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.common import WHITE_SPACE, stored, uniform

BLOCK_WORDS = 1024
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BUCKET_ROWS = 4096
"""Rows, at most and on average, of which one task takes a running sum."""

GOLDEN = 0.6180339887498949
CELLS = 1024
"""Parts of [0, 1) by which a slot's point is matched with the sources there."""

_BEFORE = (Window.unboundedPreceding, -1)


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def running_sum(df: DataFrame, value: str, group: str, order: list[str], bucket: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``group``.

    ``bucket`` numbers consecutive stretches of the order.
    """
    inner = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*_BEFORE)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    across = Window.partitionBy(group).orderBy(bucket).rowsBetween(*_BEFORE)
    starts = totals.select(group, bucket, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_start"))
    return (
        df.withColumn(out, F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .join(starts, [group, bucket])
        .withColumn(out, F.col(out) + F.col("_start"))
        .drop("_start")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words that the mix should take of each source.

    ``sources`` has ``source`` and ``source_size``.  In order of their names,
    null last, sources weigh ``weights``, repeating.  The targets add up to all
    words.  None is above ``most`` times its source's size; what is cut off
    goes to the others by weight.
    """
    every = Window.partitionBy()  # one row per source
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(*_BEFORE)
    # In this order the sources at their limit come first.  What the earlier
    # ones leave, shared by weight, tells whether a source reaches its own.
    return (
        weighted.withColumn("_cap", F.col("source_size") * float(most))
        .withColumn("_left", F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(by_limit), F.lit(0.0)))
        .withColumn("_share", F.col("_left") / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(by_limit), F.lit(0.0))))
        .withColumn("_open", F.col("_share") * F.col("_w") < F.col("_cap"))
        .withColumn("_level", F.max(F.when(F.col("_open"), F.col("_share"))).over(every))
        .withColumn("target", F.when(F.col("_open"), F.col("_level") * F.col("_w")).otherwise(F.col("_cap")))
        .drop("_w", "_cap", "_left", "_share", "_open", "_level")
    )


def mix(docs: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as a list of passages.

    ``docs`` has ``key``, ``source`` and ``size`` in words; ``sources`` is the
    result of :func:`source_targets`.  Returns ``slot``, ``key``, ``start`` and
    ``length``: which words of which document stand where.  Documents without
    words never occur.  The same rows give the same mix.
    """
    spark = docs.sparkSession
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("src")
    plan = sources.filter("source_size > 0").select(
        named,
        F.col("source_size").alias("words"),
        F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long").alias("blocks"),
        F.round("target").cast("long").alias("wanted"),
    )
    plan = stored(plan.withColumn("uses", F.expr("CAST(ceil(wanted * blocks / words) AS BIGINT)")), "mixing")
    totals = plan.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("slots")).first()
    n_slots = totals["slots"]

    # Which source each slot takes, by the place of its point among the targets.
    running = Window.orderBy("src")  # one row per source
    ends = plan.withColumn("high", F.sum("uses").over(running) / n_slots if n_slots else F.lit(1.0)).withColumn(
        "low", F.coalesce(F.lag("high").over(running), F.lit(0.0))
    )
    cells = ends.select("src", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    points = spark.range(n_slots).withColumn("point", (F.col("id") + 0.5) * GOLDEN % 1.0).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").filter("point >= low AND point < high").select("src", "id", F.lit(1).alias("one"), F.floor(F.col("id") / BUCKET_ROWS).alias("bucket"))
    ranked = running_sum(drawn, "one", "src", ["id"], "bucket", "rank").select("src", "rank", F.col("id").alias("slot"))
    # Points fall a few short of some targets; those blocks end the mix.
    reached = ranked.groupBy("src").agg(F.count(F.lit(1)).alias("reached"))
    short = plan.join(reached, "src", "left").withColumn("reached", F.coalesce("reached", F.lit(0))).filter("reached < uses")
    late = short.select("src", F.explode(F.expr("sequence(reached, uses - 1)")).alias("rank"), F.lit(n_slots).alias("slot"))
    taken = (
        ranked.unionByName(late)
        .join(plan, "src")
        .filter("rank < uses")
        .withColumn("block", F.expr("rank % blocks"))
        .withColumn("low", F.expr("block * words div blocks"))
        .withColumn("high", F.expr("(block + 1) * words div blocks"))
        # Words taken by the source's earlier slots, so that its last one ends at the target.
        .withColumn("before", F.expr("rank div blocks * words + low"))
        .withColumn("high", F.expr("least(high, low + greatest(0, wanted - before))"))
        .select("src", "block", "slot", "low", "high")
    )

    n_docs = docs.count()
    placed = docs.filter("size > 0").select("key", "size", named, uniform(F.col("key"), seed=seed).alias("u"))
    placed = placed.withColumn("bucket", F.floor(F.col("u") * max(1, n_docs // BUCKET_ROWS)))
    placed = running_sum(placed, "size", "src", ["u", "key", "size"], "bucket", "at").join(plan.select("src", "words", "blocks"), "src")
    # A word at p is in block b if b * words div blocks <= p, for the largest such b.
    block_of = lambda p: f"((({p}) + 1) * blocks - 1) div words"
    parts = placed.select("key", "size", "at", "src", F.explode(F.expr(f"sequence({block_of('at')}, {block_of('at + size - 1')})")).alias("block"))
    return (
        parts.join(taken, ["src", "block"])
        .withColumn("from", F.greatest("at", "low"))
        .withColumn("length", F.least(F.col("at") + F.col("size"), F.col("high")) - F.col("from"))
        .filter("length > 0")
        .select("slot", "key", (F.col("from") - F.col("at")).alias("start"), "length")
    )


def repeated_documents(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """The documents of a mix, each as many times as the mix takes its first word.

    Sources whose target exceeds their size have documents repeated, others
    have documents left out.  Documents without words are left out.  Rows of one
    key and source, null ones too, form one document and stay together.
    """
    sized = docs.select(F.col(key).alias("name"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sized = sized.groupBy("name", "source").agg(F.sum("size").alias("size"))
    # The source is part of the key, as a key may occur in several.
    sized = stored(sized.withColumn("key", F.struct("name", "source")), "mixing")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixing")
    times = mix(sized, targets).filter("start = 0").groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    times = times.select(F.col("key.name").alias("_name"), F.col("key.source").alias("_source"), "_times")
    same = docs[key].eqNullSafe(times["_name"]) & docs[source].eqNullSafe(times["_source"])
    return docs.join(times, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*[docs[c] for c in docs.columns])
