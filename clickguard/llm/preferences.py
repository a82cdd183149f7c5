"""Formatting preference data: one prompt and two masked completions per pair.

A pair is a chosen and a rejected conversation.  The turns that both begin with
are the prompt, written once.  What follows on either side is its completion;
of it only the assistant's turns are trained on.

A conversation may have any number of turns, so the result is one row per
turn, placed by its character offset; :func:`joined` makes one row per pair.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.mixing import running_sum

BEFORE_ROLE, AFTER_ROLE, AFTER_TEXT = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"
BUCKET_TURNS = 4096


def format_pairs(turns: DataFrame) -> DataFrame:
    """Format pairs of conversations.

    ``turns`` has ``pair``, ``chosen`` (true or false: the side), ``turn``,
    ``role`` and ``text``.  Returns ``pair``, ``part`` (``prompt``, ``chosen``
    or ``rejected``), ``turn``, ``offset``, ``content`` and ``trained``: the
    content of a part's rows, in order of ``offset``, is its text, and
    ``trained`` is false for everything that the loss must leave out.

    The common part ends before the first turn number at which the sides hold
    different rows.  If they never do, all is prompt.  Several rows of one turn
    are ordered by role and text.  Null roles and texts are written as empty;
    rows without a pair, side or turn number are left out.
    """
    turns = turns.select("pair", "chosen", F.col("turn").cast("long").alias("turn"), "role", "text").dropna(subset=["pair", "chosen", "turn"])
    sides = F.count_if("chosen"), F.count_if(~F.col("chosen"))
    differs = turns.groupBy("pair", "turn", "role", "text").agg(sides[0].alias("a"), sides[1].alias("b")).filter("a <> b")
    ends = differs.groupBy("pair").agg(F.min("turn").alias("end"))
    common = F.col("end").isNull() | (F.col("turn") < F.col("end"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = (
        turns.join(ends, "pair", "left")
        .filter(~common | F.col("chosen"))
        .withColumn("part", F.when(common, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected"))
        .withColumn("trained", (F.col("part") != "prompt") & (role == TRAINED_ROLE))
        .withColumn("content", F.concat(F.lit(BEFORE_ROLE), role, F.lit(AFTER_ROLE), text, F.lit(AFTER_TEXT)))
        .withColumn("n", F.char_length("content").cast("long"))
        .withColumn("whole", F.struct("pair", "part"))
        .withColumn("bucket", F.floor(F.col("turn") / BUCKET_TURNS))
    )
    placed = running_sum(written, "n", "whole", ["turn", "role", "text"], "bucket", "offset")
    return placed.select("pair", "part", "turn", "offset", "content", "trained")


def joined(formatted: DataFrame) -> DataFrame:
    """One row per pair: ``prompt``, ``chosen``, ``rejected`` and the trained spans of both.

    A span is the first character and the length.  For conversations that fit
    in memory; a part without turns is an empty string.
    """
    rows = F.array_sort(F.collect_list(F.struct("offset", "content", "trained")))
    parts = formatted.groupBy("pair").pivot("part", ["prompt", "chosen", "rejected"]).agg(rows)
    text = lambda part: F.concat_ws("", F.transform(F.col(part), lambda r: r["content"]))
    spans = lambda part: F.transform(
        F.filter(F.coalesce(F.col(part), F.array()), lambda r: r["trained"]),
        lambda r: F.struct(r["offset"].alias("start"), F.char_length(r["content"]).alias("length")),
    )
    return parts.select(
        "pair",
        text("prompt").alias("prompt"),
        text("chosen").alias("chosen"),
        text("rejected").alias("rejected"),
        spans("chosen").alias("chosen_spans"),
        spans("rejected").alias("rejected_spans"),
    )
