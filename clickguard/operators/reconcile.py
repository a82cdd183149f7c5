"""Table reconciliation and inspection.

Used to compare an exported copy of a table with the table itself and to look
at the earliest rows of a click table in a fully defined order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extra_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Distinct rows of ``actual`` equal to no row of ``expected`` (nulls match)."""
    return actual.subtract(expected.select(*actual.columns))


def extra_rows_counted(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows of ``actual`` beyond their count in ``expected``: k - j copies each."""
    return actual.exceptAll(expected.select(*actual.columns))


def earliest(
    df: DataFrame, n: int = 100, time_column: str = "event_time", tie_breakers: tuple[str, ...] = ()
) -> DataFrame:
    """The first ``n`` timed rows by time, then ``tie_breakers``, nulls first.

    Adds ``rank`` (1, 2, ...) in front.  Spark plans the ordered limit as a
    per-partition top-``n`` merged once, so no full sort happens.
    """
    order = [F.col(time_column).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    top = df.where(F.col(time_column).isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)


def keyed_changes(replica: DataFrame, truth: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The change per key that turns ``replica`` into ``truth``: the key, ``action``, then the other columns of ``truth``.

    ``insert`` adds a key that only ``truth`` has, ``delete`` removes one that
    it lacks, and ``replace`` stands for a key that the replica holds with other
    values or more than once.  Nulls are equal.  One shuffle on the key
    compares both sides, with a row per key and task.
    """
    values = [c for c in truth.columns if c not in key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*values).alias("_values"), F.lit(name == "replica").alias("_copy"))

    copy, own = F.col("_copy"), ~F.col("_copy")
    found = side(replica, "replica").unionByName(side(truth, "truth")).groupBy(*key).agg(
        F.count_if(copy).alias("_copies"),
        F.count_if(own).alias("_rows"),
        F.max(F.when(copy, F.col("_values"))).alias("_held"),
        F.max(F.when(own, F.col("_values"))).alias("_true"),
    )
    action = F.when(F.col("_copies") == 0, "insert").when(F.col("_rows") == 0, "delete")
    action = action.when((F.col("_copies") != F.col("_rows")) | ~F.col("_held").eqNullSafe(F.col("_true")), "replace")
    return found.withColumn("action", action).filter("action IS NOT NULL").select(*key, "action", *[F.col(f"_true.{c}").alias(c) for c in values])
