"""Broadcasting a join side only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest join side shipped whole to every task; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count is exact (one small job over a table that is already small
    when the bound holds), so nothing unbounded is ever broadcast.  Larger
    tables join by shuffle, where adaptive execution splits skewed keys.
    """
    limited = df.limit(max_rows + 1).count()
    return F.broadcast(df) if limited <= max_rows else df
