"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.storage import work_folder

BATCH_BYTES = 2 << 20
"""Most bytes of one Arrow batch handed to Python.

What a task makes of a batch may take many times its size, in every worker of an
executor at once.
"""

WHITE_SPACE = r"\x20\x09-\x0D"
"""The characters that separate words, for use inside a character class."""


def bounded_batches(spark: SparkSession) -> None:
    """Let Spark cut Arrow batches by size, not only by row count."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and read it back.

    The result no longer depends on the tasks that made it, so losing an
    executor later repeats only the read.
    """
    folder = work_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold(key: Column, folds: int = 5) -> Column:
    """A stable fold number from the key's decimal text; null keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def uniform(*keys: Column, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) drawn from the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
