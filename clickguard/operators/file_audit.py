"""What each file of a landing folder holds, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.schemas import ACCESS_LOG_KEY
from clickguard.sources.json_files import decode_line, is_blank


def classified_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``kind``: click, reject (a key field is missing) or blank."""
    has_key = F.lit(True)
    for field in ACCESS_LOG_KEY:
        has_key &= F.col(f"_click.{field}").isNotNull()
    kind = F.when(is_blank(F.col("line")), "blank").when(has_key, "click").otherwise("reject")
    return lines.withColumn("_click", decode_line(F.col("line"))).withColumn("kind", kind).drop("_click")


def audit_files(lines: DataFrame, modified: str = "file_modification_time") -> DataFrame:
    """One row per file: its lines, clicks, rejects, first reject and the earliest equal file.

    ``lines`` has ``file_path, line_number, line, kind`` and the file's time.
    Files are equal when they hold the same lines in the same order, which sums
    of line digests tell without gathering any file in a task.
    """
    digests = [F.sum(F.xxhash64(F.lit(seed), "line_number", "line").cast("decimal(38,0)")) for seed in (1, 2)]
    reject = F.col("kind") == "reject"
    files = lines.groupBy("file_path").agg(
        F.min(modified).alias("_modified"),
        F.count("*").alias("num_lines"),
        F.count_if(F.col("kind") == "click").alias("num_clicks"),
        F.count_if(reject).alias("num_rejects"),
        F.min(F.when(reject, F.col("line_number"))).alias("first_reject"),
        F.struct(*digests).alias("_content"),
    )
    first = files.groupBy("num_lines", "_content").agg(F.min(F.struct("_modified", "file_path")).alias("_first"))
    copy_of = F.when(F.col("_first.file_path") != F.col("file_path"), F.col("_first.file_path"))
    return files.join(first, ["num_lines", "_content"]).select(
        "file_path", "num_lines", "num_clicks", "num_rejects", "first_reject", copy_of.alias("copy_of")
    )
