"""Click events from folders of JSON-lines files, as a table or a stream.

Each line should be one JSON object with ``url``, ``ip``, ``event_time``
(epoch seconds) and ``type``.  Files are read as text with ``\\n`` as the only
line separator and every line is parsed against the fixed wire schema, so
blank lines are skipped, a line that is not one object becomes a row of
nulls, and trailing carriage returns or padding change nothing.

Large files are split across tasks.  A line's number is its place in its block
of the file plus the lines of the blocks before.  Only a stream that needs line
numbers (``with_position=True``) reads each file whole, as blocks cannot be
counted ahead there; its files are small drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.functions.payload import explode_click, parse_click
from clickguard.storage import MAX_FILE_AGE, qualified

_BLANK = r"^[ \t\r\n]*$"


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK)


def decode_line(line: Column) -> Column:
    """One line's click, null unless the line is one JSON object."""
    return parse_click(line)


def decode_lines(lines: DataFrame, line_column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse non-blank JSON lines into event columns, carrying ``keep``."""
    return (
        lines.where(~is_blank(F.col(line_column)))
        .select(*keep, explode_click(decode_line(F.col(line_column))))
        .withColumnRenamed("type", "event_type")
    )


def _relative_path(root: str) -> F.Column:
    prefix = root.rstrip("/") + "/"
    return F.when(
        F.col("_metadata.file_path").startswith(prefix),
        F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})"),
    ).otherwise(F.col("_metadata.file_path"))


def read_click_lines(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line under ``root`` with its relative file path and line number.

    ``keep`` names fields of the file's metadata to carry along, such as
    ``file_modification_time``.
    """
    lines = _read_lines(spark, root).select(
        _relative_path(qualified(spark, root)).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        *[F.col(f"_metadata.{c}") for c in keep],
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    # Ids rise by one from line to line of a block.
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    number = (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int")
    return lines.join(blocks, ["file_path", "_block"]).select("file_path", *keep, number.alias("line_number"), "line")


def _read_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)


def _explode_lines(raw: DataFrame, qualified_root: str, *keep: Column) -> DataFrame:
    return raw.select(
        *keep,
        _relative_path(qualified_root).alias("file_path"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
    ).withColumn("line_number", (F.col("pos") + 1).cast("int")).drop("pos")


def read_click_files(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """Read every JSON-lines file under ``root`` as click events.

    Columns are ``url, ip, event_time, event_type``; with ``with_position``
    they are preceded by ``file_path`` (relative to ``root``) and
    ``line_number``.
    """
    if with_position:
        return decode_lines(read_click_lines(spark, root), keep=("file_path", "line_number"))
    return decode_lines(_read_lines(spark, root), "value")


def click_file_stream(
    spark: SparkSession,
    root: str,
    max_files_per_batch: int | None = None,
    with_position: bool = False,
    max_file_age: str = MAX_FILE_AGE,
    with_arrival: bool = False,
) -> DataFrame:
    """Stream of click events from JSON-lines files appearing under ``root``.

    Files are picked up once each, oldest modification time first, at most
    ``max_files_per_batch`` per micro-batch.  A file that arrives after the
    first micro-batch and is older than the newest one by more than
    ``max_file_age`` is skipped; by default none is.

    ``with_arrival`` is for jobs that go by the order in which files arrived,
    however many share a micro-batch.  It adds the position and ``file_time``,
    when the file was last changed, and keeps blank lines, marked by
    ``is_blank``, so that a file without clicks still has its place.
    """
    reader = (
        spark.readStream.schema("value string")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if with_arrival:
        lines = _explode_lines(reader.text(root, wholetext=True), qualified(spark, root), F.col("_metadata.file_modification_time").alias("file_time"))
        clicks = explode_click(decode_line(F.col("line")))
        return lines.select("file_time", is_blank(F.col("line")).alias("is_blank"), "file_path", "line_number", clicks).withColumnRenamed("type", "event_type")
    if with_position:
        lines = _explode_lines(reader.text(root, wholetext=True), qualified(spark, root))
        return decode_lines(lines, keep=("file_path", "line_number"))
    return decode_lines(reader.option("lineSep", "\n").text(root), "value")
