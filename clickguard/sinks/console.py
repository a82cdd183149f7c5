"""Console preview of a stream, for checking a decoder or a detector by eye."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def printed_blocks(rows: DataFrame) -> DataFrame:
    """The lines that show ``rows``, many to a compressed ``block``, as the driver has to get them all."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = "".join(f"{line}\n" for line in batch["line"].to_pylist())
            yield pa.record_batch([pa.array([zlib.compress(text.encode())], pa.binary())], ["block"])

    cells = [F.coalesce(rows[c].cast("string"), F.lit("None")) for c in rows.columns]
    return rows.select(F.concat_ws(" | ", *cells).alias("line")).mapInArrow(packed, "block binary")


def block_text(block: bytes) -> str:
    return zlib.decompress(block).decode()


def preview(
    sdf: DataFrame,
    output_mode: str = "update",
    timeout_seconds: float | None = 20.0,
    checkpoint: str | None = None,
    capture_path: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Print all rows of each micro-batch untruncated and return the running query.

    All tasks make their lines at once.  The driver then fetches them one
    partition at a time, so it never holds a batch.
    Waits ``timeout_seconds`` (forever when None) but never stops the query
    itself.  ``capture_path`` additionally writes every printed batch to a
    Parquet folder partitioned by batch id so that a run can be audited later.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------------------------------------------\nBatch: {batch_id}\n"
              "-------------------------------------------")
        batch = batch.persist()
        blocks = printed_blocks(batch).persist()
        try:
            blocks.count()  # fetching alone would run one task after another
            print(*batch.columns, sep=" | ")
            for row in blocks.toLocalIterator():
                print(block_text(row.block), end="")
            if capture_path is not None:
                batch.write.mode("overwrite").parquet(f"{capture_path}/batch_id={batch_id}")
        finally:
            blocks.unpersist()
            batch.unpersist()

    w = sdf.writeStream.outputMode(output_mode).foreachBatch(show)
    if checkpoint is not None:
        w = w.option("checkpointLocation", checkpoint)
    q = w.start()
    if wait:
        if timeout_seconds is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_seconds)
    return q
