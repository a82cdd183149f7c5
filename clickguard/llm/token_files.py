"""Token ids in bit-packed binary files.

A file holds ids of a fixed width, the fewest bits that the vocabulary needs,
in blocks of ``BLOCK`` ids.  An index at its end has the byte offset of every
block and the first id of every document, so any range of ids is read and
unpacked by numpy without reading the rest:

    blocks | block offsets u64 | keys i64 | key is null u8 | starts u64 | footer

The footer is ``FOOTER``: the mark, width, block size, ids and documents.
All numbers are little-endian; a value's lowest bit comes first.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches
from clickguard.llm.tokens import encoder

BLOCK = 1 << 16
FOOTER = struct.Struct("<8sIIQQ")
MARK = b"TOKENS01"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each; the last byte is filled with zeros."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed bytes."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", n).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little", count=n * width).reshape(n, width)
    whole = np.zeros((n, 32), dtype=np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to one file."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size()
        file.seek(size - FOOTER.size)
        mark, self.width, self.block, self.n_ids, self.n_docs = FOOTER.unpack(file.read(FOOTER.size))
        if mark != MARK:
            raise ValueError("not a token file")
        n_blocks = -(-self.n_ids // self.block)
        file.seek(size - FOOTER.size - 8 * n_blocks - 17 * self.n_docs)
        read = lambda dtype, n: np.frombuffer(file.read(np.dtype(dtype).itemsize * n), dtype)
        self.offsets, self.keys = read("<u8", n_blocks), read("<i8", self.n_docs)
        self.no_key, self.starts = read("u1", self.n_docs).astype(bool), read("<u8", self.n_docs).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // self.block, (stop - 1) // self.block
        n = min((last + 1) * self.block, self.n_ids) - first * self.block
        self._file.seek(int(self.offsets[first]))
        return unpack_bits(self._file.read(-(-n * self.width // 8)), self.width, n)[start - first * self.block : stop - first * self.block]


def _write(out, docs: Iterator[tuple[int | None, np.ndarray]], width: int) -> tuple[int, int]:
    """Write documents to an open file; returns the number of ids and of documents."""
    offsets, keys, starts, held, n_held, n_ids, at = [], [], [], [], 0, 0, 0

    def blocks(last: bool) -> None:
        nonlocal held, n_held, at
        ids = np.concatenate(held) if held else np.zeros(0, dtype="<u4")
        end = len(ids) if last else len(ids) // BLOCK * BLOCK
        for i in range(0, end, BLOCK):
            offsets.append(at)
            at += out.write(data := pack_bits(ids[i : min(i + BLOCK, end)], width)) or len(data)
        held, n_held = [ids[end:]], len(ids) - end

    for key, ids in docs:
        keys.append(key)
        starts.append(n_ids)
        held.append(ids)
        n_held, n_ids = n_held + len(ids), n_ids + len(ids)
        if n_held >= 16 * BLOCK:
            blocks(last=False)
    blocks(last=True)
    out.write(np.array(offsets, "<u8").tobytes())
    out.write(np.array([k or 0 for k in keys], "<i8").tobytes())
    out.write(np.array([k is None for k in keys], "u1").tobytes())
    out.write(np.array(starts, "<u8").tobytes())
    out.write(FOOTER.pack(MARK, width, BLOCK, n_ids, len(keys)))
    return n_ids, len(keys)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that ``path`` lies in, and its path there; Spark's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Tokenise every document and write its ids, in ascending order of ``key``.

    ``folder`` is a new one that all executors reach.  A range of keys makes
    one file; null keys come first and documents of equal keys in order of
    their text.  Null texts count as empty, and ``end_id`` follows each
    document.  Returns the list of files, also stored in ``<folder>/files``:
    ``path``, ``n_ids``, ``n_docs`` and ``start``, the ids of all files before.
    A task that is repeated writes a file of its own, and only the files of
    this list count.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encode, task = encoder(shared.value), TaskContext.get()
        width = max(1, (max(encode.vocabulary - 1, end_id)).bit_length())

        def rows() -> Iterator[tuple[int | None, np.ndarray]]:
            batch = first
            while batch is not None:
                for k, ids in zip(batch["key"].to_pylist(), encode.encode(batch["text"].to_pylist())):
                    yield k, np.append(ids.astype("<u4"), np.uint32(end_id))
                batch = next(batches, None)

        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        with store.open_output_stream(f"{base}/{name}") as out:
            n_ids, n_docs = _write(out, rows(), width)
        yield pa.record_batch([pa.array([task.partitionId()]), pa.array([f"{folder}/{name}"]), pa.array([n_ids]), pa.array([n_docs])], ["part", "path", "n_ids", "n_docs"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(written, "part long, path string, n_ids long, n_docs long").write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = spark.read.parquet(f"{folder}/written").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    files.drop("part").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: ``key``, ``start`` among all ids, ``n_tokens`` and ``ids``, as little-endian 32-bit integers."""
    bounded_batches(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = file_system(row["path"])
            with store.open_input_file(path) as opened:
                file = TokenFile(opened)
                bounds = np.append(file.starts, file.n_ids)
                at = 0
                while at < file.n_docs:
                    end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 16 * BLOCK, side="right")) - 1)
                    ids = file.ids(int(bounds[at]), int(bounds[end]))
                    inner = bounds[at : end + 1] - bounds[at]
                    yield pa.record_batch(
                        [
                            pa.array(file.keys[at:end], mask=file.no_key[at:end]),
                            pa.array(row["start"] + bounds[at:end]),
                            pa.array(np.diff(inner)),
                            pa.array([ids[a:b].tobytes() for a, b in zip(inner[:-1], inner[1:])], pa.binary()),
                        ],
                        ["key", "start", "n_tokens", "ids"],
                    )
                    at = end

    files = spark.read.parquet(f"{folder}/files").select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(documents, "key long, start long, n_tokens long, ids binary")
