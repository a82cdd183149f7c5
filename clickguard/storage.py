"""Small file-system helpers that work on any Hadoop-compatible store.

Jobs that write tables, checkpoints or rejects need a folder every executor
can reach.  :func:`work_folder` takes it from the session's
``spark.checkpoint.dir`` setting, which a cluster points at shared storage.
Only a local-mode session without that setting falls back to a fresh
temporary folder, so a laptop run still works.

The other helpers go through Hadoop's ``FileSystem`` so the same code runs
against local disks, HDFS or object stores.  They only touch metadata (small
marker files, listings, renames) on the driver; table data always moves
through Spark jobs.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

MAX_FILE_AGE = "365000d"
"""How much older than the newest file a stream's file may be: a thousand years, which also covers zeroed times."""

# Temporary folders of local sessions without the setting, which can't be changed while they run.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that tables and stream checkpoints survive executor loss"
            )
        root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId) or tempfile.mkdtemp(prefix="clickguard-")
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/clickguard/{job}/{uuid.uuid4().hex}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


# File systems are looked up once per (session, scheme and authority); every
# call through the Java gateway costs a round trip.
_FS_CACHE: dict = {}
_SCHEME = re.compile(r"^([a-zA-Z][\w+.-]*):(//[^/]*)?")


def _fs_and_path(spark: SparkSession, path: str):
    m = _SCHEME.match(path)
    key = (id(spark.sparkContext), m.group(0) if m else "")
    cached = _FS_CACHE.get(key)
    if cached is None:
        path_class = _jvm(spark).org.apache.hadoop.fs.Path
        fs = path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        cached = _FS_CACHE[key] = (path_class, fs)
    path_class, fs = cached
    return fs, path_class(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()).rsplit("/", 1)[-1] for s in fs.listStatus(jpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Fully qualified data files directly under ``path`` (no hidden files)."""
    fs, jpath = _fs_and_path(spark, path)
    out = []
    for s in fs.listStatus(jpath):
        full = str(s.getPath().toString())
        name = full.rsplit("/", 1)[-1]
        if not name.startswith(("_", ".")) and s.isFile():
            out.append(full)
    return sorted(out)


def total_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small UTF-8 marker file; fails if it exists unless ``overwrite``."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a small text file appear whole at ``path``, or fail if it exists.

    The text is written under a hidden temporary name beside the target and
    then renamed, so a reader never sees a partly written file.
    """
    parent, name = path.rsplit("/", 1)
    temp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    write_text(spark, temp, text)
    fs, jtemp = _fs_and_path(spark, temp)
    _, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath) or not fs.rename(jtemp, jpath):
        fs.delete(jtemp, False)
        raise FileExistsError(f"{path} was published by another writer")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def set_mtime(spark: SparkSession, path: str, epoch_ms: int) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, int(epoch_ms), -1)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme, as Spark reports file paths in ``_metadata``."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())
