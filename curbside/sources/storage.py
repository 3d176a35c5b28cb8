"""Small file-system operations through Hadoop's FileSystem API.

Paths may live on any Hadoop-supported store (local, HDFS, object stores).
Used for atomic publish markers, run locks and listing landed partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def try_create_lock(spark: SparkSession, path: str) -> bool:
    """Atomically create the lock file ``path``; False if someone holds it."""
    fs, p = _fs_and_path(spark, path)
    try:
        out = fs.create(p, False)
        out.close()
        return True
    except Exception:
        if fs.exists(p):  # another run holds the lock
            return False
        raise


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this process created in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
