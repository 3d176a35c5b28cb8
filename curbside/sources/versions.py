"""Numbered, immutable table versions with atomic visibility.

A table folder holds one data folder per version (``v=000001`` ...) and a
``_committed`` folder with one marker per finished version. A version becomes
visible only when its marker exists, after all its data files are committed,
so a failed or half-written publish is never read. Readers take the newest
committed version, or a pinned one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from curbside.sources import storage

COMMITTED = "_committed"


def _vdir(table: str, version: int) -> str:
    return f"{table}/v={version:06d}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    fs, p = storage._fs_and_path(spark, f"{table}/{COMMITTED}")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                  if s.getPath().getName().isdigit())


def _all_versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in storage.list_dirs(spark, table):
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(set(out) | set(committed_versions(spark, table)))


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None, fmt: str = "parquet",
            options: dict[str, str] | None = None, counts: dict[str, Column] | None = None) -> int:
    """Write ``df`` as the next version of ``table`` and make it visible.

    ``counts``: aggregates of the rows, taken while they are written and kept with the
    version (see ``read_counts``). Single writer per table (callers hold the run lock).
    Returns the version.
    """
    spark = df.sparkSession
    existing = _all_versions(spark, table)
    version = (existing[-1] if existing else 0) + 1
    seen = Observation() if counts else None
    if seen:
        df = df.observe(seen, *[c.alias(name) for name, c in counts.items()])
    writer = df.write.mode("errorifexists").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(_vdir(table, version))
    storage.write_marker(spark, f"{table}/{COMMITTED}/{version:06d}", json.dumps(seen.get) if seen else "")
    return version


def read_counts(spark: SparkSession, table: str, version: int | None = None) -> dict:
    """The counts kept with a committed version (the newest by default)."""
    version = latest_version(spark, table) if version is None else version
    if version is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    return json.loads(spark.read.text(f"{table}/{COMMITTED}/{version:06d}", wholetext=True).first()[0])


def latest_version(spark: SparkSession, table: str) -> int | None:
    done = committed_versions(spark, table)
    return done[-1] if done else None


def latest_folder(spark: SparkSession, table: str) -> str | None:
    """The data folder of the newest committed version."""
    version = latest_version(spark, table)
    return None if version is None else _vdir(table, version)


def read_version(spark: SparkSession, table: str, version: int | None = None,
                 schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a committed version (the newest when ``version`` is None).

    Raises FileNotFoundError when no committed version exists, or the pinned
    one is not committed.
    """
    done = committed_versions(spark, table)
    if not done:
        raise FileNotFoundError(f"no committed version of table {table}")
    if version is None:
        version = done[-1]
    elif version not in done:
        raise FileNotFoundError(f"version {version} of table {table} is not committed")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(_vdir(table, version))
