"""The batch pipeline: load events, build the inventory and enriched tables,
validate and profile them.

Table layout under one warehouse folder:

  occupancy/   insert-only history, Parquet partitioned by event_date
  inventory/   deduplicated meter dimension, published as numbered versions
  enriched/    history with meter locations, published as numbered versions
  _lock        present while a refresh runs
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from curbside.operators.clean import build_inventory, clean_events
from curbside.operators.enrich import enrich_occupancy
from curbside.operators.layout import ROW_GROUPS, along_curve
from curbside.operators.merge import compact_history, fold_events, read_history, read_settled, read_waiting, store_rows
from curbside.schemas import ENRICHED, INVENTORY
from curbside.sources import storage, versions


def coverage() -> dict[str, Column]:
    """Counts of the enriched table: its rows, and those whose meter has a location."""
    return {"total": F.count(F.lit(1)), "joined": F.count("latitude")}


@dataclass(frozen=True)
class Warehouse:
    """Paths of the persisted tables below one root folder."""

    root: str

    @property
    def occupancy(self) -> str:
        return f"{self.root}/occupancy"

    @property
    def inventory(self) -> str:
        return f"{self.root}/inventory"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def enriched_live(self) -> str:
        return f"{self.root}/enriched_live"

    @property
    def enriched_live_inventory(self) -> str:
        return f"{self.root}/enriched_live_inventory"

    @property
    def date_profiles(self) -> str:
        return f"{self.root}/date_profiles"

    @property
    def lock(self) -> str:
        return f"{self.root}/_lock"


def load_occupancy(feed: DataFrame, wh: Warehouse) -> bool:
    """Fold landed feed rows into the occupancy history.

    ``feed`` has ``spaceid, occupancystate, eventtime, landed_at``. Times are
    parsed, copies resolved (the first landing hour that delivered a key
    fixes its row, the smallest non-NULL state within it), and new keys
    appended; an hour may land over several loads. Returns False when the feed
    had no rows (nothing is created).
    """
    return fold_events(clean_events(feed), wh.occupancy)


def publish_inventory(raw_inventory: DataFrame, wh: Warehouse) -> None:
    """Publish the deduplicated inventory of a raw snapshot as a new version."""
    versions.publish(build_inventory(raw_inventory), wh.inventory)


def publish_enriched(spark: SparkSession, wh: Warehouse) -> None:
    """Publish the stored history with the locations of the stored inventory as a new
    version, laid out for searches by point."""
    inventory = versions.read_version(spark, wh.inventory, schema=INVENTORY)
    history = read_history(spark, wh.occupancy)
    versions.publish(along_curve(enrich_occupancy(history, inventory), inventory), wh.enriched, options=ROW_GROUPS, counts=coverage())


def build_enriched(spark: SparkSession, raw_inventory: DataFrame, wh: Warehouse) -> DataFrame:
    """Rebuild the inventory and enriched tables from the raw snapshot and the
    stored history; both are published as new versions. Returns the enriched table
    read back."""
    publish_inventory(raw_inventory, wh)
    publish_enriched(spark, wh)
    return read_enriched(spark, wh)


def read_enriched(spark: SparkSession, wh: Warehouse, version: int | None = None) -> DataFrame:
    """The newest (or a pinned) committed enriched table."""
    return versions.read_version(spark, wh.enriched, version, schema=ENRICHED)


def read_enriched_with_version(spark: SparkSession, wh: Warehouse, version: int | None = None) -> DataFrame:
    """Enriched rows with the number of the version served."""
    if version is None:
        version = versions.latest_version(spark, wh.enriched)
    return read_enriched(spark, wh, version).withColumn("version", F.lit(version).cast("int"))


class RefreshInProgress(RuntimeError):
    """Raised when another refresh holds the warehouse lock."""


@contextmanager
def only_run(spark: SparkSession, wh: Warehouse) -> Iterator[None]:
    """Hold the lock of the warehouse."""
    if not storage.try_create_lock(spark, wh.lock):
        raise RefreshInProgress(f"{wh.lock} exists: another run is at work, or was killed; in that case delete the file")
    try:
        yield
    finally:
        storage.remove_own(spark, wh.lock)


def compact(spark: SparkSession, wh: Warehouse) -> bool:
    """Rewrite the occupancy history into few large files, between two refreshes."""
    with only_run(spark, wh):
        return compact_history(spark, wh.occupancy)


def refresh(spark: SparkSession, feed: DataFrame, raw_inventory: DataFrame, wh: Warehouse) -> DataFrame:
    """Scheduled refresh: load the feed, then rebuild inventory and enriched
    only if the load succeeded. Runs are serialised by a lock file; a load
    that raises leaves the inventory and enriched tables as they were.

    A run whose feed adds no rows still leaves every table's content equal.
    """
    with only_run(spark, wh):
        load_occupancy(feed, wh)
        return build_enriched(spark, raw_inventory, wh)


def validate_enrichment(enriched: DataFrame) -> DataFrame:
    """One row: ``total`` rows, ``joined`` rows with a latitude, ``ok`` when
    at least one row joined. One aggregate pass over the table."""
    return enriched.agg(*[c.alias(name) for name, c in coverage().items()]) \
        .select("total", "joined", (F.col("joined") > 0).alias("ok"))


def published_coverage(spark: SparkSession, wh: Warehouse, version: int | None = None) -> DataFrame:
    """The row of ``validate_enrichment`` for a published version, as counted while it
    was written: the table isn't read again. Raises if there is no such version."""
    found = versions.read_counts(spark, wh.enriched, version)
    return spark.createDataFrame([(found["total"], found["joined"], found["joined"] > 0)], "total long, joined long, ok boolean")


def describe_columns(df: DataFrame) -> DataFrame:
    """Column list of a table: ``position`` (1-based), ``column_name``,
    ``data_type`` (lower-case SQL type name)."""
    schema = StructType([StructField("position", IntegerType(), False),
                         StructField("column_name", StringType(), False),
                         StructField("data_type", StringType(), False)])
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, schema)


def sample_rows(enriched: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by ``spaceid, event_timestamp`` (NULLs last), taken over
    the whole table (a distributed top-n, not a scan of one file)."""
    return enriched.orderBy(F.col("spaceid").asc_nulls_last(),
                            F.col("event_timestamp").asc_nulls_last()).limit(n)


def profile_table(enriched: DataFrame, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Column description and a deterministic sample, as two DataFrames."""
    return describe_columns(enriched), sample_rows(enriched, n)


def inventory_fingerprint(inventory: DataFrame) -> DataFrame:
    """A one-row order-independent digest of a table's content."""
    h = F.xxhash64(*[F.col(c) for c in inventory.columns])
    return inventory.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
                         F.sum(F.pmod(h, F.lit(1000003))).alias("m"))


def live_table(spark: SparkSession, wh: Warehouse) -> str:
    """The path of the live enriched table, which changes with the inventory."""
    return f"{wh.enriched_live}/{versions.latest_version(spark, wh.enriched_live_inventory):06d}"


def _read_until(spark: SparkSession, live: str) -> int | None:
    """Modification time of the newest history file that the live table has taken in."""
    return max((int(name) for name in storage.list_dirs(spark, f"{live}_read")), default=None)


def unread_history(spark: SparkSession, wh: Warehouse, live: str) -> DataFrame:
    """Settled history rows in files written since the live table was last updated."""
    rows, since = read_settled(spark, wh.occupancy), _read_until(spark, live)
    written = F.unix_millis("_metadata.file_modification_time")
    rows = rows.select("*", written.alias("written"))
    # Files of the same moment are read again; the merge takes no row twice.
    return rows if since is None else rows.where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(since)))


def incremental_enrich(spark: SparkSession, raw_inventory: DataFrame, wh: Warehouse) -> DataFrame:
    """Keep a live enriched table current after each history load.

    Reads only history files written since the last run and inserts the enriched form
    of their rows; when the deduplicated inventory differs from the one the live table
    was built with, a new table is begun from the whole history instead. Re-running
    without new history rows adds nothing. The live table is separate from the
    published ``enriched`` versions, which never change once committed.
    """
    inventory = build_inventory(raw_inventory)
    used = versions.latest_version(spark, wh.enriched_live_inventory)
    if used is None or inventory_fingerprint(versions.read_version(
            spark, wh.enriched_live_inventory, used, schema=INVENTORY)).first() != inventory_fingerprint(inventory).first():
        used = versions.publish(inventory, wh.enriched_live_inventory)
    inventory = versions.read_version(spark, wh.enriched_live_inventory, used, schema=INVENTORY)
    live = live_table(spark, wh)
    rows = unread_history(spark, wh, live)
    newest = rows.agg(F.max("written")).first()[0]
    store_rows(enrich_occupancy(rows, inventory), enrich_occupancy(read_waiting(spark, wh.occupancy), inventory), live, ENRICHED)
    if newest is not None and newest != _read_until(spark, live):
        storage.write_marker(spark, f"{live}_read/{newest}/done")
    return read_history(spark, live, schema=ENRICHED)
