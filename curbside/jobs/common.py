"""Derived tables shared by the jobs.

The analytical jobs read the occupancy history, the inventory and the
enriched table as stored tables -- as they would in production, where the
scheduled refresh maintains them. The first job over a folder that needs one of
them builds it in a warehouse below ``spark.checkpoint.dir``; later jobs over the
same, unchanged source files reuse it. A changed source file (size or
modification time) gives a new warehouse.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.merge import ensure_history, read_history
from curbside.plans import pipeline
from curbside.plans.pipeline import Warehouse
from curbside.schemas import INVENTORY
from curbside.session import ensure_checkpoint_dir, fresh_dir, storage_root
from curbside.sources import storage, versions
from curbside.sources.tables import Tables, table_path

_SOURCES = ("feed_events", "meter_inventory")
HISTORY, INVENTORY_TABLE, ENRICHED_TABLE = "history", "inventory", "enriched"
#: In the order in which they are built, the enriched table from the other two.
ALL_TABLES = (HISTORY, INVENTORY_TABLE, ENRICHED_TABLE)
_built: dict[tuple, tuple[Warehouse, set[str]]] = {}
_lock = threading.Lock()


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _signature(spark: SparkSession, folder: str) -> str:
    """Sizes and modification times of the source files of the warehouse."""
    parts = []
    for name in _SOURCES:
        fs, p = storage._fs_and_path(spark, table_path(folder, name))
        for st in fs.listStatus(p):
            parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(sorted(parts)).encode()).hexdigest()


def _build(spark: SparkSession, folder: str, wh: Warehouse, table: str) -> None:
    t = tables(spark, folder)
    if table == HISTORY:
        pipeline.load_occupancy(t.feed_events, wh)
        ensure_history(spark, wh.occupancy)
    elif table == INVENTORY_TABLE:
        pipeline.publish_inventory(t.meter_inventory, wh)
    else:
        pipeline.publish_enriched(spark, wh)


def warehouse(spark: SparkSession, folder: str, needed: tuple[str, ...] = ALL_TABLES) -> Warehouse:
    """The warehouse of ``folder``'s current source files, with at least the tables
    ``needed``: a job over the history alone doesn't wait for the enriched table."""
    key = (storage_root(spark), folder, _signature(spark, folder))
    with _lock:
        if key not in _built:
            _built[key] = new_warehouse(spark, "warehouse"), set()
        wh, built = _built[key]
        for table in needed:
            if table not in built:
                _build(spark, folder, wh, table)
                built.add(table)
        return wh


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy history the hourly loads of the feed produce."""
    return read_history(spark, warehouse(spark, folder, (HISTORY,)).occupancy)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated meter inventory."""
    return versions.read_version(spark, warehouse(spark, folder, (INVENTORY_TABLE,)).inventory, schema=INVENTORY)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched history: every history row with its meter's location."""
    return pipeline.read_enriched(spark, warehouse(spark, folder))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    ensure_checkpoint_dir(spark)
    return Warehouse(fresh_dir(spark, label))
