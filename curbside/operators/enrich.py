"""Joining meter locations onto the occupancy history."""

from __future__ import annotations

from pyspark.sql import DataFrame

ENRICHED_COLUMNS = ("spaceid", "occupancystate", "event_timestamp",
                    "blockface", "latitude", "longitude")


def enrich_occupancy(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join of the history to the deduplicated inventory on exact spaceid.

    Every history row appears once (the inventory has one row per spaceid);
    unknown and NULL spaceids keep NULL location. The inventory is a
    dimension bounded by the number of meters, so Spark broadcasts it from its
    measured size; otherwise adaptive execution splits skewed history
    partitions of a sort-merge join.
    """
    inv = inventory.select("spaceid", "blockface", "latitude", "longitude")
    return history.join(inv, "spaceid", "left").select(*ENRICHED_COLUMNS)
