"""When taken spaces free up, learned from earlier stays on their blockface."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.time import seconds_between, utc_instant
from curbside.operators.spells import state_spells
from curbside.plans.analytics import OCCUPIED


def soon_vacant_spaces(history: DataFrame, inventory: DataFrame, as_of: str = "2026-03-15 08:00:00",
                       minutes: int = 15) -> DataFrame:
    """For every space taken at ``as_of``: of the finished stays on its blockface that
    outlasted the current one so far, the share that ended within ``minutes`` more.

    Stays meet the current ones as counts per duration: one running total per
    blockface answers all its spaces, however many stays it has.
    """
    now = utc_instant(as_of)
    stays = (state_spells(history.where(F.col("event_timestamp") <= now)).where(F.col("occupancystate") == OCCUPIED)
             .join(inventory.select("spaceid", "blockface"), "spaceid", "left"))
    current = stays.where(F.col("ended").isNull()).select(
        "spaceid", "blockface", F.col("started").alias("occupied_since"), seconds_between(F.col("started"), now).alias("occupied_seconds"))
    finished = stays.where(F.col("ended").isNotNull() & F.col("blockface").isNotNull()).groupBy(
        "blockface", F.col("duration_seconds").alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    soon = F.col("occupied_seconds") + F.lit(60 * minutes)
    asked = current.where(F.col("blockface").isNotNull()).select(
        "blockface", F.explode(F.array("occupied_seconds", soon)).alias("seconds"), F.lit(0).cast("long").alias("n"))
    up_to = Window.partitionBy("blockface").orderBy("seconds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (finished.unionByName(asked.distinct()).withColumn("up_to", F.sum("n").over(up_to))
              .withColumn("stays", F.sum("n").over(Window.partitionBy("blockface"))).where("n = 0"))
    by_now = totals.select("blockface", F.col("seconds").alias("occupied_seconds"), F.col("up_to").alias("by_now"), "stays")
    by_then = totals.select("blockface", F.col("seconds").alias("soon"), F.col("up_to").alias("by_then"))
    counted = current.withColumn("soon", soon).join(by_now, ["blockface", "occupied_seconds"], "left").join(
        by_then, ["blockface", "soon"], "left")
    comparable, freed = F.coalesce(F.col("stays") - F.col("by_now"), F.lit(0)), F.coalesce(F.col("by_then") - F.col("by_now"), F.lit(0))
    return counted.select("spaceid", "blockface", "occupied_since", "occupied_seconds", comparable.alias("comparable_stays"),
                          freed.alias("freed_stays"), F.try_divide(freed, comparable).alias("chance"))
