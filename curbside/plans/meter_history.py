"""The history of the meter inventory: one row per version of a meter.

Each inventory pull is complete. A version lasts as long as successive pulls show
a meter with the same values; a pull without the meter ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.text import decimal_to_double
from curbside.sources import versions

#: In the order that decides between several rows of one meter in one pull.
VALUES = ("latitude", "longitude", "blockface", "metertype", "ratetype", "raterange", "timelimit")
STORED = ("spaceid string, valid_from date, valid_to date, last_seen date, blockface string, latitude double, "
          "longitude double, metertype string, ratetype string, raterange string, timelimit string")


def one_row_per_meter(snapshots: DataFrame) -> DataFrame:
    """``snapshot_date, spaceid`` and the values: the first row by ``VALUES``, NULLs last."""
    flat = snapshots.withColumns({c: decimal_to_double(F.col(f"latlng.{c}")) for c in ("latitude", "longitude")})
    first = F.min(F.struct(*[x for c in VALUES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])).alias("row")
    return flat.groupBy("snapshot_date", "spaceid").agg(first).select("snapshot_date", "spaceid", *[f"row.{c}" for c in VALUES])


def with_pulls(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The stored versions carried on through later pulls, one or many at once."""
    pulls = one_row_per_meter(snapshots).withColumnRenamed("snapshot_date", "seen").withColumn("since", F.col("seen"))
    valid = stored.where(F.col("valid_to").isNull()).select(
        "spaceid", F.col("last_seen").alias("seen"), F.col("valid_from").alias("since"), *VALUES)
    rows = valid.unionByName(pulls)
    order = Window.orderBy("seen")  # one row per pull
    dates = rows.select("seen").distinct().select(
        "seen", F.lag("seen").over(order).alias("pull_before"), F.lead("seen").over(order).alias("pull_after"))
    meter = Window.partitionBy("spaceid").orderBy("seen")
    same = (F.lag("seen").over(meter).eqNullSafe(F.col("pull_before"))
            & F.lag(F.struct(*VALUES)).over(meter).eqNullSafe(F.struct(*VALUES)))
    runs = rows.join(dates, "seen").withColumn("begins", (~same).cast("int")).withColumn("run", F.sum("begins").over(meter))
    carried = runs.groupBy("spaceid", "run").agg(
        F.min("since").alias("valid_from"), F.max_by("pull_after", "seen").alias("valid_to"), F.max("seen").alias("last_seen"),
        F.first(F.struct(*VALUES)).alias("row")).select("spaceid", "valid_from", "valid_to", "last_seen", "row.*")
    return stored.where(F.col("valid_to").isNotNull()).unionByName(carried)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The stored versions; none before the first pull."""
    if versions.latest_version(spark, path) is None:
        return spark.createDataFrame([], STORED)
    return versions.read_version(spark, path, schema=STORED)


def load_pulls(snapshots: DataFrame, path: str) -> bool:
    """Carry the table at ``path`` on through the pulls it doesn't know yet. Pulls
    are loaded in order of date: those up to the newest loaded one are skipped. An
    empty pull has no rows and ends nothing. False if there was nothing new."""
    stored = read_versions(snapshots.sparkSession, path)
    newest = stored.agg(F.max("last_seen")).first()[0]
    fresh = snapshots if newest is None else snapshots.where(F.col("snapshot_date") > F.lit(newest))
    if fresh.isEmpty():
        return False
    versions.publish(with_pulls(stored, fresh), path)
    return True
