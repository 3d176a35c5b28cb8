"""The state of spaces at given moments: an as-of join that survives hot sensors.

Points and events meet in windows over ``(space, hour)``; what was known when an
hour began comes from a summary with one row per space and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def state_at(points: DataFrame, history: DataFrame, key: str = "spaceid", at: str = "at") -> DataFrame:
    """``points`` with ``occupancystate``, that of the space's latest event at or
    before ``at``. NULL without such an event, where that event has no state, and
    for a NULL key or moment. Repeated points are kept."""
    events = history.where(F.col("spaceid").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        F.col("spaceid").alias("k"), F.col("event_timestamp").alias("t"),
        F.struct(F.col("event_timestamp").alias("t"), F.col("occupancystate").alias("state")).alias("event"))
    asked = points.select(F.col(key).alias("k"), F.col(at).alias("t"), F.struct(*points.columns).alias("point"))
    rows = events.unionByName(asked, allowMissingColumns=True).withColumn(
        "bucket", F.floor(F.unix_micros("t") / F.lit(BUCKET_SECONDS * 1_000_000)))
    # Of rows at the same moment, events come first.
    until_now = (Window.partitionBy("k", "bucket").orderBy("t", F.col("point").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("event", F.last("event", ignorenulls=True).over(until_now)).where(F.col("point").isNotNull())
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    known = (rows.groupBy("k", "bucket").agg(F.max("event").alias("latest"))
             .select("k", "bucket", F.last("latest", ignorenulls=True).over(earlier).alias("before")))
    return found.join(known, ["k", "bucket"], "left").select(
        "point.*", F.when(F.col("event").isNotNull(), F.col("event.state")).otherwise(F.col("before.state")).alias("occupancystate"))
