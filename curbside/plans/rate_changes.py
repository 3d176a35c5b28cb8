"""What changes of a meter's rate did to its occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.time import MICROS_PER_DAY, utc_date
from curbside.plans.analytics import OCCUPIED, observed_spells

#: Days compared on each side of a change.
SPAN = 7


def times_by_day(history: DataFrame) -> DataFrame:
    """``spaceid, day, occupied, observed``: microseconds of each space and UTC day."""
    spells = observed_spells(history).where(F.col("until") > F.col("started"))
    last = utc_date(F.timestamp_micros(F.unix_micros("until") - F.lit(1)))
    days = spells.withColumn("day", F.explode(F.sequence(utc_date(F.col("started")), last, F.expr("INTERVAL 1 DAY"))))
    begin = F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY)
    time = F.least(F.unix_micros("until"), begin + F.lit(MICROS_PER_DAY)) - F.greatest(F.unix_micros("started"), begin)
    return days.withColumn("time", time).groupBy("spaceid", "day").agg(
        F.sum(F.when(F.col("occupancystate") == OCCUPIED, F.col("time")).otherwise(0)).alias("occupied"), F.sum("time").alias("observed"))


def rate_changes(versions: DataFrame) -> DataFrame:
    """``spaceid, changed_on, old_rate, new_rate`` of meters whose rate changed from one pull to the next."""
    old = versions.select("spaceid", F.col("valid_to").alias("changed_on"), F.col("raterange").alias("old_rate"))
    new = versions.select("spaceid", F.col("valid_from").alias("changed_on"), F.col("raterange").alias("new_rate"))
    return old.join(new, ["spaceid", "changed_on"]).where(F.col("old_rate") != F.col("new_rate"))


def rate_change_effect(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Each rate change with the meter's occupancy in the week before and after, that of
    all meters which kept one rate, and the difference of the two differences.

    Times are summed per day first, so a change reads 14 small rows of its meter, and
    the meters without a change come down to one row a day.
    """
    times = times_by_day(history)
    changes = rate_changes(versions)
    steady = versions.groupBy("spaceid").agg(
        F.min("raterange").alias("low"), F.max("raterange").alias("high"), F.count_if(F.col("raterange").isNull()).alias("unknown")).where(
        "unknown = 0 AND low = high")
    controls = times.join(steady, "spaceid", "left_semi").groupBy("day").agg(
        F.sum("occupied").alias("occupied"), F.sum("observed").alias("observed"))

    def share(after: bool) -> Column:
        side = (F.col("day") >= F.col("changed_on")) == F.lit(after)
        return F.try_divide(F.sum(F.when(side, F.col("occupied"))), F.sum(F.when(side, F.col("observed"))))

    def around(rows: DataFrame, times: DataFrame, on: list[str], before: str, after: str) -> DataFrame:
        days = rows.withColumn("day", F.explode(F.sequence(F.date_sub("changed_on", SPAN), F.date_add("changed_on", SPAN - 1))))
        keys = rows.columns
        return days.join(times, [*on, "day"]).groupBy(*keys).agg(share(False).alias(before), share(True).alias(after))

    own = around(changes.select("spaceid", "changed_on"), times, ["spaceid"], "before", "after")
    others = around(changes.select("changed_on").distinct(), controls, [], "control_before", "control_after")
    effect = (F.col("after") - F.col("before")) - (F.col("control_after") - F.col("control_before"))
    return changes.join(own, ["spaceid", "changed_on"], "left").join(others, "changed_on", "left").select(
        "spaceid", "changed_on", "old_rate", "new_rate", "before", "after", "control_before", "control_after", effect.alias("effect"))
