"""How long users saw a state that newer, not yet loaded events had overtaken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.time import MICROS_PER_HOUR, parse_event_time, utc_wall_clock
from curbside.operators.clean import EVENT_KEY
from curbside.operators.spells import state_spells
from curbside.plans.analytics import OCCUPIED, VACANT

#: Minute of each hour at which the feed is loaded.
LOAD_MINUTE = 5


def _true_times(history: DataFrame, shift: int) -> DataFrame:
    """Per space and hour in which a spell begins or ends: ``taken`` and ``vacant``
    microseconds, and the state that lasts beyond the hour (``true``)."""
    hour, state = F.lit(MICROS_PER_HOUR), F.col("occupancystate")
    spells = state_spells(history).select("spaceid", "occupancystate", (F.unix_micros("started") - F.lit(shift)).alias("begin"),
                                          (F.unix_micros("ended") - F.lit(shift)).alias("end")).select(
        "*", F.floor(F.col("begin") / hour).alias("first"), F.floor((F.col("end") - 1) / hour).alias("last"))
    lasts = F.col("last").isNull() | (F.col("last") > F.col("first"))
    begun = F.least("end", (F.col("first") + 1) * hour) - F.col("begin")
    begin = F.struct(F.col("first").alias("load"), begun.alias("time"), F.when(lasts, state).alias("true"))
    end = F.struct(F.col("last").alias("load"), (F.col("end") - F.col("last") * hour).alias("time"), F.lit(None).cast("string").alias("true"))
    return spells.select("spaceid", "occupancystate", F.inline(
        F.when(F.col("last") > F.col("first"), F.array(begin, end)).otherwise(F.array(begin)))).select(
        "spaceid", "load", F.when(state == OCCUPIED, F.col("time")).otherwise(0).alias("taken"),
        F.when(state == VACANT, F.col("time")).otherwise(0).alias("vacant"), "true")


def stale_state_share(history: DataFrame, feed: DataFrame, load_minute: int = LOAD_MINUTE) -> DataFrame:
    """One row per hourly load: the time until the next load for which spaces were shown
    vacant, were shown vacant but taken, and were shown taken but vacant.

    Shown and true states meet in one row per space and hour in which one of them
    changes. Whole hours between changes are a running total over all spaces, so the
    work grows with the events and not with the hours that a state lasts.
    """
    shift = load_minute * 60_000_000
    landed = feed.select("spaceid", parse_event_time(F.col("eventtime")).alias("event_timestamp"),
                         utc_wall_clock(F.col("landed_at")).alias("landed")).dropna()
    # Loads are numbered by the hour they run in.
    load = F.ceil((F.unix_micros(F.min("landed")) - F.lit(shift)) / F.lit(MICROS_PER_HOUR)).cast("long")
    loaded = history.where(F.col("occupancystate").isNotNull()).join(landed.groupBy(*EVENT_KEY).agg(load.alias("load")), list(EVENT_KEY))
    event = F.struct("event_timestamp", F.col("occupancystate").alias("state"))
    changes = loaded.select("spaceid", "load", event.alias("event")).unionByName(_true_times(history, shift), allowMissingColumns=True) \
        .groupBy("spaceid", "load").agg(F.max("event").alias("event"), F.sum("taken").alias("taken"), F.sum("vacant").alias("vacant"),
                                        F.max("true").alias("true"))

    order = Window.partitionBy("spaceid").orderBy("load")
    true = F.last(F.when(F.col("taken").isNotNull(), F.struct("true")), ignorenulls=True).over(order)["true"]
    states = changes.select("load", "event", "taken", "vacant", F.max("event").over(order)["state"].alias("shown"), true.alias("true"), "spaceid")
    shown_vacant, shown_taken = F.col("shown").eqNullSafe(VACANT), F.col("shown").eqNullSafe(OCCUPIED)
    # Spaces that count for a whole hour from this one on, and what this hour itself has less or more.
    whole = {"vacant_time": shown_vacant, "taken_time": shown_vacant & F.col("true").eqNullSafe(OCCUPIED),
             "missed_time": shown_taken & F.col("true").eqNullSafe(VACANT)}
    part = {"taken_time": F.when(shown_vacant, F.col("taken")), "missed_time": F.when(shown_taken, F.col("vacant"))}
    states = states.withColumns({name: on.cast("long") for name, on in whole.items()} | {f"{name}_part": time for name, time in part.items()})
    hour = F.lit(MICROS_PER_HOUR)
    per_load = states.select("load", F.col("event").isNotNull().alias("loads"), *[
        (F.col(name) - F.coalesce(F.lag(name).over(order), F.lit(0))).alias(name) for name in whole], *[
        F.when(F.col("taken").isNotNull(), F.coalesce(f"{name}_part", F.lit(0)) - F.col(name) * hour).otherwise(0).alias(f"{name}_part") for name in part]
    ).groupBy("load").agg(F.max("loads").alias("loads"), *[F.sum(c).alias(c) for c in [*whole, *[f"{name}_part" for name in part]]])

    by_load = Window.orderBy("load")  # one row per hour
    all_loads = by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = per_load.select(
        "load", *[F.sum(name).over(by_load).alias(name) for name in whole], *[f"{name}_part" for name in part], F.lead("load").over(by_load).alias("next"),
        F.min(F.when(F.col("loads"), F.col("load"))).over(all_loads).alias("first"), F.max(F.when(F.col("loads"), F.col("load"))).over(all_loads).alias("last"))
    hours = totals.where((F.col("load") <= F.col("last")) & (F.coalesce("next", F.col("load") + 1) > F.col("first"))).withColumn(
        "hour", F.explode(F.sequence(F.greatest("load", "first"), F.least(F.coalesce(F.col("next") - 1, F.col("load")), "last"))))

    def seconds(name: str) -> Column:
        own = F.when(F.col("hour") == F.col("load"), F.col(f"{name}_part")).otherwise(0) if name in part else F.lit(0)
        return (F.col(name) * hour + own) / F.lit(1_000_000.0)

    return hours.select(F.timestamp_micros(F.col("hour") * hour + F.lit(shift)).alias("loaded_at"), seconds("vacant_time").alias("vacant_seconds"),
                        seconds("taken_time").alias("taken_seconds"), seconds("missed_time").alias("missed_seconds")).withColumn(
        "taken_share", F.try_divide("taken_seconds", F.nullif("vacant_seconds", F.lit(0.0))))
