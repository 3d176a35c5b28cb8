"""State spells (maximal runs of one state) per space, skew-safe.

Nearly all spaces have few events, and a window over each gives their spells in
one shuffle. That form sorts a whole space's history in one task, though, and one
chattering sensor can hold a third of all rows. The sequence of such busy spaces is
therefore cut into time buckets:

1. ``lag``/``lead`` run inside ``(space, bucket)`` windows, whose size is
   bounded by the sensor's event rate times the bucket width;
2. a per-``(space, bucket)`` summary (first/last state and time, last state
   change) is small -- bounded by the time span, not by the event count -- and
   a window over it carries state across bucket boundaries;
3. the summary joins back onto the events, which then know their previous
   state, next event time and the start of the spell they belong to;
4. spells are a plain aggregate on ``(space, spell start)``.

Every step is a native window, join or combinable aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.time import seconds_between

DEFAULT_BUCKET_SECONDS = 3600
#: Spaces with more events than this are cut into time buckets.
BUSY_EVENTS = 100_000


def event_sequence(events: DataFrame, key: str = "spaceid", ts: str = "event_timestamp",
                   state: str = "occupancystate", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per event: ``prev_state`` (state of the key's previous event), ``next_ts``
    (time of its next event) and ``spell_start`` (time of the first event of
    the spell holding it). Rows need non-NULL key, time and state; times must
    be unique per key (as in the occupancy history)."""
    width = int(bucket_seconds) * 1_000_000
    ev = (events.select(F.col(key).alias("k"), F.col(ts).alias("ts"), F.col(state).alias("st"))
          .where(F.col("k").isNotNull() & F.col("ts").isNotNull() & F.col("st").isNotNull())
          .withColumn("b", F.floor(F.unix_micros("ts") / F.lit(width)).cast("long")))
    wb = Window.partitionBy("k", "b").orderBy("ts")
    ev = (ev.withColumn("prev_local", F.lag("st").over(wb))
          .withColumn("next_local", F.lead("ts").over(wb))
          .withColumn("rn", F.row_number().over(wb)))
    internal_start = F.when(F.col("prev_local").isNotNull() & (F.col("prev_local") != F.col("st")), F.col("ts"))
    summary = ev.groupBy("k", "b").agg(
        F.min("ts").alias("first_ts"),
        F.min_by("st", "ts").alias("first_st"),
        F.max_by("st", "ts").alias("last_st"),
        F.max(internal_start).alias("last_internal_start"),
    )
    ws = Window.partitionBy("k").orderBy("b")
    summary = (summary
               .withColumn("prev_bucket_st", F.lag("last_st").over(ws))
               .withColumn("next_bucket_ts", F.lead("first_ts").over(ws)))
    first_is_start = F.col("prev_bucket_st").isNull() | (F.col("prev_bucket_st") != F.col("first_st"))
    summary = summary.withColumn(
        "bucket_last_start", F.coalesce(F.col("last_internal_start"), F.when(first_is_start, F.col("first_ts"))))
    summary = summary.withColumn(
        "carry_start", F.max("bucket_last_start").over(ws.rowsBetween(Window.unboundedPreceding, -1)))
    joined = ev.join(summary.select("k", "b", "prev_bucket_st", "next_bucket_ts", "carry_start"), ["k", "b"])
    prev = F.when(F.col("rn") == 1, F.col("prev_bucket_st")).otherwise(F.col("prev_local"))
    joined = (joined.withColumn("prev_state", prev)
              .withColumn("next_ts", F.coalesce(F.col("next_local"), F.col("next_bucket_ts"))))
    is_start = F.col("prev_state").isNull() | (F.col("prev_state") != F.col("st"))
    running = F.max(F.when(is_start, F.col("ts"))).over(wb.rowsBetween(Window.unboundedPreceding, 0))
    joined = joined.withColumn("spell_start", F.coalesce(running, F.col("carry_start")))
    return joined.select(F.col("k").alias(key), F.col("ts").alias(ts), F.col("st").alias(state),
                         "prev_state", "next_ts", "spell_start")


def _spells_in_buckets(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """``spaceid, occupancystate, started, ended, events`` of busy spaces."""
    seq = event_sequence(events, bucket_seconds=bucket_seconds)
    last = F.max(F.struct(F.col("event_timestamp").alias("t"), F.col("next_ts").alias("n"))).alias("last")
    return seq.groupBy("spaceid", "spell_start").agg(
        F.min("occupancystate").alias("occupancystate"), F.count(F.lit(1)).alias("events"), last).select(
        "spaceid", "occupancystate", F.col("spell_start").alias("started"), F.col("last.n").alias("ended"), "events")


def _spells_in_order(events: DataFrame) -> DataFrame:
    """The same of spaces whose events fit into one task: a spell begins where the state
    changes, and lasts until the next one begins."""
    space = Window.partitionBy("spaceid")
    order = space.orderBy("event_timestamp")
    numbered = events.select("*", F.lag("occupancystate").over(order).alias("before"), F.row_number().over(order).alias("n"),
                             F.count(F.lit(1)).over(space).alias("all"))
    starts = numbered.where(F.col("before").isNull() | (F.col("before") != F.col("occupancystate")))
    return starts.select("spaceid", "occupancystate", F.col("event_timestamp").alias("started"),
                         F.lead("event_timestamp").over(order).alias("ended"),
                         (F.coalesce(F.lead("n").over(order), F.col("all") + 1) - F.col("n")).alias("events"))


def state_spells(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """Spells of the occupancy history: ``spaceid, occupancystate, started,
    ended, events, duration_seconds``. ``ended`` is the time of the next
    event with a different state, NULL for a space's last spell."""
    events = events.select("spaceid", "event_timestamp", "occupancystate").dropna()
    # At most one in ``busy_events`` rows, so they can be sent to every task.
    busy = F.broadcast(events.groupBy("spaceid").count().where(F.col("count") > busy_events).select("spaceid"))
    spells = _spells_in_order(events.join(busy, "spaceid", "left_anti")).unionByName(
        _spells_in_buckets(events.join(busy, "spaceid", "left_semi"), bucket_seconds))
    return spells.withColumn("duration_seconds", seconds_between(F.col("started"), F.col("ended")))
