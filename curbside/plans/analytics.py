"""Occupancy analytics over the history: spells, time-weighted occupancy,
dwell, turnover, utilisation, rollups and current availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.time import (
    MICROS_PER_HOUR, utc_date, utc_hour_of_day, utc_iso_weekday,
)
from curbside.operators.quantiles import exact_median
from curbside.operators.spells import event_sequence, state_spells

VACANT, OCCUPIED = "VACANT", "OCCUPIED"


def _micros_to_seconds(micros):
    return micros / F.lit(1_000_000.0)


def history_end(history: DataFrame):
    """Latest event time of the whole history (a single value)."""
    return history.agg(F.max("event_timestamp")).first()[0]


def observed_spells(history: DataFrame, spells: DataFrame | None = None) -> DataFrame:
    """VACANT/OCCUPIED spells with open spells closed at the history's end:
    ``spaceid, occupancystate, started, until``."""
    spells = spells if spells is not None else state_spells(history)
    end = history_end(history)
    until = F.coalesce(F.col("ended"), F.lit(end).cast("timestamp")) if end is not None else F.col("ended")
    return (spells.where(F.col("occupancystate").isin(VACANT, OCCUPIED))
            .select("spaceid", "occupancystate", "started", until.alias("until"))
            .where(F.col("until").isNotNull()))


def occupancy_by_blockface_hour(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Occupied share of observed meter time per blockface and UTC hour.

    Times are summed per space only for the hours in which a spell begins or ends. In
    the hours between, the space counts as a whole hour in a running total of its
    blockface, so the work grows with the spells and not with the hours they last.
    """
    hour, began, until = F.lit(MICROS_PER_HOUR), F.unix_micros("started"), F.unix_micros("until")
    spells = observed_spells(history).where(F.col("until") > F.col("started")).select(
        "spaceid", (F.col("occupancystate") == OCCUPIED).cast("long").alias("taken"), began.alias("began"), until.alias("until"),
        F.floor(began / hour).alias("first"), F.floor((until - 1) / hour).alias("last"))
    # ``whole``: from the hour after the first until the one before the last, one more space is there all the time.
    whole = (F.col("last") > F.col("first") + 1).cast("long")
    begin = F.struct(F.col("first").alias("hour"), (F.least("until", (F.col("first") + 1) * hour) - F.col("began")).alias("time"),
                     whole.alias("begin"), F.lit(0).cast("long").alias("end"))
    end = F.struct(F.col("last").alias("hour"), (F.col("until") - F.col("last") * hour).alias("time"),
                   F.lit(0).cast("long").alias("begin"), whole.alias("end"))
    pieces = spells.select("spaceid", "taken", F.inline(F.when(F.col("last") > F.col("first"), F.array(begin, end)).otherwise(F.array(begin))))
    sums = [x for c in ("time", "begin", "end") for x in (F.sum(c).alias(c), F.sum(F.col(c) * F.col("taken")).alias(f"taken_{c}"))]
    per_space = pieces.groupBy("spaceid", "hour").agg(*sums)
    inv = inventory.where(F.col("blockface").isNotNull()).select("spaceid", "blockface")
    changes = per_space.join(inv, "spaceid").groupBy("blockface", "hour").agg(
        F.count(F.lit(1)).alias("spaces"), *[F.sum(c).alias(c) for c in per_space.columns[2:]])

    order = Window.partitionBy("blockface").orderBy("hour")
    after = changes.select("*", F.sum(F.col("begin") - F.col("end")).over(order).alias("on"),
                           F.sum(F.col("taken_begin") - F.col("taken_end")).over(order).alias("taken_on"), F.lead("hour").over(order).alias("next"))
    hours = after.withColumn("h", F.explode(F.sequence("hour", F.when(F.col("on") > 0, F.col("next") - 1).otherwise(F.col("hour")))))
    own = F.col("h") == F.col("hour")

    def total(change: str, on: str, begin: str, unit: Column) -> Column:
        return F.when(own, F.col(change) + (F.col(on) - F.col(begin)) * unit).otherwise(F.col(on) * unit)

    return hours.select(
        "blockface", F.timestamp_micros(F.col("h") * hour).alias("hour_start"),
        _micros_to_seconds(total("time", "on", "begin", hour)).alias("observed_seconds"),
        _micros_to_seconds(total("taken_time", "taken_on", "taken_begin", hour)).alias("occupied_seconds"),
        total("spaces", "on", "begin", F.lit(1)).alias("spaces")).select(
        "blockface", "hour_start", "observed_seconds", "occupied_seconds",
        (F.col("occupied_seconds") / F.col("observed_seconds")).alias("occupancy_rate"), "spaces")


def hour_of_week_profile(by_hour: DataFrame) -> DataFrame:
    """Typical occupancy per blockface, ISO weekday and hour (UTC)."""
    g = by_hour.select("blockface", utc_iso_weekday(F.col("hour_start")).alias("dow"),
                       utc_hour_of_day(F.col("hour_start")).alias("hour"),
                       "occupied_seconds", "observed_seconds")
    return g.groupBy("blockface", "dow", "hour").agg(
        (F.sum("occupied_seconds") / F.sum("observed_seconds")).alias("occupancy_rate"),
        F.count(F.lit(1)).alias("hours_observed"))


def closed_stays(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Closed OCCUPIED spells on a known blockface: ``blockface, duration_seconds``."""
    sp = state_spells(history).where((F.col("occupancystate") == OCCUPIED) & F.col("ended").isNotNull())
    inv = inventory.where(F.col("blockface").isNotNull()).select("spaceid", "blockface")
    return sp.join(inv, "spaceid").select("blockface", "duration_seconds")


def dwell_time_stats(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stays, mean, exact median and max occupied dwell per blockface."""
    stays = closed_stays(history, inventory)
    basic = stays.groupBy("blockface").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("duration_seconds").alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"))
    med = exact_median(stays, "blockface", "duration_seconds").select(
        "blockface", F.col("median").alias("median_seconds"))
    return basic.join(med, "blockface").select("blockface", "stays", "mean_seconds", "median_seconds",
                                               "max_seconds")


def approx_dwell_quantiles(history: DataFrame, inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 occupied dwell per blockface from a mergeable quantile
    sketch (rank error about ``stays / accuracy``); ``stays`` is exact."""
    stays = closed_stays(history, inventory)
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (stays.groupBy("blockface").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("blockface", "stays", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def turnover_by_blockface_day(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Arrivals (VACANT to OCCUPIED changes) per blockface and UTC day, per meter."""
    seq = event_sequence(history)
    arrivals = seq.where((F.col("occupancystate") == OCCUPIED) & (F.col("prev_state") == VACANT))
    inv = inventory.where(F.col("blockface").isNotNull()).select("spaceid", "blockface")
    meters = inv.groupBy("blockface").agg(F.count(F.lit(1)).alias("meters"))
    per_day = (arrivals.join(inv, "spaceid")
               .groupBy("blockface", utc_date(F.col("event_timestamp")).alias("day"))
               .agg(F.count(F.lit(1)).alias("arrivals")))
    return per_day.join(meters, "blockface").select(
        "blockface", "day", "arrivals", "meters", (F.col("arrivals") / F.col("meters")).alias("turnover"))


def space_utilization(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Occupied share of each space's observed time over the whole history."""
    sp = observed_spells(history)
    secs = _micros_to_seconds(F.unix_micros("until") - F.unix_micros("started"))
    per = sp.groupBy("spaceid").agg(
        F.sum(secs).alias("observed_seconds"),
        F.sum(F.when(F.col("occupancystate") == OCCUPIED, secs).otherwise(F.lit(0.0))).alias("occupied_seconds"))
    per = per.where(F.col("observed_seconds") > 0)
    inv = inventory.where(F.col("spaceid").isNotNull()).select("spaceid", "blockface")
    return per.join(inv, "spaceid", "left").select(
        "spaceid", "blockface", "observed_seconds", "occupied_seconds",
        (F.col("occupied_seconds") / F.col("observed_seconds")).alias("utilization"))


def meter_rate_compliance(history: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Per meter with a posted time limit: its closed stays, those beyond the
    limit, and the share of occupied time that lies beyond it.

    Limits read like ``2HR`` or ``30 min``; other texts are none. Of several
    inventory rows of a meter the longest limit counts."""
    text = F.regexp_replace("timelimit", r"(?U)\s+", "")
    number = F.regexp_extract(text, r"(?i)^0*([1-9][0-9]{0,11})(HR|MIN)$", 1).try_cast("long")
    limits = raw_inventory.select("spaceid", (number * F.when(text.rlike("(?i)HR$"), 3600).otherwise(60)).alias("limit_seconds")) \
        .groupBy("spaceid").agg(F.max("limit_seconds").alias("limit_seconds")).where(F.col("limit_seconds").isNotNull())
    stays = state_spells(history).where((F.col("occupancystate") == OCCUPIED) & F.col("ended").isNotNull())
    over = F.greatest(F.col("duration_seconds") - F.col("limit_seconds"), F.lit(0))
    return (stays.join(limits, "spaceid").groupBy("spaceid", "limit_seconds").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(over > 0).alias("overstays"),
        F.sum("duration_seconds").alias("occupied_seconds"), F.sum(over).alias("over_limit_seconds"))
        .where(F.col("occupied_seconds") > 0)
        .withColumn("over_limit_share", F.col("over_limit_seconds") / F.col("occupied_seconds")))


def occupancy_trend_by_blockface(by_hour: DataFrame) -> DataFrame:
    """Occupied share of observed time per blockface and UTC day, and its change
    against the same weekday one week earlier (NULL if that day has no row)."""
    days = by_hour.groupBy("blockface", utc_date(F.col("hour_start")).alias("day")).agg(
        F.sum("observed_seconds").alias("observed_seconds"), F.sum("occupied_seconds").alias("occupied_seconds"))
    week_before = Window.partitionBy("blockface").orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    return (days.withColumn("occupancy_rate", F.col("occupied_seconds") / F.col("observed_seconds"))
            .withColumn("previous_rate", F.max("occupancy_rate").over(week_before))
            .withColumn("rate_change", F.col("occupancy_rate") - F.col("previous_rate")))


def flapping_sensors(history: DataFrame, min_short: int = 20, short_seconds: int = 60) -> DataFrame:
    """Spaces and UTC days with at least ``min_short`` closed spells shorter
    than ``short_seconds``."""
    sp = state_spells(history).where(F.col("ended").isNotNull())
    short = (F.unix_micros("ended") - F.unix_micros("started")) < F.lit(short_seconds * 1_000_000)
    per = sp.groupBy("spaceid", utc_date(F.col("started")).alias("day")).agg(
        F.count(F.when(short, F.lit(1))).alias("short_spells"), F.count(F.lit(1)).alias("spells"))
    return per.where(F.col("short_spells") >= min_short)


def occupancy_rollup(enriched: DataFrame) -> DataFrame:
    """Event counts by state at three levels -- (day, blockface), day, total --
    from one grouping-sets aggregate."""
    df = enriched.where(F.col("event_timestamp").isNotNull()).select(
        utc_date(F.col("event_timestamp")).alias("day"), "blockface", "spaceid", "occupancystate")
    agg = df.rollup("day", "blockface").agg(
        F.grouping_id().alias("g"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("occupancystate") == VACANT, F.lit(1))).alias("vacant"),
        F.count(F.when(F.col("occupancystate") == OCCUPIED, F.lit(1))).alias("occupied"),
        F.countDistinct("spaceid").alias("spaces"))
    level = F.when(F.col("g") == 0, "detail").when(F.col("g") == 1, "day").otherwise("total")
    return agg.select(level.alias("level"), "day", "blockface", "events", "vacant", "occupied", "spaces")


def street_availability(current: DataFrame) -> DataFrame:
    """Spaces reporting, currently vacant and occupied, per blockface."""
    return (current.where(F.col("blockface").isNotNull()).groupBy("blockface").agg(
        F.count(F.lit(1)).alias("spaces"),
        F.count(F.when(F.col("occupancystate") == VACANT, F.lit(1))).alias("vacant"),
        F.count(F.when(F.col("occupancystate") == OCCUPIED, F.lit(1))).alias("occupied"),
        F.max("event_timestamp").alias("last_event"))
        .select("blockface", "spaces", "vacant", "occupied",
                (F.col("vacant") / F.col("spaces")).alias("vacant_share"), "last_event"))


def vacancy_heatmap(current: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Reporting and currently vacant spaces per fixed lat/lng grid cell."""
    d = F.lit(cell_degrees)
    cells = current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.floor(F.col("latitude") / d).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / d).cast("int").alias("cell_lng"), "occupancystate")
    return cells.groupBy("cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("spaces"),
        F.count(F.when(F.col("occupancystate") == VACANT, F.lit(1))).alias("vacant")).select(
        "cell_lat", "cell_lng", "spaces", "vacant",
        ((F.col("cell_lat") + 0.5) * d).alias("center_lat"), ((F.col("cell_lng") + 0.5) * d).alias("center_lng"))


def busiest_sensors(history: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` spaces by history rows (ties by spaceid)."""
    counts = history.where(F.col("spaceid").isNotNull()).groupBy("spaceid").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("spaceid")).limit(int(k))
    # k rows at most: ranking them needs no shuffle of the data.
    w = Window.orderBy(F.col("events").desc(), F.col("spaceid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "spaceid", "events")


def approx_distinct_spaces(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct reporting spaces per blockface and UTC day with a
    HyperLogLog++ sketch; the estimate is clipped to ``[1, rows]``.

    Each space is counted once per day first, and each task gets whole groups: it
    holds sketches of its own groups only, not one of every group it has a row of.
    """
    df = enriched.where(F.col("spaceid").isNotNull() & F.col("blockface").isNotNull()
                        & F.col("event_timestamp").isNotNull())
    spaces = df.groupBy("blockface", utc_date(F.col("event_timestamp")).alias("day"), "spaceid").agg(F.count(F.lit(1)).alias("rows"))
    agg = spaces.repartition("blockface", "day").groupBy("blockface", "day").agg(
        F.approx_count_distinct("spaceid", rsd).alias("e"), F.sum("rows").alias("n"))
    est = F.least(F.greatest(F.col("e"), F.lit(1)), F.col("n")).cast("long")
    return agg.select("blockface", "day", est.alias("spaces_estimate"))


def approx_heavy_sensors(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Spaces delivering at least ``share`` of all non-NULL-spaceid feed rows.

    Counts are combinable per-partition aggregates, so the result is exact
    (zero count error); heavy candidates are those at or above ``share * N``.
    """
    rows = feed.where(F.col("spaceid").isNotNull()).select("spaceid")
    counts = rows.groupBy("spaceid").agg(F.count(F.lit(1)).alias("est_rows"))
    total = rows.count()
    return counts.where(F.col("est_rows") >= F.lit(share * total))
