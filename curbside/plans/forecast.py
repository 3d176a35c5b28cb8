"""Vacancy forecast per blockface and hour ahead.

The model is an hour-of-week profile learned with Spark aggregates: for each
blockface, weekday and hour, the time-weighted vacant share of observed meter
time, shrunk towards the blockface's overall share (itself shrunk towards the
city-wide share) in proportion to how little time was observed. Sparse
blockfaces therefore fall back smoothly instead of swinging on a few spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.time import MICROS_PER_HOUR, utc_hour_of_day, utc_iso_weekday
from curbside.operators.latest import latest_per_key

HOUR_SECONDS = 3600.0
# Shrinkage strength, in meter-hours of pseudo-observations.
CELL_PRIOR_HOURS = 2000.0
BLOCKFACE_PRIOR_HOURS = 5000.0
# How fast the current state stops predicting the future, in hours.
PERSISTENCE_HOURS = 6.0


def hour_of_week_sums(by_hour: DataFrame) -> DataFrame:
    """Vacant and observed seconds per blockface, weekday and hour, from
    ``occupancy_by_blockface_hour`` rows: all that the forecast learns from them."""
    return by_hour.groupBy("blockface", utc_iso_weekday(F.col("hour_start")).alias("dow"), utc_hour_of_day(F.col("hour_start")).alias("hour")).agg(
        F.sum(F.col("observed_seconds") - F.col("occupied_seconds")).alias("vac"), F.sum("observed_seconds").alias("obs"),
        F.count(F.lit(1)).alias("support_hours"), F.max("hour_start").alias("last_hour"))


def vacancy_profile(sums: DataFrame, cell_prior_hours: float | None = None,
                    blockface_prior_hours: float | None = None):
    """Fit the profile from ``hour_of_week_sums``, which are read several times.

    Returns ``(cells, blockfaces, city)``: per (blockface, dow, hour)
    estimates, per-blockface fallbacks, and the city-wide vacant share.
    The priors are pseudo-observations in meter-hours."""
    cell_prior_hours = CELL_PRIOR_HOURS if cell_prior_hours is None else cell_prior_hours
    blockface_prior_hours = BLOCKFACE_PRIOR_HOURS if blockface_prior_hours is None else blockface_prior_hours
    city = sums.agg(F.sum("vac") / F.sum("obs")).first()[0]
    city = 0.5 if city is None else float(city)
    b_w = blockface_prior_hours * HOUR_SECONDS
    blockfaces = sums.groupBy("blockface").agg(F.sum("vac").alias("v"), F.sum("obs").alias("o")).select(
        "blockface", ((F.col("v") + F.lit(b_w * city)) / (F.col("o") + F.lit(b_w))).alias("p_blockface"))
    c_w = cell_prior_hours * HOUR_SECONDS
    cells = sums.join(blockfaces, "blockface") \
        .select("blockface", "dow", "hour", "support_hours",
                ((F.col("vac") + F.lit(c_w) * F.col("p_blockface")) / (F.col("obs") + F.lit(c_w))).alias("p_cell"))
    return cells, blockfaces, city


def predict(cells: DataFrame, blockfaces: DataFrame, targets: DataFrame) -> DataFrame:
    """Vacancy chance for ``targets`` (``blockface, target_hour``)."""
    t = targets.withColumn("dow", utc_iso_weekday(F.col("target_hour"))) \
        .withColumn("hour", utc_hour_of_day(F.col("target_hour")))
    return t.join(blockfaces, "blockface").join(cells, ["blockface", "dow", "hour"], "left").select(
        *targets.columns, F.coalesce("p_cell", "p_blockface").alias("p_vacant"),
        F.coalesce("support_hours", F.lit(0)).cast("long").alias("support_hours"))


def current_vacant_share(history: DataFrame, inventory: DataFrame, at=None) -> DataFrame:
    """``blockface, p_now``: share of a blockface's spaces whose latest
    VACANT/OCCUPIED event (at or before ``at`` when given) is VACANT."""
    h = history.where(F.col("event_timestamp").isNotNull()
                      & F.col("occupancystate").isin("VACANT", "OCCUPIED"))
    if at is not None:
        h = h.where(F.col("event_timestamp") <= F.lit(at))
    latest = latest_per_key(h.select("spaceid", "event_timestamp", "occupancystate"), "spaceid", "event_timestamp")
    inv = inventory.where(F.col("blockface").isNotNull()).select("spaceid", "blockface")
    return latest.join(inv, "spaceid").groupBy("blockface").agg(
        F.avg((F.col("occupancystate") == "VACANT").cast("double")).alias("p_now"))


def _blend(pred: DataFrame, now: DataFrame, persistence_hours: float) -> DataFrame:
    w = F.exp(-F.col("hours_ahead") / F.lit(float(persistence_hours)))
    blended = F.when(F.col("p_now").isNull(), F.col("p_vacant")) \
        .otherwise(w * F.col("p_now") + (1 - w) * F.col("p_vacant"))
    return pred.join(now, "blockface", "left").withColumn("p_vacant", blended).drop("p_now")


def forecast_vacancy(by_hour: DataFrame, history: DataFrame, inventory: DataFrame, horizon_hours: int = 24,
                     persistence_hours: float = PERSISTENCE_HOURS) -> DataFrame:
    """``blockface, hours_ahead, target_hour, p_vacant, support_hours`` for the
    ``horizon_hours`` hours after the last observed hour: the current vacant
    share, fading with the hours ahead into the learned profile."""
    sums = hour_of_week_sums(by_hour).checkpoint()  # else the whole history is read anew for each use
    cells, blockfaces, _ = vacancy_profile(sums)
    last = sums.agg(F.max("last_hour")).first()[0]
    cols = ["blockface", "hours_ahead", "target_hour", "p_vacant", "support_hours"]
    if last is None:
        return by_hour.sparkSession.createDataFrame(
            [], "blockface string, hours_ahead int, target_hour timestamp, p_vacant double, support_hours bigint")
    base = F.unix_micros(F.lit(last).cast("timestamp"))
    targets = blockfaces.select(
        "blockface", F.explode(F.sequence(F.lit(1), F.lit(int(horizon_hours)))).alias("hours_ahead")) \
        .withColumn("target_hour", F.timestamp_micros(base + F.col("hours_ahead") * F.lit(MICROS_PER_HOUR)))
    pred = _blend(predict(cells, blockfaces, targets), current_vacant_share(history, inventory), persistence_hours)
    return pred.select(F.col("blockface"), F.col("hours_ahead").cast("int").alias("hours_ahead"),
                       *cols[2:])


def holdout_error(by_hour: DataFrame, history: DataFrame, inventory: DataFrame, cutoff,
                  horizon_hours: int = 24, persistence_hours: float = PERSISTENCE_HOURS) -> DataFrame:
    """Weighted mean absolute error over the ``horizon_hours`` after
    ``cutoff`` of the forecast (trained only on data before ``cutoff``) and
    of the constant city-wide vacant share."""
    train = by_hour.where(F.col("hour_start") < F.lit(cutoff))
    end = F.timestamp_micros(F.unix_micros(F.lit(cutoff)) + F.lit(horizon_hours * MICROS_PER_HOUR))
    test = by_hour.where((F.col("hour_start") >= F.lit(cutoff)) & (F.col("hour_start") < end))
    cells, blockfaces, city = vacancy_profile(hour_of_week_sums(train).checkpoint())
    actual = test.select(
        "blockface", F.col("hour_start").alias("target_hour"),
        (F.floor((F.unix_micros("hour_start") - F.unix_micros(F.lit(cutoff))) / F.lit(MICROS_PER_HOUR)) + 1)
        .alias("hours_ahead"),
        (1 - F.col("occupancy_rate")).alias("actual"), F.col("observed_seconds").alias("w"))
    now = current_vacant_share(history.where(F.col("event_timestamp") < F.lit(cutoff)), inventory)
    pred = _blend(predict(cells, blockfaces, actual), now, persistence_hours)
    return pred.agg(
        (F.sum(F.abs(F.col("p_vacant") - F.col("actual")) * F.col("w")) / F.sum("w")).alias("model_mae"),
        (F.sum(F.abs(F.lit(city) - F.col("actual")) * F.col("w")) / F.sum("w")).alias("baseline_mae"),
        F.count(F.lit(1)).alias("hours"))
