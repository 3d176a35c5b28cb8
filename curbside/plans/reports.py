"""Feed and inventory health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.geo import haversine_m
from curbside.functions.text import collapse_space, decimal_to_double, trim_space
from curbside.functions.time import MICROS_PER_HOUR, parse_event_time, seconds_between, utc_date, utc_instant
from curbside.operators.quantiles import exact_median

POLLER_PATTERN = r"(poller-[^/]+)/"


def poller_of(batch_file) -> F.Column:
    """The poller folder named in a landed file path (``poller-003``)."""
    return F.nullif(F.regexp_extract(batch_file, POLLER_PATTERN, 1), F.lit(""))


def batch_manifest(feed: DataFrame) -> DataFrame:
    """Per landed batch: landing time, rows, distinct spaces, unparseable
    times and the event-time range."""
    ts = parse_event_time(F.col("eventtime"))
    return feed.groupBy("batch_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("spaceid").alias("spaces"),
        F.count(F.when(ts.isNull(), F.lit(1))).alias("bad_times"),
        F.min(ts).alias("min_event"), F.max(ts).alias("max_event"))


def feed_duplicate_report(feed: DataFrame) -> DataFrame:
    """Repeated delivery per landing day: exact repeat rows, repeated events
    and keys with conflicting states. All counts are nested aggregates on
    the (day, row) and (day, key) grain, so no group is ever collected."""
    df = feed.withColumn("landing_day", F.to_date("landed_at")) \
        .withColumn("event_timestamp", parse_event_time(F.col("eventtime")))
    cols = ["spaceid", "occupancystate", "eventtime", "batch_file", "landed_at"]
    exact = df.groupBy("landing_day", *cols).agg(F.count(F.lit(1)).alias("c")) \
        .groupBy("landing_day").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    keys = df.groupBy("landing_day", "spaceid", "event_timestamp").agg(
        F.countDistinct("occupancystate").alias("states")) \
        .groupBy("landing_day").agg(
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when((F.col("states") > 1) & F.col("spaceid").isNotNull()
                           & F.col("event_timestamp").isNotNull(), F.lit(1))).alias("conflicting_keys"))
    return exact.join(keys, "landing_day").select(
        "landing_day", "rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("rows") - F.col("distinct_keys")).alias("repeated_events"), "conflicting_keys")


def late_event_report(feed: DataFrame, late_seconds: int = 7200, very_late_seconds: int = 86400) -> DataFrame:
    """Lateness of delivery per UTC event day."""
    ts = parse_event_time(F.col("eventtime"))
    df = feed.select(ts.alias("ts"), utc_landing("landed_at").alias("landed")).where(F.col("ts").isNotNull())
    lag = seconds_between(F.col("ts"), F.col("landed"))
    return df.groupBy(utc_date(F.col("ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag > late_seconds, F.lit(1))).alias("late"),
        F.count(F.when(lag > very_late_seconds, F.lit(1))).alias("very_late"),
        F.count(F.when(lag < 0, F.lit(1))).alias("early"),
        F.max(lag).alias("max_lag_seconds"))


def utc_landing(col: str) -> F.Column:
    """A UTC wall-clock landing time (timestamp without zone) as an instant."""
    return F.to_timestamp(F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("Z")),
                          "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def inventory_quality(raw_inventory: DataFrame) -> DataFrame:
    """One-row profile of the raw inventory snapshot's defects.

    Rows are first counted per distinct row (exact repeats), then per spaceid
    (repeated spaces), then totalled -- three combinable aggregates in a chain.
    """
    lat = decimal_to_double(F.col("latlng.latitude"))
    lng = decimal_to_double(F.col("latlng.longitude"))
    cols = raw_inventory.columns
    per_row = raw_inventory.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    flagged = per_row.select(
        "spaceid", "c",
        F.when(lat.isNull() | lng.isNull(), c).otherwise(0).alias("no_loc"),
        F.when((lat == 0) & (lng == 0), c).otherwise(0).alias("zero"),
        F.when((lat < -90) | (lat > 90) | (lng < -180) | (lng > 180), c).otherwise(0).alias("oor"),
        F.when(F.col("blockface").isNull() | (trim_space(F.col("blockface")) == ""), c).otherwise(0).alias("nobf"))
    per_space = flagged.groupBy("spaceid").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("no_loc").alias("no_loc"),
        F.sum("zero").alias("zero"), F.sum("oor").alias("oor"), F.sum("nobf").alias("nobf"))
    known = F.col("spaceid").isNotNull()
    total = per_space.agg(
        F.sum("n").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.when(known, F.lit(1))).alias("distinct_spaces"),
        F.count(F.when(known & (F.col("n") > 1), F.lit(1))).alias("repeated_spaces"),
        F.sum("no_loc").alias("no_location"), F.sum("zero").alias("zero_location"),
        F.sum("oor").alias("out_of_range"), F.sum("nobf").alias("no_blockface"))
    z = F.lit(0)
    return total.select(
        F.coalesce("rows", z).cast("long").alias("rows"), "distinct_spaces", "repeated_spaces",
        (F.coalesce("rows", z) - F.coalesce("distinct_rows", z)).cast("long").alias("exact_repeats"),
        F.coalesce("no_location", z).cast("long").alias("no_location"),
        F.coalesce("zero_location", z).cast("long").alias("zero_location"),
        F.coalesce("out_of_range", z).cast("long").alias("out_of_range"),
        F.coalesce("no_blockface", z).cast("long").alias("no_blockface"))


def orphan_event_spaces(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Spaces with history but no inventory row (exact, case-sensitive id)."""
    per = history.where(F.col("spaceid").isNotNull()).groupBy("spaceid").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"))
    return per.join(inventory.select("spaceid"), "spaceid", "left_anti")


def misplaced_meters(inventory: DataFrame, max_meters: float = 1000.0, min_meters_per_blockface: int = 3) -> DataFrame:
    """Meters further than ``max_meters`` from the median point of their blockface."""
    m = inventory.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & F.col("blockface").isNotNull() & (trim_space(F.col("blockface")) != ""))
    mlat = exact_median(m, "blockface", "latitude").select("blockface", "n", F.col("median").alias("c_lat"))
    mlng = exact_median(m, "blockface", "longitude").select("blockface", F.col("median").alias("c_lng"))
    centre = mlat.join(mlng, "blockface").where(F.col("n") >= min_meters_per_blockface)
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lng"))
    return (m.join(centre, "blockface").withColumn("distance_meters", d)
            .where(F.col("distance_meters") > max_meters)
            .select("spaceid", "blockface", "latitude", "longitude", "distance_meters"))


def silent_sensors(history: DataFrame, inventory: DataFrame, as_of: str = "2026-03-31 00:00:00",
                   quiet_hours: int = 24) -> DataFrame:
    """Inventory meters with no event in the ``quiet_hours`` before ``as_of``."""
    end = utc_instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(quiet_hours * MICROS_PER_HOUR))
    before = history.where(F.col("event_timestamp") < end)
    per = before.groupBy("spaceid").agg(
        F.max("event_timestamp").alias("last_event"),
        F.count(F.when(F.col("event_timestamp") >= start, F.lit(1))).alias("recent"))
    inv = inventory.where(F.col("spaceid").isNotNull()).select("spaceid", "blockface")
    return (inv.join(per, "spaceid", "left")
            .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("spaceid", "blockface", "last_event"))


def feed_gaps(feed: DataFrame) -> DataFrame:
    """Hours between a poller's first and last landing in which it landed nothing."""
    df = feed.select(poller_of(F.col("batch_file")).alias("poller"),
                     F.date_trunc("hour", "landed_at").alias("hour_start"))
    landed = df.distinct()
    span = landed.groupBy("poller").agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"))
    expected = span.select("poller", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return expected.join(landed, ["poller", "hour_start"], "left_anti").select(
        "poller", F.col("hour_start").cast("timestamp_ntz").alias("hour_start"))


def blockface_directory(inventory: DataFrame) -> DataFrame:
    """Meters, located meters and centre point per blockface."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return inventory.where(F.col("blockface").isNotNull()).groupBy("blockface").agg(
        F.count(F.lit(1)).alias("meters"), F.count(F.when(located, F.lit(1))).alias("located"),
        F.avg(F.when(located, F.col("latitude"))).alias("center_lat"),
        F.avg(F.when(located, F.col("longitude"))).alias("center_lng"))


BLOCK_PATTERN = r"^([0-9]+) (.*)$"
PAREN_SUFFIX = r"(?U)\s*\([^()]*\)$"


def parse_blockface(inventory: DataFrame) -> DataFrame:
    """Hundred-block number and normalised street name of each blockface."""
    raw = inventory.where(F.col("blockface").isNotNull()).select("blockface").distinct()
    norm = F.upper(collapse_space(trim_space(F.col("blockface"))))
    has_block = norm.rlike(BLOCK_PATTERN)
    street = F.when(has_block, F.regexp_extract(norm, BLOCK_PATTERN, 2)).otherwise(norm)
    street = F.regexp_replace(street, PAREN_SUFFIX, "")
    number = F.when(has_block, F.regexp_extract(norm, BLOCK_PATTERN, 1).try_cast("int"))
    return raw.select("blockface", number.alias("block_number"), F.nullif(street, F.lit("")).alias("street"))


def latest_events(feed: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` events by parsed event time, as one poll returns them."""
    ts = parse_event_time(F.col("eventtime"))
    return (feed.withColumn("__ts", ts).where(F.col("__ts").isNotNull())
            .orderBy(F.col("__ts").desc(), F.col("spaceid").asc_nulls_last(),
                     F.col("occupancystate").asc_nulls_last(), F.col("eventtime").asc_nulls_last())
            .limit(int(n)).select("spaceid", "occupancystate", "eventtime"))


def inventory_extract(raw_inventory: DataFrame, cap: int | None = 50_000) -> DataFrame:
    """At most ``cap`` inventory rows in a fixed order (all rows when None)."""
    ordered = raw_inventory.orderBy(
        F.col("spaceid").asc_nulls_last(), F.col("blockface").asc_nulls_last(),
        F.col("latlng.latitude").asc_nulls_last(), F.col("latlng.longitude").asc_nulls_last())
    return ordered if cap is None else ordered.limit(int(cap))


def raw_batches(feed: DataFrame, as_of: str = "2026-04-06 00:00:00", retention_days: int = 30) -> DataFrame:
    """Landed batches with their retention verdict against ``as_of``."""
    cutoff = F.to_timestamp_ntz(F.lit(as_of)) - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    return feed.groupBy("batch_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")) \
        .withColumn("expired", F.col("landed_at") < cutoff)
