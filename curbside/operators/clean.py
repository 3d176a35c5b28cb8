"""Cleaning and deduplication of the feed and the inventory.

Both deduplications are deterministic aggregates with a partial (map-side)
phase: a hot key -- one chattering sensor, one repeated meter -- is reduced
inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.text import decimal_to_double
from curbside.functions.time import parse_event_time

#: The time comes first: rows are sorted by this key, and numbers compare much faster than ids.
EVENT_KEY = ("event_timestamp", "spaceid")


def clean_events(feed: DataFrame, time_col: str = "eventtime",
                 landed_col: str | None = "landed_at") -> DataFrame:
    """Parse event times and keep the history columns.

    Output: ``spaceid, occupancystate, event_timestamp`` and, when the feed
    carries a landing time, ``landing_hour`` (the poll hour that delivered
    the row), which decides between copies of one event. Rows with a bad
    time are kept with a NULL timestamp; ids and states are not altered.
    """
    cols = [F.col("spaceid"), F.col("occupancystate"),
            parse_event_time(F.col(time_col)).alias("event_timestamp")]
    if landed_col is not None:
        cols.append(F.date_trunc("hour", F.col(landed_col)).alias("landing_hour"))
    return feed.select(*cols)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``(spaceid, event_timestamp)``, NULL equal to NULL.

    The earliest landing hour that delivered a key fixes its row; within that
    hour the smallest non-NULL state wins (``OCCUPIED`` over ``VACANT``), NULL
    only when every copy is NULL. Without a ``landing_hour`` column all rows
    count as one delivery.
    """
    hour = F.col("landing_hour") if "landing_hour" in events.columns else F.lit(None).cast("timestamp_ntz")
    winner = F.min(F.struct(hour.alias("h"), F.col("occupancystate").isNull().alias("n"),
                            F.col("occupancystate").alias("s"))).alias("w")
    return (events.groupBy(*EVENT_KEY).agg(winner)
            .select("spaceid", F.col("w.s").alias("occupancystate"), "event_timestamp"))


def dedupe_events_keep_hour(events: DataFrame) -> DataFrame:
    """As ``dedupe_events``, keeping the winning ``landing_hour``."""
    winner = F.min(F.struct(F.col("landing_hour").alias("h"),
                            F.col("occupancystate").isNull().alias("n"),
                            F.col("occupancystate").alias("s"))).alias("w")
    return (events.groupBy(*EVENT_KEY).agg(winner)
            .select("spaceid", F.col("w.s").alias("occupancystate"), "event_timestamp",
                    F.col("w.h").alias("landing_hour")))


def flatten_inventory(raw: DataFrame) -> DataFrame:
    """Lift the coordinates out of ``latlng`` as doubles (``0`` stays 0.0;
    NULL, empty or non-numeric text becomes NULL). Blockface is kept as is."""
    return raw.select(
        "spaceid", "blockface",
        decimal_to_double(F.col("latlng.latitude")).alias("latitude"),
        decimal_to_double(F.col("latlng.longitude")).alias("longitude"),
    )


def dedupe_inventory(flat: DataFrame) -> DataFrame:
    """One row per spaceid (NULL is one value): the first by latitude,
    longitude, blockface ascending, NULLs last."""
    lat, lng, bf = F.col("latitude"), F.col("longitude"), F.col("blockface")
    best = F.min(F.struct(lat.isNull().alias("a"), lat.alias("lat"),
                          lng.isNull().alias("b"), lng.alias("lng"),
                          bf.isNull().alias("c"), bf.alias("bf"))).alias("m")
    return (flat.groupBy("spaceid").agg(best)
            .select("spaceid", F.col("m.bf").alias("blockface"),
                    F.col("m.lat").alias("latitude"), F.col("m.lng").alias("longitude")))


def build_inventory(raw_inventory: DataFrame) -> DataFrame:
    """Raw inventory snapshot to the deduplicated inventory dimension."""
    return dedupe_inventory(flatten_inventory(raw_inventory))


def history_from_feed(feed: DataFrame) -> DataFrame:
    """The occupancy history a sequence of hourly loads of ``feed`` produces,
    computed in one pass: each key's first landing hour fixes its row."""
    return dedupe_events(clean_events(feed))
