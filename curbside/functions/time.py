"""Time parsing and UTC calendar arithmetic.

Event times arrive as text. Calendar fields (date, hour, weekday) are derived
from epoch microseconds so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one blank, time, optional 1-9 digit fraction.
EVENT_TIME_PATTERN = r"\A(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_event_time(text: Column) -> Column:
    """Event-time text to a UTC timestamp; anything malformed or impossible
    (``n/a``, empty, ``2026-02-30T...``, hour 24) gives NULL, never an error.

    One format check, then one cast, which is several times faster than parsing by a
    pattern; it keeps microseconds, Spark's timestamp precision.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_instant(text: str) -> Column:
    """A literal instant from ``'YYYY-MM-DD HH:MM:SS'`` read as UTC."""
    return F.to_timestamp(F.lit(text.strip() + "Z"), "yyyy-MM-dd HH:mm:ssX")


def utc_wall_clock(ts: Column) -> Column:
    """The instant of a time without zone, read as UTC."""
    return F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp")


def _floor_micros(ts: Column, unit: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(unit)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(_floor_micros(ts, MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding an instant."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour 0..23."""
    return F.pmod(_floor_micros(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_iso_weekday(ts: Column) -> Column:
    """ISO weekday in UTC, 1 Monday .. 7 Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(_floor_micros(ts, MICROS_PER_DAY) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; NULL if
    either is NULL."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_SECOND)).cast("long")


def batch_label(landed_at: Column) -> Column:
    """Landing label ``yyyyMMdd_HHmmss`` of a UTC wall-clock landing time."""
    return F.date_format(landed_at, "yyyyMMdd_HHmmss")
