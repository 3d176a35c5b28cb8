"""Explicit schemas for every table the jobs read or write.

Schemas are declared, never inferred: a changed upstream field then fails
loudly instead of silently changing a table.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


LATLNG = _s(("latitude", StringType()), ("longitude", StringType()))

# Sensor events as delivered by the hourly polls, with their landing metadata.
FEED_EVENTS = _s(
    ("spaceid", StringType()), ("occupancystate", StringType()),
    ("eventtime", StringType()), ("batch_file", StringType()),
    ("landed_at", TimestampNTZType()),
)

# The three fields of one raw feed record.
RAW_EVENT = _s(("spaceid", StringType()), ("occupancystate", StringType()),
               ("eventtime", StringType()))

FEED_DOCUMENTS = _s(("file_name", StringType()), ("landed_at", TimestampNTZType()),
                    ("body", StringType()))

METER_INVENTORY = _s(
    ("spaceid", StringType()), ("blockface", StringType()), ("metertype", StringType()),
    ("ratetype", StringType()), ("raterange", StringType()), ("timelimit", StringType()),
    ("latlng", LATLNG),
)

# Every inventory pull, by its date.
INVENTORY_SNAPSHOTS = StructType([StructField("snapshot_date", DateType(), True), *METER_INVENTORY.fields])

ADDRESS_CANDIDATES = _s(("address_key", StringType()), ("match_rank", IntegerType()),
                        ("lat", DoubleType()), ("lng", DoubleType()),
                        ("display_name", StringType()))

SEARCH_REQUESTS = _s(
    ("request_id", LongType()), ("session_id", LongType()),
    ("requested_at", TimestampNTZType()), ("tool", StringType()),
    ("street_name", StringType()), ("address", StringType()), ("status", StringType()),
    ("max_results", IntegerType()), ("radius_meters", DoubleType()),
)

CHAT_REPLIES = _s(("reply_id", LongType()), ("request_id", LongType()),
                  ("replied_at", TimestampNTZType()), ("reply_text", StringType()))

OCCUPANCY = _s(("spaceid", StringType()), ("occupancystate", StringType()),
               ("event_timestamp", TimestampType()))

INVENTORY = _s(("spaceid", StringType()), ("blockface", StringType()),
               ("latitude", DoubleType()), ("longitude", DoubleType()))

ENRICHED = _s(
    ("spaceid", StringType()), ("occupancystate", StringType()),
    ("event_timestamp", TimestampType()), ("blockface", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
)

SPOT = _s(("id", StringType()), ("lat", StringType()), ("lng", StringType()),
          ("rate", StringType()), ("address", StringType()))
SPOTS = ArrayType(SPOT)

TABLE_SCHEMAS = {
    "feed_events": FEED_EVENTS,
    "feed_documents": FEED_DOCUMENTS,
    "meter_inventory": METER_INVENTORY,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "address_candidates": ADDRESS_CANDIDATES,
    "search_requests": SEARCH_REQUESTS,
    "chat_replies": CHAT_REPLIES,
}

__all__ = [name for name in dir() if name.isupper()] + ["BooleanType"]
