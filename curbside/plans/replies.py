"""Assistant replies and tool-call logs: parsing, map markers, usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.text import decimal_to_double, strip_code_fence
from curbside.plans.geocode import resolve_addresses
from curbside.schemas import SPOTS
from curbside.sources.raw_json import allow_repeated_keys, field_text, strict_json

FALLBACK_MESSAGE = "I couldn't find any spots matching that description."
SPOT_FIELDS = ("id", "lat", "lng", "rate", "address")
NEAR_TOOL = "find_parking_near_address"


def parse_replies(replies: DataFrame) -> DataFrame:
    """``reply_id, ok, message, spots``: reply text, code fence removed,
    parsed as one JSON object. Invalid replies have ok false and NULL
    message and spots; a missing or empty message gets the fallback text and
    missing spots become an empty list. Spot fields are kept as text."""
    allow_repeated_keys(replies.sparkSession)
    replies = replies.select("reply_id", strict_json(strip_code_fence(F.col("reply_text"))).alias("reply"))
    v = F.col("reply")
    ok = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    message = F.coalesce(F.nullif(field_text(v, "insightful_response"), F.lit("")),
                         F.lit(FALLBACK_MESSAGE))
    raw_spots = F.try_variant_get(v, "$.spots", "array<variant>")
    spots = F.transform(raw_spots, lambda e: F.struct(*[field_text(e, f).alias(f) for f in SPOT_FIELDS]))
    spots = F.coalesce(spots, F.array().cast(SPOTS))
    return replies.select("reply_id", ok.alias("ok"), F.when(ok, message).alias("message"),
                          F.when(ok, spots).alias("spots"))


def reply_markers(parsed: DataFrame) -> DataFrame:
    """One map marker per spot of each valid reply; position 0 is the focus."""
    m = parsed.where(F.col("ok")).select("reply_id", F.posexplode("spots").alias("position", "s"))
    return m.select("reply_id", F.col("position").cast("int").alias("position"),
                    F.col("s.id").alias("spot_id"),
                    decimal_to_double(F.col("s.lat")).alias("latitude"),
                    decimal_to_double(F.col("s.lng")).alias("longitude"),
                    F.col("s.address").alias("address"), F.col("s.rate").alias("rate"),
                    (F.col("position") == 0).alias("is_focus"))


def session_summary(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per chat session: calls, distinct tools, time span, linked and valid replies."""
    calls = requests.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("tool").alias("tools"),
        F.min("requested_at").alias("first_call"), F.max("requested_at").alias("last_call"))
    judged = parse_replies(replies.where(F.col("request_id").isNotNull())).join(
        replies.select("reply_id", "request_id"), "reply_id")
    linked = judged.join(requests.select("request_id", "session_id"), "request_id") \
        .groupBy("session_id").agg(F.count(F.lit(1)).alias("replies"),
                                   F.count(F.when(F.col("ok"), F.lit(1))).alias("valid_replies"))
    return calls.join(linked, "session_id", "left").select(
        "session_id", "calls", "tools", "first_call", "last_call",
        F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
        F.coalesce("valid_replies", F.lit(0)).cast("long").alias("valid_replies"))


def request_usage(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Daily calls per tool, sessions, defaulted status and failed lookups."""
    resolved = resolve_addresses(requests.where(F.col("tool") == NEAR_TOOL), candidates) \
        .select("address", "resolved")
    df = requests.join(resolved, "address", "left")
    failed = (F.col("tool") == NEAR_TOOL) & (F.col("address").isNull() | ~F.coalesce(F.col("resolved"), F.lit(False)))
    return df.groupBy(F.to_date("requested_at").alias("day"), "tool").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("session_id").alias("sessions"),
        F.count(F.when(F.col("status").isNull(), F.lit(1))).alias("default_status"),
        F.count(F.when(failed, F.lit(1))).alias("unresolved"))
