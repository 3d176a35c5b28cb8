"""Searches and recommendations against what the sensors knew at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.time import utc_wall_clock
from curbside.operators.as_of import state_at
from curbside.operators.radius import nearest_rows, radius_pairs
from curbside.plans.geocode import resolve_addresses
from curbside.plans.replies import NEAR_TOOL
from curbside.plans.spatial import VACANT, located_meters


def recommendation_accuracy(checked: DataFrame, replies: DataFrame, history: DataFrame) -> DataFrame:
    """Per UTC day of reply: spots named, how many stand for a real meter
    (``grounded``), and how many of those were vacant or occupied right then.

    ``checked`` holds the nearest meter of each named spot."""
    spots = checked.join(replies.select("reply_id", "replied_at"), "reply_id").select(
        "grounded", F.to_date("replied_at").alias("day"), utc_wall_clock(F.col("replied_at")).alias("at"),
        F.when(F.col("grounded"), F.col("nearest_spaceid")).alias("spaceid"))
    state = F.when(F.col("grounded"), F.col("occupancystate"))
    return state_at(spots, history).groupBy("day").agg(
        F.count(F.lit(1)).alias("spots"), F.count_if("grounded").alias("grounded"),
        F.count_if(state == VACANT).alias("vacant"), F.count_if(state == "OCCUPIED").alias("occupied"),
    ).withColumn("vacant_share", F.try_divide("vacant", "grounded"))


def _vacancy_seen(searches: DataFrame, meters: DataFrame, history: DataFrame, few: int = 16) -> DataFrame:
    """``request_id, any_vacant`` of each search with a meter in its radius.

    One vacant space settles a search, so all ask their nearest few meters first; only
    those that find none vacant ask every meter in their radius."""
    by_place = {"q_lat": "lat", "q_lng": "lng", "t_lat": "m_lat", "t_lng": "m_lng", "radius": "reach"}

    def answers(asking: DataFrame, near: DataFrame) -> DataFrame:
        # Popular places are searched again and again: each meets the meters once.
        spaces = asking.join(near, ["lat", "lng"]).where(F.col("distance_meters") <= F.col("radius"))
        return state_at(spaces.select("request_id", "at", "spaceid"), history).groupBy("request_id").agg(
            F.max(F.col("occupancystate").eqNullSafe(VACANT)).alias("any_vacant"), F.count(F.lit(1)).alias("asked"))

    def places(asking: DataFrame) -> DataFrame:
        return asking.groupBy("lat", "lng").agg(F.max("radius").alias("reach"))

    nearest = nearest_rows(places(searches).withColumn("k", F.lit(few)), meters.withColumn("n", F.lit(1)), **by_place,
                           k="k", rows="n", first_ring=50.0)
    order = Window.partitionBy("lat", "lng").orderBy("distance_meters", "spaceid")
    nearest = nearest.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= few)
    first = answers(searches, nearest.select("lat", "lng", "distance_meters", "spaceid")).checkpoint()
    unsettled = ~F.col("any_vacant") & (F.col("asked") == few)
    asking = searches.join(first.where(unsettled).select("request_id"), "request_id", "left_semi").checkpoint()
    near = radius_pairs(places(asking), meters, **by_place).select("lat", "lng", "distance_meters", "spaceid")
    return first.where(~unsettled).unionByName(answers(asking, near)).select("request_id", "any_vacant")


def unmet_demand(requests: DataFrame, candidates: DataFrame, inventory: DataFrame, history: DataFrame,
                 radius_meters: float = 500.0, cell_degrees: float = 0.005) -> DataFrame:
    """Per grid cell: searches for a vacant space near an address, and how many
    found none within their radius at that moment (``unmet``), be it for lack of
    any meter (``no_meters``)."""
    wanted = requests.where((F.col("tool") == NEAR_TOOL) & (F.coalesce("status", F.lit(VACANT)) == VACANT))
    points = resolve_addresses(wanted, candidates).where("resolved").select("address", "lat", "lng")
    searches = wanted.join(points, "address").select(
        "request_id", utc_wall_clock(F.col("requested_at")).alias("at"), "lat", "lng",
        F.coalesce("radius_meters", F.lit(radius_meters)).alias("radius"))
    meters = located_meters(inventory).select("spaceid", F.col("latitude").alias("m_lat"), F.col("longitude").alias("m_lng"))
    seen = _vacancy_seen(searches, meters, history)
    cell = [F.floor(F.col(c) / F.lit(cell_degrees)).cast("int").alias(f"cell_{c}") for c in ("lat", "lng")]
    return searches.join(seen, "request_id", "left").groupBy(*cell).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(~F.coalesce("any_vacant", F.lit(False))).alias("unmet"),
        F.count_if(F.col("any_vacant").isNull()).alias("no_meters"),
    ).withColumn("unmet_share", F.col("unmet") / F.col("searches"))
