"""Spatial plans: radius joins, neighbours, zones, nearby vacancy, and
grounding of reply spots against real meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.components import connected_components
from curbside.operators.radius import nearest_target, radius_pairs
from curbside.plans.geocode import resolve_addresses

VACANT = "VACANT"


def located_meters(inventory: DataFrame, check_range: bool = False) -> DataFrame:
    m = inventory.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if check_range:
        m = m.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return m


def radius_join(requests: DataFrame, candidates: DataFrame, inventory: DataFrame,
                radius_meters: float = 500.0) -> DataFrame:
    """Every (resolved search address, located meter) pair within the radius."""
    points = resolve_addresses(requests, candidates).where(F.col("resolved")).select("address", "lat", "lng")
    meters = located_meters(inventory).select("spaceid", F.col("latitude").alias("m_lat"),
                                              F.col("longitude").alias("m_lng"))
    pairs = radius_pairs(points, meters, q_lat="lat", q_lng="lng", t_lat="m_lat", t_lng="m_lng",
                         radius=radius_meters)
    return pairs.select("address", "spaceid", "distance_meters")


def meter_neighbors(inventory: DataFrame, radius_meters: float = 50.0) -> DataFrame:
    """Ordered pairs of different meters within ``radius_meters``."""
    m = located_meters(inventory, check_range=True).where(F.col("spaceid").isNotNull())
    a = m.select(F.col("spaceid").alias("spaceid_a"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng"))
    b = m.select(F.col("spaceid").alias("spaceid_b"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lng"))
    pairs = radius_pairs(a, b, q_lat="a_lat", q_lng="a_lng", t_lat="b_lat", t_lng="b_lng", radius=radius_meters)
    return pairs.where(F.col("spaceid_a") != F.col("spaceid_b")).select("spaceid_a", "spaceid_b", "distance_meters")


def meter_zones(inventory: DataFrame, radius_meters: float = 30.0) -> DataFrame:
    """Walkable zones: connected components of the neighbour graph."""
    m = located_meters(inventory, check_range=True).where(F.col("spaceid").isNotNull())
    edges = meter_neighbors(inventory, radius_meters).select(F.col("spaceid_a").alias("src"),
                                                              F.col("spaceid_b").alias("dst"))
    comp = connected_components(m.select(F.col("spaceid").alias("id")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("zone_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("spaceid"), F.col("component").alias("zone_id"),
                                                "zone_size")


def vacancy_near_addresses(requests: DataFrame, candidates: DataFrame, current: DataFrame,
                           radius_meters: float = 500.0) -> DataFrame:
    """Per resolved address: spaces within the radius, how many are vacant
    now, and the distance to the nearest vacant one."""
    points = resolve_addresses(requests, candidates).where(F.col("resolved")).select("address", "lat", "lng")
    spaces = current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "spaceid", "occupancystate", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    pairs = radius_pairs(points, spaces, q_lat="lat", q_lng="lng", t_lat="s_lat", t_lng="s_lng",
                         radius=radius_meters)
    vacant = F.col("occupancystate") == VACANT
    per = pairs.groupBy("address").agg(
        F.count(F.lit(1)).alias("spaces_nearby"), F.count(F.when(vacant, F.lit(1))).alias("vacant_nearby"),
        F.min(F.when(vacant, F.col("distance_meters"))).alias("nearest_vacant_meters"))
    return points.select("address").join(per, "address", "left").select(
        "address", F.coalesce("spaces_nearby", F.lit(0)).cast("long").alias("spaces_nearby"),
        F.coalesce("vacant_nearby", F.lit(0)).cast("long").alias("vacant_nearby"), "nearest_vacant_meters")


def reply_spot_check(markers: DataFrame, inventory: DataFrame, grounded_meters: float = 100.0) -> DataFrame:
    """Nearest real meter of each reply marker; grounded when within 100 m."""
    meters = located_meters(inventory).select("spaceid", F.col("latitude").alias("m_lat"),
                                              F.col("longitude").alias("m_lng"))
    # Popular places are named again and again: each looks for its nearest meter once.
    places = markers.select("latitude", "longitude").distinct().select("*", F.struct("latitude", "longitude").alias("place"))
    near = nearest_target(places, meters, key=["place"], q_lat="latitude", q_lng="longitude",
                          t_lat="m_lat", t_lng="m_lng", t_id="spaceid").select("place.*", "spaceid", "distance_meters")
    out = markers.select("reply_id", "position", "latitude", "longitude").join(near, ["latitude", "longitude"], "left")
    return out.select("reply_id", "position", F.col("spaceid").alias("nearest_spaceid"),
                      F.col("distance_meters").alias("nearest_meters"),
                      F.coalesce(F.col("distance_meters") <= grounded_meters, F.lit(False)).alias("grounded"))
