"""Spot searches over the enriched history.

Single-call forms (one street, one address) filter and take a top-n; the
batch forms answer a whole table of logged requests in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from curbside.functions.geo import bounding_box, haversine_m, within_box
from curbside.functions.text import or_default, street_matches
from curbside.operators.latest import latest_per_key
from curbside.plans.geocode import resolve_addresses

DEFAULT_STATUS = "VACANT"
STREET_UNKNOWN = "Unknown Location"
NEAR_UNKNOWN = "Unknown"
NOT_FOUND = "Could not find coordinates for address: {}. Try adding 'St' or 'Ave'."

NEAR_SCHEMA = StructType([
    StructField("spaceid", StringType()), StructField("address", StringType()),
    StructField("lat", DoubleType()), StructField("lng", DoubleType()),
    StructField("distance_meters", DoubleType()), StructField("status", StringType()),
    StructField("error", StringType()),
])


def spot_order(distance: str | None = None) -> list:
    """Result order of spot searches: [distance,] spaceid, event time; NULLs last."""
    cols = [F.col(distance).asc_nulls_last()] if distance else []
    return cols + [F.col("spaceid").asc_nulls_last(), F.col("event_timestamp").asc_nulls_last()]


def search_spots(enriched: DataFrame, street_name: str = "", status: str = DEFAULT_STATUS,
                 limit: int = 5) -> DataFrame:
    """Rows in ``status`` (exact), on blockfaces containing ``street_name``
    (case-insensitive LIKE; ``%``/``_`` are wildcards) when it is non-empty;
    first ``limit`` by spaceid and time. Columns ``spaceid, address, lat,
    lng, status``."""
    df = enriched.where(F.col("occupancystate") == F.lit(status))
    if street_name:
        df = df.where(street_matches(F.col("blockface"), F.lit(street_name)))
    top = df.orderBy(*spot_order()).limit(max(int(limit), 0))
    return top.select("spaceid", or_default(F.col("blockface"), STREET_UNKNOWN).alias("address"),
                      F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                      F.col("occupancystate").alias("status"))


def list_streets(enriched: DataFrame, limit: int = 20) -> DataFrame:
    """Distinct non-NULL blockfaces of the history, code-point sorted, first ``limit``."""
    return (enriched.where(F.col("blockface").isNotNull()).select("blockface").distinct()
            .orderBy("blockface").limit(max(int(limit), 0)))


def current_rows(enriched: DataFrame) -> DataFrame:
    """Each space's latest row (a NULL time counts as oldest)."""
    return latest_per_key(enriched, "spaceid", "event_timestamp")


def spots_near_point(enriched: DataFrame, lat: float, lng: float, status: str = DEFAULT_STATUS,
                     limit: int = 5, radius_meters: float = 500.0) -> DataFrame:
    """Nearest rows in ``status`` within ``radius_meters`` of a point, ordered
    by unrounded distance then spaceid and time. A literal bounding box is
    added in front of the exact test so the scan can skip row groups."""
    box = bounding_box(lat, lng, radius_meters)
    df = (enriched.where(F.col("occupancystate") == F.lit(status))
          .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
          .where(within_box(F.col("latitude"), F.col("longitude"), box))
          .withColumn("distance_meters", haversine_m(F.col("latitude"), F.col("longitude"),
                                                     F.lit(float(lat)), F.lit(float(lng))))
          .where(F.col("distance_meters") <= F.lit(float(radius_meters))))
    top = df.orderBy(*spot_order("distance_meters")).limit(max(int(limit), 0))
    return top.select("spaceid", or_default(F.col("blockface"), NEAR_UNKNOWN).alias("address"),
                      F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                      F.round("distance_meters", 1).alias("distance_meters"),
                      F.col("occupancystate").alias("status"),
                      F.lit(None).cast("string").alias("error"))


def error_row(spark: SparkSession, address: str) -> DataFrame:
    return spark.createDataFrame([(None, None, None, None, None, None, NOT_FOUND.format(address))], NEAR_SCHEMA)


def spots_near_address(enriched: DataFrame, candidates: DataFrame, address: str,
                       status: str = DEFAULT_STATUS, limit: int = 5, radius_meters: float = 500.0,
                       current_only: bool = False) -> DataFrame:
    """Geocode ``address`` and return the nearest spots; an address that does
    not resolve gives one row carrying the error text. With
    ``current_only`` each space is judged by its latest event only."""
    spark = enriched.sparkSession
    point = resolve_addresses(spark.createDataFrame([(address,)], "address string"), candidates).first()
    if point is None or not point["resolved"]:
        return error_row(spark, address)
    source = current_rows(enriched) if current_only else enriched
    return spots_near_point(source, point["lat"], point["lng"], status, limit, radius_meters)
