"""The tables and searches by name, for analysts who write SQL.

Each refresh publishes immutable versions; the names are views that then switch to
the new ones, so a statement reads one version from beginning to end. The searches
are SQL table functions. Their arguments are values, never part of the statement, and
reach the scan as filters; only a call's first rows are ever sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.pipeline import Warehouse
from curbside.sources import versions

DATABASE = "db"

_TRIMMED = r"regexp_replace({}, r'^(?U)\s+|(?U)\s+$', '')"
_KEY = r"regexp_replace(upper({}), r'(?U)\s+', ' ')"

SEARCH_SPOTS_SQL = """
CREATE OR REPLACE FUNCTION search_spots(street_name STRING DEFAULT '', status STRING DEFAULT 'VACANT', max_results INT DEFAULT 5)
RETURNS TABLE (spaceid STRING, address STRING, lat DOUBLE, lng DOUBLE, status STRING)
COMMENT 'Rows of the enriched history in a state, on blockfaces that contain a street name'
RETURN SELECT spaceid, coalesce(nullif(blockface, ''), 'Unknown Location'), latitude, longitude, occupancystate
FROM (SELECT *, row_number() OVER (ORDER BY spaceid NULLS LAST, event_timestamp NULLS LAST) AS place
      FROM {db}.enriched_occupancy
      WHERE occupancystate = search_spots.status AND (search_spots.street_name = ''
            OR upper(blockface) LIKE concat('%', replace(upper(search_spots.street_name), chr(92), repeat(chr(92), 2)), '%')))
WHERE place <= search_spots.max_results ORDER BY place
"""

LIST_STREETS_SQL = """
CREATE OR REPLACE FUNCTION list_streets(max_results INT DEFAULT 20)
RETURNS TABLE (blockface STRING)
COMMENT 'The first blockfaces of the enriched history in alphabetical order'
RETURN SELECT blockface
FROM (SELECT blockface, row_number() OVER (ORDER BY blockface) AS place
      FROM (SELECT DISTINCT blockface FROM {db}.enriched_occupancy WHERE blockface IS NOT NULL))
WHERE place <= list_streets.max_results ORDER BY place
"""

SPOTS_NEAR_ADDRESS_SQL = """
CREATE OR REPLACE FUNCTION spots_near_address(address STRING, status STRING DEFAULT 'VACANT', max_results INT DEFAULT 5,
                                              radius_meters DOUBLE DEFAULT 500)
RETURNS TABLE (spaceid STRING, address STRING, lat DOUBLE, lng DOUBLE, distance_meters DOUBLE, status STRING, error STRING)
COMMENT 'Rows of the enriched history in a state that are nearest to an address'
RETURN WITH point AS (
  SELECT min(struct(match_rank, lat, lng)) AS best FROM {db}.address_candidates
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND {trimmed} <> ''
    AND {known} = {asked}),
near AS (
  SELECT e.*, 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(e.latitude - best.lat) / 2), 2)
         + cos(radians(e.latitude)) * cos(radians(best.lat)) * pow(sin(radians(e.longitude - best.lng) / 2), 2)))) AS meters
  FROM {db}.enriched_occupancy e JOIN point ON best IS NOT NULL
  WHERE e.occupancystate = spots_near_address.status AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL)
SELECT spaceid, coalesce(nullif(blockface, ''), 'Unknown'), latitude, longitude, round(meters, 1), occupancystate, CAST(NULL AS STRING)
FROM (SELECT *, row_number() OVER (ORDER BY meters, spaceid NULLS LAST, event_timestamp NULLS LAST) AS place
      FROM near WHERE meters <= spots_near_address.radius_meters)
WHERE place <= spots_near_address.max_results
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL,
       concat('Could not find coordinates for address: ', spots_near_address.address, '. Try adding ''St'' or ''Ave''.')
FROM point WHERE best IS NULL
"""


def show_tables(spark: SparkSession, wh: Warehouse, candidates: str, database: str = DATABASE) -> None:
    """Let ``occupancy``, ``inventory`` and ``enriched_occupancy`` in ``database`` show the
    newest versions of the warehouse, and ``address_candidates`` the Parquet table of that path."""
    inventory, enriched = (versions.latest_folder(spark, table) for table in (wh.inventory, wh.enriched))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, columns, path in (
            ("enriched_occupancy", "spaceid, occupancystate, event_timestamp, blockface, latitude, longitude", enriched),
            ("occupancy", "spaceid, occupancystate, event_timestamp", enriched),  # it holds each row of the history once
            ("inventory", "spaceid, blockface, latitude, longitude", inventory),
            ("address_candidates", "address_key, match_rank, lat, lng, display_name", candidates)):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{path.replace('`', '``')}`")


def create_searches(spark: SparkSession, database: str = DATABASE, locality: str = "LOS ANGELES, CA") -> None:
    """Create the table functions ``search_spots``, ``list_streets`` and ``spots_near_address``."""
    address = "spots_near_address.address"
    place = locality.replace("'", "''")
    words = {"db": database, "trimmed": _TRIMMED.format(address), "known": _KEY.format(_TRIMMED.format("address_key")),
             "asked": _KEY.format(f"concat({_TRIMMED.format(address)}, ', {place}')")}
    for statement in (SEARCH_SPOTS_SQL, LIST_STREETS_SQL, SPOTS_NEAR_ADDRESS_SQL):
        spark.sql(statement.format(**words))


def ranked_calls(spark: SparkSession, calls: dict[str, str]) -> DataFrame:
    """The rows of several calls in one table, with the name called (``search``) and
    their position (``rank``). ``calls``: the arguments as SQL, by function."""
    def ranked(name: str, arguments: str) -> DataFrame:
        return spark.sql(f"SELECT '{name}' AS search, row_number() OVER (ORDER BY at) AS rank, * EXCEPT (at) "
                         f"FROM (SELECT monotonically_increasing_id() AS at, * FROM {name}({arguments}))")
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [ranked(*c) for c in calls.items()])
    return found.select(*[F.col(c) for c in ("search", "rank", "spaceid", "address", "lat", "lng", "distance_meters", "status", "blockface", "error")])
