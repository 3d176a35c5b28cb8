"""Great-circle distance and the helpers behind spatial pruning.

Distances are on a sphere of mean Earth radius. Spark has no geodesic
distance function, so the haversine formula is spelt out in native columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle metres between two points given in degrees; NULL if any
    coordinate is NULL (checked before clamping, since ``least(1, NULL)`` is 1)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    root = F.sqrt(a)
    dist = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), root))
    return F.when(root.isNotNull(), dist)


def unit_vector(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lam = F.radians(lat), F.radians(lng)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def bounding_box(lat: float, lng: float, radius_m: float) -> tuple[float, float, float | None, float | None, float | None]:
    """A latitude/longitude box containing every point within ``radius_m``.

    Returns ``(lat_min, lat_max, lng_min, lng_max)``; the longitude bounds are
    None when the circle reaches a pole or crosses the antimeridian, where a
    plain interval would cut the circle.
    """
    delta = max(radius_m, 0.0) / EARTH_RADIUS_M
    slack = 1e-9
    dlat = math.degrees(delta) + slack
    lat_min, lat_max = lat - dlat, lat + dlat
    if lat_max >= 90 or lat_min <= -90 or delta >= math.pi / 2:
        return lat_min, lat_max, None, None
    ratio = math.sin(delta) / math.cos(math.radians(lat))
    if ratio >= 1:
        return lat_min, lat_max, None, None
    dlng = math.degrees(math.asin(ratio)) + slack
    if lng - dlng <= -180 or lng + dlng >= 180:
        return lat_min, lat_max, None, None
    return lat_min, lat_max, lng - dlng, lng + dlng


def within_box(lat: Column, lng: Column, box) -> Column:
    """Predicate for ``bounding_box``'s result; pushes down to Parquet scans."""
    lat_min, lat_max, lng_min, lng_max = box
    cond = lat.between(lat_min, lat_max)
    if lng_min is not None:
        cond = cond & lng.between(lng_min, lng_max)
    return cond
