"""Distance joins on the sphere without a Cartesian product.

Points are mapped to cells of a 3-D grid over the unit sphere. A query point
is expanded to the 27 cells around its own, and the two sides equi-join on
the cell. A cell edge at least as long as the search radius guarantees that
every pair within the radius meets in some cell (a chord is never longer than
its arc), and poles and the antimeridian need no special case. The exact
great-circle test runs after the join.

Radii may differ per query row: each row uses the grid level whose edge
(``BASE_EDGE_M * 2**level``) is the smallest one covering its radius, and the
target side is replicated once per level actually in use.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.geo import EARTH_RADIUS_M, haversine_m, unit_vector
from curbside.session import ensure_checkpoint_dir

BASE_EDGE_M = 25.0
#: Largest first ring around a search point, and how much wider each next one is.
FIRST_RING_M, RING_GROWTH = 200.0, 4
#: Targets that a first ring should hold where there are any.
FEW_TARGETS = 8
_OFFSETS = [list(o) for o in itertools.product((-1, 0, 1), repeat=3)]


def level_for_radius(radius: Column) -> Column:
    """Smallest grid level whose cell edge covers ``radius`` metres."""
    return F.when(radius <= F.lit(BASE_EDGE_M), F.lit(0)) \
        .otherwise(F.ceil(F.log2(radius / F.lit(BASE_EDGE_M)))).cast("int")


def level_for_radius_value(radius: float) -> int:
    return 0 if radius <= BASE_EDGE_M else int(math.ceil(math.log2(radius / BASE_EDGE_M)))


def _edge(level: Column) -> Column:
    return F.pow(F.lit(2.0), level) * F.lit(BASE_EDGE_M / EARTH_RADIUS_M)


def _cells(lat: Column, lng: Column, level: Column) -> list[Column]:
    x, y, z = unit_vector(lat, lng)
    e = _edge(level)
    return [F.floor(c / e).cast("long") for c in (x, y, z)]


def _with_cell(df: DataFrame, lat: str, lng: str, level: Column) -> DataFrame:
    cx, cy, cz = _cells(F.col(lat), F.col(lng), level)
    return df.withColumn("__cx", cx).withColumn("__cy", cy).withColumn("__cz", cz)


def radius_pairs(queries: DataFrame, targets: DataFrame, *, q_lat: str, q_lng: str,
                 t_lat: str, t_lng: str, radius: float | str,
                 levels: list[int] | None = None, on: tuple[str, ...] = ()) -> DataFrame:
    """All (query, target) pairs within ``radius`` metres, inclusive.

    ``radius`` is a number or the name of a per-query column. Both sides keep
    all their columns (names must not clash, but for those in ``on``, which must be
    equal) and ``distance_meters`` is added.
    Rows with NULL coordinates or a negative radius pair with nothing.
    When ``radius`` is a column, ``levels`` (the grid levels in use) may be
    passed; otherwise they are read from the query side (a handful of ints).
    """
    rad = F.lit(float(radius)) if not isinstance(radius, str) else F.col(radius)
    q = queries.where(F.col(q_lat).isNotNull() & F.col(q_lng).isNotNull() & (rad >= 0))
    t = targets.where(F.col(t_lat).isNotNull() & F.col(t_lng).isNotNull())
    if isinstance(radius, str):
        q = q.withColumn("__lvl", level_for_radius(rad))
        if levels is None:
            levels = sorted(r[0] for r in q.select("__lvl").distinct().collect())
        if not levels:
            levels = [0]
        t = t.withColumn("__lvl", F.explode(F.array(*[F.lit(int(v)) for v in levels])))
    else:
        lvl = level_for_radius_value(float(radius))
        q = q.withColumn("__lvl", F.lit(lvl))
        t = t.withColumn("__lvl", F.lit(lvl))
    q = _with_cell(q, q_lat, q_lng, F.col("__lvl"))
    q = (q.withColumn("__o", F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])))
         .withColumn("__cx", F.col("__cx") + F.col("__o")[0])
         .withColumn("__cy", F.col("__cy") + F.col("__o")[1])
         .withColumn("__cz", F.col("__cz") + F.col("__o")[2])
         .drop("__o"))
    t = _with_cell(t, t_lat, t_lng, F.col("__lvl"))
    keys = ["__lvl", "__cx", "__cy", "__cz"]
    joined = q.join(t, [*keys, *on], "inner").drop(*keys)
    dist = haversine_m(F.col(q_lat), F.col(q_lng), F.col(t_lat), F.col(t_lng))
    return joined.withColumn("distance_meters", dist).where(F.col("distance_meters") <= rad)


def nearest_target(queries: DataFrame, targets: DataFrame, *, key: list[str], q_lat: str, q_lng: str,
                   t_lat: str, t_lng: str, t_id: str, max_level: int = 21,
                   checkpoint: bool = True) -> DataFrame:
    """For each query row (identified by ``key``), the nearest target at any
    distance: ``key + [t_id, distance_meters]``; ties go to the smallest
    ``t_id``. Rows with NULL coordinates are not returned.

    Searches grid levels upward and stops for a row at the first level where
    its nearest candidate lies within the level's cell edge -- any closer
    target would then also be within the edge, so it was a candidate too. A
    row therefore meets only targets within about twice its nearest distance.
    """
    if checkpoint:
        ensure_checkpoint_dir(queries.sparkSession)
    pending = queries.select(*key, q_lat, q_lng).where(F.col(q_lat).isNotNull() & F.col(q_lng).isNotNull())
    tgt = targets.select(t_id, t_lat, t_lng).where(F.col(t_lat).isNotNull() & F.col(t_lng).isNotNull())
    found = None
    for level in range(max_level + 1):
        edge_m = BASE_EDGE_M * (2 ** level)
        pairs = radius_pairs(pending, tgt, q_lat=q_lat, q_lng=q_lng, t_lat=t_lat, t_lng=t_lng,
                             radius=edge_m)
        best = (pairs.groupBy(*key)
                .agg(F.min(F.struct("distance_meters", t_id)).alias("__b"))
                .select(*key, F.col(f"__b.{t_id}").alias(t_id), F.col("__b.distance_meters").alias("distance_meters")))
        if checkpoint:
            best = best.checkpoint()
        found = best if found is None else found.unionByName(best)
        pending = pending.join(best.select(*key), key, "left_anti")
        if checkpoint:
            pending = pending.checkpoint()
        if pending.isEmpty():
            break
    return found


def first_ring_for(targets: DataFrame, lat: str, lng: str) -> float:
    """Radius of a first ring that holds a few targets however densely they lie: their
    mean number in the grid cells where there are any, scaled to the ring."""
    placed = targets.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
    cells = _with_cell(placed, lat, lng, F.lit(level_for_radius_value(FIRST_RING_M))).groupBy("__cx", "__cy", "__cz").count()
    mean = cells.agg(F.avg("count")).first()[0] or 0.0
    return max(BASE_EDGE_M, FIRST_RING_M / math.sqrt(max(1.0, mean / FEW_TARGETS)))


def nearest_rows(queries: DataFrame, targets: DataFrame, *, q_lat: str, q_lng: str, t_lat: str, t_lng: str,
                 radius: str, k: str, rows: str, on: tuple[str, ...] = (), first_ring: float | None = None) -> DataFrame:
    """Pairs within each query's ``radius`` that hold its nearest ``k`` rows, where a
    target stands for ``rows`` rows. Columns as in ``radius_pairs``; some pairs beyond
    the k nearest may be left.

    Searches growing rings. A query is answered by the first ring that holds k rows, or
    that covers its radius: whatever is nearer than a found row lies in the same ring. So a
    radius of many kilometres costs no more than the nearest few targets. The first ring
    is chosen by how densely the targets lie, unless ``first_ring`` is given.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    own, pending, found = queries.columns, queries.distinct().checkpoint(), None
    ring = first_ring or first_ring_for(targets, t_lat, t_lng)
    while True:
        last = ring >= math.pi * EARTH_RADIUS_M  # all of the sphere
        covered = F.lit(last) | (F.col(radius) <= ring)
        pairs = radius_pairs(pending, targets, q_lat=q_lat, q_lng=q_lng, t_lat=t_lat, t_lng=t_lng, radius=ring, on=on)
        pairs = pairs.where(F.col("distance_meters") <= F.col(radius)).withColumn("__n", F.sum(rows).over(Window.partitionBy(*own)))
        done = pairs.where(covered | (F.col("__n") >= F.col(k))).drop("__n").checkpoint()
        found = done if found is None else found.unionByName(done)
        pending = pending.where(~covered).join(done.select(*own).distinct(), own, "left_anti").checkpoint()
        if pending.isEmpty():
            return found
        ring *= RING_GROWTH
