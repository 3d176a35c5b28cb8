import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from curbside.functions.geo import EARTH_RADIUS_M
from curbside.operators.clean import dedupe_events_keep_hour
from curbside.operators.components import connected_components
from curbside.operators.quantiles import exact_median
from curbside.operators.radius import nearest_target, radius_pairs
from curbside.operators.spells import state_spells

import math


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(x)))


def test_spells_match_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = []
    for sp in ["A", "B", "HOT"]:
        t = base
        for _ in range(300 if sp != "HOT" else 900):
            t += timedelta(seconds=rnd.choice([1, 30, 700, 4000, 9000]))
            rows.append((sp, rnd.choice(["VACANT", "OCCUPIED", "VACANT", "UNKNOWN"]), t))
    df = spark.createDataFrame(rows, "spaceid string, occupancystate string, event_timestamp timestamp")
    got = sorted((r.spaceid, r.occupancystate, r.started.timestamp(), r.ended.timestamp() if r.ended else None,
                  r.events, r.duration_seconds) for r in state_spells(df, bucket_seconds=1800).collect())
    exp = []
    for sp in ["A", "B", "HOT"]:
        ev = sorted((r for r in rows if r[0] == sp), key=lambda r: r[2])
        i = 0
        while i < len(ev):
            j = i
            while j + 1 < len(ev) and ev[j + 1][1] == ev[i][1]:
                j += 1
            end = ev[j + 1][2] if j + 1 < len(ev) else None
            exp.append((sp, ev[i][1], ev[i][2].timestamp(), end.timestamp() if end else None, j - i + 1,
                        int((end - ev[i][2]).total_seconds()) if end else None))
            i = j + 1
    assert got == sorted(exp)


def test_radius_pairs_equal_filtered_cross_join(spark):
    rnd = random.Random(3)
    pts = [(f"q{i}", 34 + rnd.uniform(-0.02, 0.02), -118 + rnd.uniform(-0.02, 0.02), rnd.choice([50.0, 300.0, 1500.0]))
           for i in range(40)]
    pts += [("anti", 0.0, 179.999, 300.0), ("pole", 89.999, 0.0, 300.0), ("none", None, None, 100.0)]
    tg = [(f"t{i}", 34 + rnd.uniform(-0.02, 0.02), -118 + rnd.uniform(-0.02, 0.02)) for i in range(300)]
    tg += [("anti_t", 0.0, -179.999), ("pole_t", 89.999, 180.0)]
    q = spark.createDataFrame(pts, "qid string, qlat double, qlng double, r double")
    t = spark.createDataFrame(tg, "tid string, tlat double, tlng double")
    got = {(r.qid, r.tid) for r in radius_pairs(q, t, q_lat="qlat", q_lng="qlng", t_lat="tlat", t_lng="tlng",
                                                 radius="r").collect()}
    exp = {(a, b) for a, la, lo, r in pts if la is not None for b, tl, tn in tg if _hav(la, lo, tl, tn) <= r}
    assert got == exp
    assert ("anti", "anti_t") in got and ("pole", "pole_t") in got
    plan = radius_pairs(q, t, q_lat="qlat", q_lng="qlng", t_lat="tlat", t_lng="tlng", radius=500.0) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_nearest_target_matches_brute_force(spark):
    rnd = random.Random(5)
    qs = [(i, 34 + rnd.uniform(-0.3, 0.3), -118 + rnd.uniform(-0.3, 0.3)) for i in range(30)] + [(99, None, 1.0)]
    tg = [(f"t{i:03d}", 34 + rnd.uniform(-0.1, 0.1), -118 + rnd.uniform(-0.1, 0.1)) for i in range(200)]
    q = spark.createDataFrame(qs, "k int, la double, lo double")
    t = spark.createDataFrame(tg, "tid string, tla double, tlo double")
    got = {r.k: (r.tid, round(r.distance_meters, 6)) for r in
           nearest_target(q, t, key=["k"], q_lat="la", q_lng="lo", t_lat="tla", t_lng="tlo", t_id="tid").collect()}
    for k, la, lo in qs:
        if la is None:
            assert k not in got
            continue
        best = min((_hav(la, lo, a, b), tid) for tid, a, b in tg)
        assert got[k] == (best[1], round(best[0], 6))


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)] + [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60, 100)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    exp = {}
    for n in nodes:
        exp.setdefault(find(n), []).append(n)
    exp = {n: min(members) for members in exp.values() for n in members}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in got.collect()} == exp


def test_exact_median(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("a", 3), ("b", 2), ("b", 4), ("b", 4), ("b", 10)],
                               "g string, v int")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    assert got == {"a": 3.0, "b": 4.0}


def test_copies_of_events_are_sorted_by_time_before_the_slower_ids(spark):
    events = spark.createDataFrame([], "spaceid string, occupancystate string, event_timestamp timestamp, landing_hour timestamp_ntz")
    plan = dedupe_events_keep_hour(events)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [event_timestamp" in plan and "Sort [spaceid" not in plan
