"""Joins through an index against a comparison of all pairs."""

import math
import random
import re
from datetime import UTC, datetime

from pyspark.sql import functions as F

from curbside.functions.geo import EARTH_RADIUS_M
from curbside.operators.as_of import state_at
from curbside.operators.radius import nearest_rows, nearest_target
from curbside.plans import demand, spatial
from curbside.plans.geocode import fuzzy_geocode


def _texts(rnd, n, longest):
    return ["".join(rnd.choice("abcé 1") for _ in range(rnd.randint(0, longest))) for _ in range(n)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_mistyped_house_numbers_resolve(spark):
    known = spark.createDataFrame([("1045 W ELM ST, LOS ANGELES, CA", 1, 34.0, -118.0), ("88 OAK AVE, LOS ANGELES, CA", 1, 34.1, -118.1)],
                                  "address_key string, match_rank int, lat double, lng double")
    asked = spark.createDataFrame([("1O45 W Elm St",), ("145 w elm st",), ("88 oak ave",), ("7000 PINE RD",)], "address string")
    got = {r.address: (r.lat, r.method) for r in fuzzy_geocode(asked, known).collect()}
    assert got == {"1O45 W Elm St": (34.0, "fuzzy"), "145 w elm st": (34.0, "fuzzy"), "88 oak ave": (34.1, "exact"), "7000 PINE RD": (None, None)}


def test_nearest_rows_in_rings(spark):
    rnd = random.Random(2)
    spots = [(i, 34 + rnd.gauss(0, 0.05), -118 + rnd.gauss(0, 0.05), rnd.choice("VO"), rnd.randint(1, 3)) for i in range(3000)]
    spots += [(9000, 0.0, 179.9999, "V", 1), (9001, 0.0, -179.9999, "V", 1)]
    asked = [(34 + rnd.gauss(0, 0.05), -118 + rnd.gauss(0, 0.05), s, r, k) for s in "VO" for r in (0.0, 300.0, 50_000.0, 3e7) for k in (1, 5, 40)]
    asked += [(0.0, 180.0, "V", 500.0, 5), (0.0, 180.0, "O", 3e7, 2), (80.0, 10.0, "X", 50_000.0, 5)]
    queries = spark.createDataFrame(asked, "lat double, lng double, want string, radius double, k int")
    targets = spark.createDataFrame(spots, "id long, t_lat double, t_lng double, want string, n int")
    pairs = nearest_rows(queries, targets, q_lat="lat", q_lng="lng", t_lat="t_lat", t_lng="t_lng", radius="radius", k="k", rows="n", on=("want",))
    got = {}
    for r in pairs.select(F.struct("lat", "lng", "want", "radius", "k").alias("q"), "id", "distance_meters", "n").collect():
        got.setdefault(tuple(r.q), []).append((r.distance_meters, r.id, r.n))

    def metres(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))

    for q in asked:
        near, rows = [], 0
        for d, i, n in sorted((metres(q[0], q[1], s[1], s[2]), s[0], s[4]) for s in spots if s[3] == q[2]):
            if d > q[3] or rows >= q[4]:
                break
            near, rows = [*near, i], rows + n
        assert [i for _, i, _ in sorted(got.get(q, []))[:len(near)]] == near
    wide = [len(got.get(q, [])) for q in asked if q[3] == 50_000.0 and q[4] == 1]
    assert max(wide) < 200  # of 1,500 spots in that radius


def test_searches_ask_few_meters_unless_none_is_vacant(spark, monkeypatch):
    meters = [(f"M{i:03d}", "1 ELM ST", 34.0 + i * 1e-5, -118.0) for i in range(120)]
    events = [(m[0], "VACANT" if i == 100 else "OCCUPIED", datetime(2024, 1, 1, 8, tzinfo=UTC)) for i, m in enumerate(meters)]
    events += [(m[0], "VACANT", datetime(2024, 1, 1, 9, tzinfo=UTC)) for m in meters]
    asked = [(i, "find_parking_near_address", "1 elm st", None, r, datetime(2024, 1, 1, hour, 30)) for i, (r, hour) in enumerate(
        [(500.0, 7), (500.0, 8), (50.0, 8)] + [(500.0, 10)] * 40)]
    points = []
    monkeypatch.setattr(demand, "state_at", lambda p, h: (points.append(p.count()), state_at(p, h))[1])
    got = demand.unmet_demand(
        spark.createDataFrame(asked, "request_id long, tool string, address string, status string, radius_meters double, requested_at timestamp_ntz"),
        spark.createDataFrame([("1 ELM ST, LOS ANGELES, CA", 1, 34.0, -118.0)], "address_key string, match_rank int, lat double, lng double"),
        spark.createDataFrame(meters, "spaceid string, blockface string, latitude double, longitude double"),
        spark.createDataFrame(events, "spaceid string, occupancystate string, event_timestamp timestamp")).collect()
    assert [(r.searches, r.unmet, r.no_meters) for r in got] == [(43, 2, 0)]
    assert sum(points) < 43 * 30  # not all 120 meters for every search


def test_a_place_named_often_looks_for_its_meter_once(spark, monkeypatch):
    markers = spark.createDataFrame([(i, 0, 34.0, -118.0) for i in range(30)] + [(30, 0, 34.001, -118.0), (31, 0, None, -118.0)],
                                    "reply_id long, position int, latitude double, longitude double")
    meters = spark.createDataFrame([("A", 34.0, -118.0), ("B", 34.002, -118.0)], "spaceid string, latitude double, longitude double")
    looked = []
    monkeypatch.setattr(spatial, "nearest_target", lambda q, *a, **k: (looked.append(q.count()), nearest_target(q, *a, **k))[1])
    got = {r.reply_id: (r.nearest_spaceid, r.grounded) for r in spatial.reply_spot_check(markers, meters).collect()}
    assert got.pop(31) == (None, False) and got.pop(30)[1] is False
    assert len(got) == 30 and set(got.values()) == {("A", True)} and looked == [3]


def test_dense_targets_are_searched_in_small_rings(spark):
    rnd = random.Random(5)
    spots = [(i, 34 + rnd.gauss(0, 0.001), -118 + rnd.gauss(0, 0.001), 1) for i in range(5000)]
    queries = spark.createDataFrame([(34.0, -118.0, 500.0, 3)], "lat double, lng double, radius double, k int")
    targets = spark.createDataFrame(spots, "id long, t_lat double, t_lng double, n int")
    pairs = nearest_rows(queries, targets, q_lat="lat", q_lng="lng", t_lat="t_lat", t_lng="t_lng", radius="radius", k="k", rows="n")
    assert 3 <= pairs.count() < 1000  # of about 4,000 spots within 200 m
