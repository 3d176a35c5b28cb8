from pyspark.sql import functions as F

from curbside.operators.clean import build_inventory, history_from_feed
from curbside.operators.enrich import enrich_occupancy
from curbside.operators.merge import read_history
from curbside.plans import pipeline, search
from curbside.plans.pipeline import Warehouse
from tests.fixtures import BATCH_1, BATCH_2, POINT, feed, inventory


def test_merge_counts_and_replay(spark, scratch):
    wh = Warehouse(scratch)
    assert pipeline.load_occupancy(feed(spark, []), wh) is False
    pipeline.load_occupancy(feed(spark, BATCH_1), wh)
    assert read_history(spark, wh.occupancy).count() == 4
    pipeline.load_occupancy(feed(spark, BATCH_2), wh)
    assert read_history(spark, wh.occupancy).count() == 8
    pipeline.load_occupancy(feed(spark, BATCH_1 + BATCH_2), wh)
    hist = read_history(spark, wh.occupancy)
    assert hist.count() == 8
    states = {(r.spaceid, r.event_timestamp.hour if r.event_timestamp else None): r.occupancystate
              for r in hist.collect()}
    assert states[("B", 8)] == "OCCUPIED"
    assert states[("A", 8)] == "VACANT"
    assert states[("C", None)] == "VACANT"


def test_one_pass_history_equals_hourly_loads(spark, scratch):
    wh = Warehouse(scratch)
    pipeline.load_occupancy(feed(spark, BATCH_1), wh)
    pipeline.load_occupancy(feed(spark, BATCH_2), wh)
    hourly = sorted(map(tuple, read_history(spark, wh.occupancy).collect()), key=repr)
    once = sorted(map(tuple, history_from_feed(feed(spark, BATCH_1 + BATCH_2)).collect()), key=repr)
    assert hourly == once


def test_build_and_validate(spark, scratch):
    wh = Warehouse(scratch)
    pipeline.load_occupancy(feed(spark, BATCH_1 + BATCH_2), wh)
    enriched = pipeline.build_enriched(spark, inventory(spark), wh)
    assert enriched.count() == 8
    row = pipeline.validate_enrichment(enriched).first()
    assert (row.total, row.joined, row.ok) == (8, 6, True)
    again = pipeline.build_enriched(spark, inventory(spark), wh)
    assert again.count() == 8
    empty = pipeline.validate_enrichment(enriched.limit(0)).first()
    assert (empty.total, empty.joined, empty.ok) == (0, 0, False)


def _enriched(spark):
    return enrich_occupancy(history_from_feed(feed(spark, BATCH_1 + BATCH_2)), build_inventory(inventory(spark)))


def test_street_search(spark):
    e = _enriched(spark)
    assert [r.spaceid for r in search.search_spots(e, "main").collect()] == ["A"]
    assert [r.spaceid for r in search.search_spots(e, "m_in").collect()] == ["A"]
    f = search.search_spots(e, "o'farrell").collect()
    assert [(r.spaceid, r.lat, r.lng) for r in f] == [("F", None, None)]
    rows = search.search_spots(e).collect()
    assert [r.spaceid for r in rows] == ["A", "C", "D", "E", "F"]
    assert {r.spaceid: r.address for r in rows}["C"] == "Unknown Location"
    assert {r.spaceid: r.address for r in rows}["D"] == "Unknown Location"
    assert search.search_spots(e, "a\\b").count() == 0


def test_street_list(spark):
    got = [r.blockface for r in search.list_streets(_enriched(spark)).collect()]
    assert got == ["", "100 MAIN ST", "1000 ROSE AVE", "200 Main St", "300 O'FARRELL ST"]


def test_nearest_vacant(spark):
    e = _enriched(spark)
    got = [(r.spaceid, r.distance_meters, r.address) for r in search.spots_near_point(e, *POINT).collect()]
    assert got == [("A", 0.0, "100 MAIN ST"), ("C", 92.1, "Unknown"), ("D", 489.3, "Unknown")]
    current = [r.spaceid for r in search.spots_near_point(search.current_rows(e), *POINT).collect()]
    assert current == ["C", "D"]


def test_profile(spark):
    cols, sample = pipeline.profile_table(_enriched(spark))
    assert [(r.position, r.column_name, r.data_type) for r in cols.collect()][:3] == [
        (1, "spaceid", "string"), (2, "occupancystate", "string"), (3, "event_timestamp", "timestamp")]
    assert [r.spaceid for r in sample.collect()][:3] == ["A", "A", "B"]


def test_bad_times_are_null(spark):
    from curbside.functions.time import parse_event_time
    rows = [("2026-03-04T08:15:02.000",), ("2026-03-04 08:15:02",), ("2026-02-30T08:00:00",),
            ("n/a",), ("",), (None,), ("2026-03-04T08:15:02.123456789",), ("2026-03-04T24:00:00",)]
    df = spark.createDataFrame(rows, "t string").select(F.unix_micros(parse_event_time(F.col("t"))).alias("u"))
    got = [r.u for r in df.collect()]
    assert got[0] is not None and got[1] == got[0] - 0
    assert got[2:6] == [None, None, None, None]
    assert got[6] == got[0] + 123456
    assert got[7] is None
