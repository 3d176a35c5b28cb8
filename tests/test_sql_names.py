"""Tables and searches called by name in SQL."""

import os

import pytest

from curbside.jobs import core
from curbside.jobs.common import enriched, history, inventory, tables
from curbside.plans import pipeline, search, sql_names
from curbside.plans.pipeline import Warehouse
from tests.fixtures import BATCH_1, BATCH_2, feed, inventory as raw_inventory


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_searches_equal_their_python_calls(spark, folder):
    called = sorted(core.sql_searches(spark, folder).collect(), key=lambda r: (r.search, r["rank"]))
    e, candidates = enriched(spark, folder), tables(spark, folder).address_candidates
    for name, plain in (("search_spots", search.search_spots(e, "al")), ("list_streets", search.list_streets(e)),
                        ("spots_near_address", search.spots_near_address(e, candidates, "1 Civic Center Plaza"))):
        own = [r for r in called if r.search == name]
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [tuple(r[c] for c in plain.columns) for r in own] == list(map(tuple, plain.collect()))
    texts = ["", "al", "ST", "1_0", "a%b", "o'x", "back\\slash", '"', "%", "'; DROP TABLE x; --"]
    for text in texts:
        got = spark.sql("SELECT * FROM search_spots(:t, 'OCCUPIED', 7)", {"t": text})
        assert list(map(tuple, got.collect())) == list(map(tuple, search.search_spots(e, text, "OCCUPIED", 7).collect())), text
    assert list(map(tuple, spark.sql("SELECT * FROM list_streets(3)").collect())) == list(map(tuple, search.list_streets(e, 3).collect()))
    known = [r.address_key.removesuffix(", LOS ANGELES, CA") for r in candidates.limit(6).collect()]
    for address in [*known, " 1  civic\tcenter plaza ", "nowhere", "", "it's \\ odd"]:
        got = spark.sql("SELECT * FROM spots_near_address(:a, 'VACANT', 4, 900)", {"a": address})
        plain = search.spots_near_address(e, candidates, address, limit=4, radius_meters=900)
        assert list(map(tuple, got.collect())) == list(map(tuple, plain.collect())), address
    assert spark.sql("SELECT * FROM search_spots('', 'VACANT', 0)").count() == 0


def test_only_the_first_rows_of_a_call_are_sorted(spark, folder):
    core.sql_searches(spark, folder)
    plan = spark.sql("SELECT * FROM search_spots('al')")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=5" in plan and "EqualTo(occupancystate,VACANT)" in plan


def test_a_refresh_replaces_what_the_names_show(spark, folder, scratch):
    core.sql_searches(spark, folder)
    assert _rows(spark.table("db.occupancy")) == _rows(history(spark, folder))
    assert _rows(spark.table("db.inventory")) == _rows(inventory(spark, folder))
    wh = Warehouse(scratch)
    for batch, rows in ((BATCH_1, 4), (BATCH_2, 8)):
        pipeline.refresh(spark, feed(spark, batch), raw_inventory(spark), wh)
        sql_names.show_tables(spark, wh, f"{folder}/address_candidates.parquet")
        assert spark.table("db.occupancy").count() == spark.table("db.enriched_occupancy").count() == rows
