"""Plan shape: no Python UDFs, filters reach the scan, no Cartesian products."""

import os


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_box_reach_the_scan(spark, data_dir, scratch):
    from curbside.plans.pipeline import Warehouse, build_enriched, load_occupancy
    from curbside.plans.search import spots_near_point
    from curbside.sources.tables import Tables
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(scratch)
    load_occupancy(t.feed_events, wh)
    enriched = build_enriched(spark, t.meter_inventory, wh)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(spots_near_point(enriched, 33.93, -118.4989))
    assert "PushedFilters: [IsNotNull(occupancystate), EqualTo(occupancystate,VACANT)" in plan
    assert "GreaterThanOrEqual(latitude" in plan and "LessThanOrEqual(longitude" in plan
