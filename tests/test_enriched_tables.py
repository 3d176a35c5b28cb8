"""The enriched table: incremental upkeep, counts taken on writing, and its layout."""

import glob
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbside.functions.geo import bounding_box
from curbside.jobs import common
from curbside.operators.clean import build_inventory
from curbside.operators.enrich import enrich_occupancy
from curbside.operators.layout import along_curve
from curbside.operators.merge import read_history
from curbside.plans import pipeline
from curbside.plans.pipeline import Warehouse
from curbside.schemas import ENRICHED
from curbside.sources import versions
from tests.fixtures import BATCH_1, BATCH_2, L2, feed, inventory


def _files_read(df):
    return {r.f for r in df.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}


def test_incremental_runs_equal_a_rebuild(spark, scratch):
    wh = Warehouse(scratch)
    meters = inventory(spark)
    later = feed(spark, [("A", "VACANT", "2024-01-03 08:00:00", "raw/poller-000/b3.json", L2.replace(hour=15))])
    changed = meters.where("spaceid != 'D'")
    pipeline.load_occupancy(feed(spark, []), wh)
    for step, meters in ((feed(spark, BATCH_1), meters), (feed(spark, BATCH_2), meters), (feed(spark, BATCH_2), meters),
                         (later, meters), (feed(spark, []), changed)):
        pipeline.load_occupancy(step, wh)
        live = pipeline.incremental_enrich(spark, meters, wh)
        rebuilt = enrich_occupancy(read_history(spark, wh.occupancy), build_inventory(meters))
        assert Counter(live.collect()) == Counter(rebuilt.collect())


def test_incremental_runs_read_only_new_files(spark, scratch):
    wh, live = Warehouse(scratch), f"{scratch}/enriched_live/000001"
    for hour in range(4):
        row = ("A", "VACANT", f"2024-01-0{hour + 1} 08:00:00", f"raw/poller-000/b{hour}.json", L2.replace(hour=hour))
        pipeline.load_occupancy(feed(spark, [row]), wh)
        unread = pipeline.unread_history(spark, wh, live)
        assert unread.count() <= 2  # the rows settled last, and at most those of the run before
        assert "file_modification_time" in unread._jdf.queryExecution().executedPlan().toString() or hour < 2
        pipeline.incremental_enrich(spark, inventory(spark), wh)
    assert read_history(spark, live, schema=ENRICHED).count() == 4


def test_coverage_is_counted_while_writing(spark, scratch):
    wh = Warehouse(scratch)
    with pytest.raises(FileNotFoundError):
        pipeline.published_coverage(spark, wh)
    pipeline.load_occupancy(feed(spark, BATCH_1 + BATCH_2), wh)
    enriched = pipeline.build_enriched(spark, inventory(spark), wh)
    assert pipeline.published_coverage(spark, wh).collect() == pipeline.validate_enrichment(enriched).collect()


def test_a_search_by_point_skips_most_row_groups(spark, scratch):
    rnd = random.Random(6)
    spots = [(rnd.gauss(34, 0.05), rnd.gauss(-118, 0.05)) for _ in range(60_000)] + [(0.0, 0.0), (None, None), (-118.0, 34.0)]
    df = spark.createDataFrame(spots, "latitude double, longitude double").coalesce(1)
    groups = {}
    for name, rows in (("as it is", df), ("along the curve", along_curve(df, df))):
        rows.write.option("parquet.block.size", "16384").parquet(f"{scratch}/{name}")
        south, north, west, east = bounding_box(34.02, -118.03, 500)
        hit = total = 0
        for file in glob.glob(f"{scratch}/{name}/*.parquet"):
            meta = pq.ParquetFile(file).metadata
            for g in range(meta.num_row_groups):
                lat, lng = (meta.row_group(g).column(c).statistics for c in (0, 1))
                total += 1
                hit += lat.min <= north and lat.max >= south and lng.min <= east and lng.max >= west
        groups[name] = hit, total
    assert spark.read.parquet(f"{scratch}/along the curve").count() == len(spots)
    hit, total = groups["along the curve"]
    assert total >= 20 and hit <= total / 5 and groups["as it is"][0] >= total - 1, groups


def test_jobs_over_the_history_build_no_enriched_table(spark, scratch):
    feed(spark, BATCH_1 + BATCH_2).write.parquet(f"{scratch}/feed_events.parquet")
    inventory(spark).write.parquet(f"{scratch}/meter_inventory.parquet")
    rows = common.history(spark, scratch).count()
    assert common.inventory(spark, scratch).count() == 7
    wh = common.warehouse(spark, scratch, (common.HISTORY,))
    assert versions.latest_version(spark, wh.enriched) is None
    assert common.enriched(spark, scratch).count() == rows
    assert common.warehouse(spark, scratch) == wh and versions.latest_version(spark, wh.enriched) == 1


def test_no_task_sorts_a_whole_large_file(spark):
    places = spark.range(100_000).coalesce(1).select((34 + F.rand(1)).alias("latitude"), (F.rand(2) - 118).alias("longitude"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        sizes = along_curve(places, places).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key in small:
            spark.conf.unset(key)
    assert sum(r["count"] for r in sizes) == 100_000 and max(r["count"] for r in sizes) < 50_000
