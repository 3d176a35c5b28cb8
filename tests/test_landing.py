"""Landing zone, snapshots, retention, published versions and the refresh lock."""

import pytest

from curbside.plans import pipeline
from curbside.plans.pipeline import RefreshInProgress, Warehouse
from curbside.sources import storage, versions
from tests.fixtures import BATCH_1, feed, inventory


def test_versions_pin_and_hide_uncommitted(spark, scratch):
    table = f"{scratch}/t"
    assert versions.publish(spark.range(3), table) == 1
    assert versions.publish(spark.range(5), table) == 2
    spark.range(9).write.parquet(f"{table}/v=000003")  # data without its commit marker
    assert versions.read_version(spark, table).count() == 5
    assert versions.read_version(spark, table, 1).count() == 3
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, table, 3)


def test_refresh_runs_never_overlap(spark, scratch):
    wh = Warehouse(scratch)
    storage.write_marker(spark, wh.lock)
    with pytest.raises(RefreshInProgress):
        pipeline.refresh(spark, feed(spark, BATCH_1), inventory(spark), wh)
    storage.remove_own(spark, wh.lock)
    assert pipeline.refresh(spark, feed(spark, BATCH_1), inventory(spark), wh).count() == 4
    assert not storage.exists(spark, wh.lock)
