"""Streaming loads: restarts lose and repeat nothing; results equal the batch load."""

import pytest

from curbside.operators.clean import clean_events, history_from_feed
from curbside.operators.merge import event_dates, fold_events, merge_into_history, prune_to_dates, read_settled
from tests.fixtures import BATCH_1, BATCH_2, L1, feed, inventory


def _rows(df):
    return sorted(map(tuple, df.select("spaceid", "occupancystate", "event_timestamp").collect()), key=repr)


def test_a_merge_reads_exactly_the_dates_of_its_batch(spark, scratch):
    rows = history_from_feed(feed(spark, [("A", "VACANT", f"{day} 08:00:00", "b", L1) for day in (
        "1970-01-01", "1999-05-05", "2024-01-01", "2024-01-02")]))
    merge_into_history(rows, scratch)
    batch = history_from_feed(feed(spark, [("B", "VACANT", f"{day} 09:00:00", "b", L1) for day in ("1970-01-01", "2024-01-02")]))
    pruned = prune_to_dates(read_settled(spark, scratch), event_dates(batch))
    assert sorted(str(r.event_date) for r in pruned.collect()) == ["1970-01-01", "2024-01-02"]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_date" in plan and " IN (1970-01-01,2024-01-02)" in plan


def test_settled_rows_are_computed_once_for_the_tables_that_follow(spark, scratch):
    seen = []
    for batch in (BATCH_1, BATCH_2):
        fold_events(clean_events(feed(spark, batch)), f"{scratch}/history",
                    lambda settled, waiting: seen.append((settled.count(), settled.storageLevel.useMemory)))
    assert seen == [(0, True), (4, True)]
