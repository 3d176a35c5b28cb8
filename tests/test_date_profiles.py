"""Profiles from summaries against the rows themselves."""

import math
import os

import pytest

from curbside.jobs import core
from curbside.jobs.common import enriched, tables
from curbside.plans import date_profiles, pipeline
from curbside.plans.pipeline import Warehouse
from tests.fixtures import BATCH_1, L2, feed, inventory


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spans_stay_within_the_stated_errors(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    t = tables(spark, folder)
    wh = next(core._loads_in_two_parts(spark, folder, "profiles"))[0]
    date_profiles.renew(spark, pipeline.live_table(spark, wh), wh.date_profiles)
    pipeline.load_occupancy(t.feed_events, wh)
    pipeline.incremental_enrich(spark, t.meter_inventory, wh)
    date_profiles.renew(spark, pipeline.live_table(spark, wh), wh.date_profiles)
    table = enriched(spark, folder).selectExpr("*", "cast(event_timestamp as date) as day").toPandas()
    for span in (("2026-03-08", "2026-03-21"), ("2026-03-02", "2026-03-02"), ("1900-01-01", "2100-01-01"), ("2030-01-01", "2030-01-02")):
        rows = table[[d is not None and span[0] <= str(d) <= span[1] for d in table.day]]
        got = {r.column_name: r for r in date_profiles.profile_span(spark, wh.date_profiles, *span).collect()}
        assert len(got) == 6
        for name, r in got.items():
            values = rows[name].dropna()
            assert (r.rows, r.nulls) == (len(rows), len(rows) - len(values)), (span, name)
            assert abs(r.distinct_estimate - values.nunique()) <= 0.05 * values.nunique() + 1
            ranked = sorted(v.timestamp() if name == "event_timestamp" else v for v in values) if name in ("event_timestamp", "latitude", "longitude") else []
            for q, share in date_profiles.QUANTILES.items():
                if not ranked:
                    assert r[q] is None
                    continue
                places = [i for i, v in enumerate(ranked, 1) if math.isclose(v, r[q], abs_tol=1e-9)]
                assert min(abs(i - math.ceil(share * len(ranked))) for i in places) <= max(0.02 * len(ranked), 1)


def test_a_load_renews_only_the_dates_it_changed(spark, scratch):
    wh = Warehouse(scratch)
    days = []
    for hour, day in enumerate(("2024-01-05", "2024-01-06", "2024-01-06", "2024-01-07")):
        pipeline.load_occupancy(feed(spark, [(f"S{hour}", "VACANT", f"{day} 08:00:00", f"b{hour}", L2.replace(hour=hour)), *BATCH_1[4:5]]), wh)
        pipeline.incremental_enrich(spark, inventory(spark), wh)
        days.append([d.day for d in date_profiles.renew(spark, pipeline.live_table(spark, wh), wh.date_profiles)])
    assert days[0] == [5] and 5 not in days[3] and 7 in days[3]
    row = date_profiles.profile_span(spark, wh.date_profiles, "2024-01-06", "2024-01-06").where("column_name = 'spaceid'").first()
    assert (row.rows, row.nulls, row.distinct_estimate) == (2, 0, 2)
