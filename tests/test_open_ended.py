"""Queries without an exact result: held-out accuracy and round trips."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from curbside.jobs.analytics import occupancy_by_blockface_hour
from curbside.jobs.common import history, inventory
from curbside.plans.forecast import forecast_vacancy, holdout_error
from curbside.plans.geocode import fuzzy_geocode


def test_forecast_beats_city_wide_share_on_held_out_week(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    by_hour = occupancy_by_blockface_hour(spark, folder).cache()
    hist, inv = history(spark, folder), inventory(spark, folder)
    for cutoff in (datetime(2026, 3, 20, 8), datetime(2026, 3, 26, 17)):
        err = holdout_error(by_hour, hist, inv, cutoff).first()
        assert err.hours > 0
        assert err.model_mae <= err.baseline_mae
    fc = forecast_vacancy(by_hour, hist, inv, horizon_hours=24)
    stats = fc.agg(F.count(F.lit(1)).alias("n"), F.min("p_vacant").alias("lo"), F.max("p_vacant").alias("hi"),
                   F.countDistinct("blockface").alias("b")).first()
    assert stats.n == stats.b * 24 and 0.0 <= stats.lo <= stats.hi <= 1.0


def test_fuzzy_geocode_recovers_typos(spark):
    gazetteer = [(f"{n} {s}, LOS ANGELES, CA", 1, 34.0 + n / 1000, -118.0 - n / 1000, None)
                 for n in (100, 120, 2400, 512) for s in ("N MAIN ST", "W ROSE AVE", "S SPRING ST")]
    cands = spark.createDataFrame(gazetteer, "address_key string, match_rank int, lat double, lng double, "
                                             "display_name string")
    queries = ["100 n main st", "100 N MIAN ST", "2400 W ROSE AV", "512 S SPRNG ST", "120 W ROSE",
               "999 NOWHERE LN", "", "100   N   Main  St", "spring st", "N MAIN ST"]
    got = {r.address: r for r in fuzzy_geocode(spark.createDataFrame([(q,) for q in queries], "address string"),
                                                cands).collect()}
    assert got["100 n main st"].method == "exact"
    assert got["100   N   Main  St"].method == "exact"
    assert got["100 N MIAN ST"].address_key == "100 N MAIN ST, LOS ANGELES, CA"
    assert got["2400 W ROSE AV"].address_key == "2400 W ROSE AVE, LOS ANGELES, CA"
    assert got["512 S SPRNG ST"].address_key == "512 S SPRING ST, LOS ANGELES, CA"
    assert got["120 W ROSE"].address_key == "120 W ROSE AVE, LOS ANGELES, CA"
    assert got["spring st"].address_key == "100 S SPRING ST, LOS ANGELES, CA"
    assert got["N MAIN ST"].address_key == "100 N MAIN ST, LOS ANGELES, CA"
    assert not got["999 NOWHERE LN"].resolved and not got[""].resolved
