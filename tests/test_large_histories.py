from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from curbside.plans import analytics, forecast

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_a_forecast_reads_the_hourly_occupancy_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(seconds):
        read.add(1)
        return seconds

    rows = [(f"{k}00 MAIN ST", START + timedelta(hours=h), 3600.0, 900.0 * k) for k in range(1, 4) for h in range(50)]
    by_hour = spark.createDataFrame(rows, "blockface string, hour_start timestamp, observed_seconds double, occupied_seconds double") \
        .repartition(3).withColumn("observed_seconds", counted.asNondeterministic()("observed_seconds"))
    history = spark.createDataFrame([("A", "VACANT", START)], "spaceid string, occupancystate string, event_timestamp timestamp")
    inventory = spark.createDataFrame([("A", "100 MAIN ST")], "spaceid string, blockface string")
    assert forecast.forecast_vacancy(by_hour, history, inventory).count() == 3 * 24
    assert read.value == len(rows)


def test_approximate_spaces_are_counted_from_one_row_per_space_and_day(spark):
    rows = spark.range(6000).select(
        F.concat(F.lit("S"), F.col("id") % 40).alias("spaceid"), F.concat(F.col("id") % 4, F.lit("00 MAIN ST")).alias("blockface"),
        F.timestamp_seconds(F.lit(1_772_323_200) + F.col("id") % 2 * 86_400).alias("event_timestamp"))
    found = analytics.approx_distinct_spaces(rows)
    exact = rows.groupBy("blockface", F.to_date("event_timestamp").alias("day")).agg(F.countDistinct("spaceid").alias("n"))
    both = found.join(exact, ["blockface", "day"]).collect()
    assert len(both) == found.count() == exact.count() and all(abs(r.spaces_estimate - r.n) <= 1 for r in both)
    # Sketches are made after the groups are dealt out: no task holds one of every group.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("approx_count_distinct") < plan.index("RepartitionByExpression") < plan.index("count(1)")
