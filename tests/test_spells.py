import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from curbside.operators.spells import state_spells
from curbside.plans import analytics

HISTORY = "spaceid string, occupancystate string, event_timestamp timestamp"
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _random_history(spark, spaces, events, seed=11):
    rnd, rows = random.Random(seed), []
    for k in range(spaces):
        t = START
        for _ in range(events):
            t += timedelta(seconds=rnd.choice([1, 40, 900, 3600, 7200, 50_000]))
            rows.append((f"S{k}", rnd.choice(["VACANT", "OCCUPIED", "OCCUPIED", "UNKNOWN"]), t))
    return spark.createDataFrame(rows, HISTORY)


def test_busy_spaces_have_the_same_spells_in_buckets(spark):
    history = _random_history(spark, 4, 60).where("spaceid <> 'S0' OR event_timestamp < '2026-03-05'")
    whole = sorted(map(str, state_spells(history).collect()))
    assert whole == sorted(map(str, state_spells(history, busy_events=0).collect()))
    assert whole == sorted(map(str, state_spells(history, busy_events=50).collect()))


def test_hourly_occupancy_equals_that_of_every_spell_cut_at_the_hours(spark):
    history = _random_history(spark, 12, 25)
    places = {f"S{k}": f"{k % 3}00 MAIN ST" for k in range(11)} | {"S11": None}
    inventory = spark.createDataFrame(list(places.items()), "spaceid string, blockface string")
    want = defaultdict(lambda: [0.0, 0.0, set()])
    for s in analytics.observed_spells(history).collect():
        t, end = s.started, s.until
        while t < end and places[s.spaceid]:
            hour = t.replace(minute=0, second=0, microsecond=0)
            cut = min(end, hour + timedelta(hours=1))
            cell = want[places[s.spaceid], hour]
            cell[0] += (cut - t).total_seconds()
            cell[1] += (cut - t).total_seconds() * (s.occupancystate == "OCCUPIED")
            cell[2].add(s.spaceid)
            t = cut
    rows = analytics.occupancy_by_blockface_hour(history, inventory).collect()
    got = {(r.blockface, r.hour_start): (r.observed_seconds, r.occupied_seconds, r.spaces) for r in rows}
    assert len(rows) == len(got) and got == {k: (a, b, len(c)) for k, (a, b, c) in want.items()}


def test_a_long_spell_is_not_cut_into_its_hours(spark):
    """The rows that are shuffled grow with the spells, not with the hours they last."""
    rows = [(f"S{k}", "VACANT", START + timedelta(seconds=k)) for k in range(200)] + [("S0", "OCCUPIED", START + timedelta(days=100))]
    inventory = spark.range(200).select(F.concat(F.lit("S"), "id").alias("spaceid"), F.lit("100 MAIN ST").alias("blockface"))
    hours = analytics.occupancy_by_blockface_hour(spark.createDataFrame(rows, HISTORY), inventory)
    found = hours.agg(F.count(F.lit(1)).alias("n"), F.min("spaces").alias("low"), F.max("spaces").alias("high")).first()
    assert (found.n, found.low, found.high) == (2400, 200, 200)
    plan = hours._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence(") < plan.index("Aggregate")  # the plan prints its last step first
