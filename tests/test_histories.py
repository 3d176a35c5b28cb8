"""Meter versions, rewritten histories and states at given moments, on small tables."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from curbside.jobs.common import history, tables
from curbside.operators.merge import read_history, read_settled
from curbside.plans import meter_history, pipeline, staleness
from curbside.plans.pipeline import Warehouse
from curbside.schemas import FEED_EVENTS, INVENTORY_SNAPSHOTS
from tests.fixtures import BATCH_1, BATCH_2, L1, feed


def _pulls(spark, *pulls):
    rows = [(date(2024, 1, day), space, "1 A ST", "Single", "FLAT", "$1", limit, ("34.0", "-118.0"))
            for day, meters in pulls for space, limit in meters.items()]
    return spark.createDataFrame(rows, INVENTORY_SNAPSHOTS)


def test_meter_versions_from_pull_to_pull(spark, scratch):
    first = (1, {"A": "1HR", "B": "1HR", None: "2HR"})
    second = (3, {"A": "2HR", None: "2HR"})
    third = (4, {"A": "2HR", "B": "1HR"})

    def stored(path):
        return sorted(((r.spaceid or "", r.valid_from.day, r.valid_to and r.valid_to.day, r.timelimit)
                       for r in meter_history.read_versions(spark, path).collect()))

    assert not meter_history.load_pulls(_pulls(spark), f"{scratch}/steps") and stored(f"{scratch}/steps") == []
    for pull in (first, second, third):
        assert meter_history.load_pulls(_pulls(spark, pull), f"{scratch}/steps")
        before = stored(f"{scratch}/steps")
        assert not meter_history.load_pulls(_pulls(spark, pull), f"{scratch}/steps")  # the same again
        assert not meter_history.load_pulls(_pulls(spark), f"{scratch}/steps")  # an empty pull
        assert stored(f"{scratch}/steps") == before
    assert before == [("", 1, 4, "2HR"), ("A", 1, 3, "1HR"), ("A", 3, None, "2HR"), ("B", 1, 3, "1HR"), ("B", 4, None, "1HR")]
    meter_history.load_pulls(_pulls(spark, first, second, third), f"{scratch}/once")
    assert stored(f"{scratch}/once") == before


def test_rewritten_history(spark, scratch):
    wh = Warehouse(scratch)
    for hour, row in enumerate(BATCH_1 + BATCH_2):  # each hour settles the rows of the one before
        pipeline.load_occupancy(feed(spark, [(*row[:4], L1 + timedelta(hours=hour))]), wh)
    old = read_history(spark, wh.occupancy)
    before, rows = set(read_settled(spark, wh.occupancy).inputFiles()), Counter(old.collect())
    assert pipeline.compact(spark, wh)
    new = read_history(spark, wh.occupancy)
    after = set(read_settled(spark, wh.occupancy).inputFiles())
    assert Counter(new.collect()) == rows == Counter(old.collect())
    assert len(after) < len(before) and not after & before
    assert not pipeline.compact(spark, wh)  # nothing new
    pipeline.load_occupancy(feed(spark, BATCH_1 + BATCH_2), wh)
    assert Counter(read_history(spark, wh.occupancy).collect()) == rows
    pipeline.load_occupancy(feed(spark, [("Y", *BATCH_1[0][1:])]), wh)
    assert read_history(spark, wh.occupancy).count() == sum(rows.values()) + 1
    assert pipeline.compact(spark, wh)


def test_long_lasting_states_are_not_spread_over_their_hours(spark):
    day = [datetime(2024, 1, 1), datetime(2024, 3, 1)]
    events = [("A", "VACANT", day[0]), ("A", "OCCUPIED", day[1]), ("B", "OCCUPIED", day[0]), ("B", "X", day[0] + timedelta(minutes=35))]
    history = spark.createDataFrame([(s, state, t.replace(tzinfo=UTC)) for s, state, t in events], "spaceid string, occupancystate string, event_timestamp timestamp")
    # The last event of A lands two hours late.
    feed = spark.createDataFrame([(s, state, t.isoformat(), "b", t + timedelta(hours=2 if t == day[1] else 0)) for s, state, t in events], FEED_EVENTS)
    shares = staleness.stale_state_share(history, feed)
    assert shares._jdf.queryExecution().optimizedPlan().toString().count("explode(sequence(") == 1  # the loads of all spaces together
    got = [(r.vacant_seconds, r.taken_seconds, r.missed_seconds) for r in shares.orderBy("loaded_at").collect()]
    hours = 60 * 24
    assert len(got) == hours + 3
    assert got[:hours - 1] == [(3600.0, 0.0, 0.0)] * (hours - 1)
    assert got[hours - 1:] == [(3600.0, 300.0, 0.0)] + [(3600.0, 3600.0, 0.0)] * 2 + [(0.0, 0.0, 0.0)]
