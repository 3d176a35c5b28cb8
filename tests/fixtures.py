"""Small hand-written parking tables with the awkward rows the jobs must handle."""

from datetime import datetime

from curbside.schemas import FEED_EVENTS, METER_INVENTORY

T = "2024-01-01T{}:00:00.000"
L1 = datetime(2024, 1, 1, 10, 0, 5)
L2 = datetime(2024, 1, 1, 11, 0, 7)

BATCH_1 = [
    ("A", "VACANT", T.format("08"), "raw/poller-000/b1.json", L1),
    ("A", "VACANT", T.format("08"), "raw/poller-000/b1.json", L1),     # exact duplicate
    ("B", "VACANT", T.format("08"), "raw/poller-000/b1.json", L1),     # conflict within a batch
    ("B", "OCCUPIED", T.format("08"), "raw/poller-000/b1.json", L1),   # wins the conflict
    ("C", "VACANT", "n/a", "raw/poller-000/b1.json", L1),              # NULL timestamp
    ("Z", "VACANT", T.format("08"), "raw/poller-000/b1.json", L1),     # not in the inventory
]
BATCH_2 = [
    ("A", "OCCUPIED", T.format("08"), "raw/poller-000/b2.json", L2),   # key already stored
    ("A", "OCCUPIED", T.format("09"), "raw/poller-000/b2.json", L2),
    ("D", "VACANT", T.format("01"), "raw/poller-000/b2.json", L2),     # late arrival
    ("E", "VACANT", T.format("09"), "raw/poller-000/b2.json", L2),     # just outside 500 m
    ("F", "VACANT", T.format("09"), "raw/poller-000/b2.json", L2),     # matched, no coordinates
]


def _inv(spaceid, blockface, lat, lng):
    latlng = None if lat is None and lng is None else (lat, lng)
    return (spaceid, blockface, "Single-Space", "FLAT", "$1.00", "2HR", latlng)


INVENTORY = [
    _inv("A", "100 MAIN ST", "34.0522", "-118.2437"),
    _inv("A", "100 MAIN ST", None, None),            # duplicate that loses
    _inv("B", "200 Main St", "34.0532", "-118.2437"),
    _inv("C", "", "34.0522", "-118.2427"),
    _inv("D", None, "34.0566", "-118.2437"),
    _inv("E", "1000 ROSE AVE", "34.0567", "-118.2437"),
    _inv("F", "300 O'FARRELL ST", None, None),
    _inv("G", "400 BROADWAY", "0", "0"),              # no events; zero kept
]

POINT = (34.0522, -118.2437)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_EVENTS)


def inventory(spark):
    return spark.createDataFrame(INVENTORY, METER_INVENTORY)
