from pyspark.sql import functions as F

from curbside.functions.time import parse_event_time
from curbside.plans.replies import FALLBACK_MESSAGE, parse_replies, reply_markers
from curbside.sources.raw_json import scan_documents, validate_documents


def _docs(spark, bodies):
    return spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)], "file_name string, body string")


def test_scan_documents(spark):
    bodies = [
        '[{"spaceid": "A", "eventtime": "2026-03-01T00:00:00", "occupancystate": "VACANT"}, 3, {"x": 1}]',
        '{"spaceid": 12345, "occupancystate": null}\n\n{"spaceid": "B", "extra": true}',
        "[]", "", "[{\"spaceid\": \"C\"", "[\n  {\"spaceid\": \"D\"},\n  {\"spaceid\": \"D\"}\n]",
        '{"error": "rate limited"}',
    ]
    rows = sorted((r.file_name, r.element_index, r.spaceid, r.occupancystate, r.eventtime)
                  for r in scan_documents(_docs(spark, bodies)).collect())
    assert rows == [
        ("f0", 0, "A", "VACANT", "2026-03-01T00:00:00"), ("f0", 2, None, None, None),
        ("f1", 0, "12345", None, None), ("f1", 1, "B", None, None),
        ("f5", 0, "D", None, None), ("f5", 1, "D", None, None),
        ("f6", 0, None, None, None),
    ]


def test_validate_documents(spark):
    bodies = [
        '[{"spaceid": "A", "eventtime": "t", "occupancystate": "VACANT", "x": 1}, 3, {"spaceid": "B"},'
        ' {"spaceid": 7, "eventtime": "t", "occupancystate": "VACANT"}]',
        "[{\"spaceid\": \"C\"", "", "[]",
    ]
    rows = sorted(((r.file_name, r.element_index if r.element_index is not None else -1), r.status, r.reason)
                  for r in validate_documents(_docs(spark, bodies)).collect())
    assert rows == [
        (("f0", 0), "good", None), (("f0", 1), "rejected", "not_object"),
        (("f0", 2), "rejected", "missing_field"), (("f0", 3), "rejected", "wrong_type"),
        (("f1", -1), "rejected", "invalid_document"),
    ]


def test_parse_replies_and_markers(spark):
    # Reply texts below are made up for the test.
    texts = [
        '{"insightful_response": "Two spots.", "spots": [{"id": "S1", "lat": 34.05, "lng": "-118.25"},'
        ' {"id": 7, "lat": "n/a", "lng": null}]}',
        '```json\n{"insightful_response": "caf\\u00e9", "spots": []}\n```',
        '```\n{"insightful_response": ""}\n```',
        '```JSON\n{"insightful_response": "x"}\n```',
        "Sorry, no JSON here.",
        '{"insightful_response": "cut',
        '\n\n  {"spots": [{"id": "S2"}]}  \n',
    ]
    replies = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "reply_id long, reply_text string")
    parsed = {r.reply_id: r for r in parse_replies(replies).collect()}
    assert [parsed[i].ok for i in range(7)] == [True, True, True, False, False, False, True]
    assert parsed[1].message == "café" and parsed[1].spots == []
    assert parsed[2].message == FALLBACK_MESSAGE and parsed[2].spots == []
    assert parsed[3].message is None and parsed[3].spots is None
    assert parsed[0].spots[1].id == "7" and parsed[0].spots[1].lng is None
    markers = sorted((r.reply_id, r.position, r.spot_id, r.latitude, r.longitude, r.is_focus)
                     for r in reply_markers(parse_replies(replies)).collect())
    assert markers == [(0, 0, "S1", 34.05, -118.25, True), (0, 1, "7", None, None, False),
                       (6, 0, "S2", None, None, True)]


def test_event_times_at_the_edges_of_the_calendar(spark):
    micros = {"0000-01-01T00:00:00": -62_167_219_200_000_000, "1969-12-31T23:59:59.1234567": -876_544,
              "2000-02-29 00:00:00.5": 951_782_400_500_000, "9999-12-31T23:59:59.999999999": 253_402_300_799_999_999,
              "1900-02-29 00:00:00": None, "2026-03-01T24:00:00": None, "2026-03-01T23:59:60": None, "2026-00-10T00:00:00": None}
    texts = spark.createDataFrame([(t,) for t in micros], "t string")
    assert {r.t: r.m for r in texts.select("t", F.unix_micros(parse_event_time(F.col("t"))).alias("m")).collect()} == micros
