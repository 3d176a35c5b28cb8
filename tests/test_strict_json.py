"""Documents that a lenient parser would cut short or rewrite."""

import pytest
from pyspark.sql import functions as F

from curbside.functions.text import decimal_to_double
from curbside.functions.time import parse_event_time
from curbside.operators.components import connected_components
from curbside.plans.replies import parse_replies
from curbside.sources.raw_json import scan_documents, validate_documents

A, B = '{"spaceid": "A", "occupancystate": "VACANT", "eventtime": "t"}', '{"spaceid": "B"}'


def _ids(spark, body):
    docs = spark.createDataFrame([("f", body)], "file_name string, body string")
    return [r.spaceid for r in scan_documents(docs).orderBy("element_index").collect()]


@pytest.mark.parametrize("body, ids", [
    (f"[{A}]\n", ["A"]), (f"[{A}][{B}]", []), (f"{A}\n\t\n{B}", ["A", "B"]), (f"{A} trailing", []), (f'[{A}],"x":[{B}]', []),
    (f'[{A}],"value":[{B}]', []), (f'[{A}],"end":1}}', []), (f'[{{"spaceid": "A", "spaceid": "B", "x": 1, "x": 2}}, {A}]', ["B", "A"]),
    ("[]", []), ("\n\t ", []), ('[{"spaceid": "q \\\\\\" 1, 2"}]', ['q \\" 1, 2']),
])
def test_whole_bodies_only(spark, body, ids):
    assert _ids(spark, body) == ids


@pytest.mark.parametrize("number", ["12.50", "5.0", "1e3", "-0", "123456789012345678901234567890123456789012"])
def test_numbers_keep_their_text(spark, number):
    assert _ids(spark, f'[{{"spaceid": {number}}}]') == [number]
    docs = spark.createDataFrame([("f", f'[{{"spaceid":{number},"occupancystate":"a 1, 2","eventtime":"t"}}]')], "file_name string, body string")
    assert [tuple(r) for r in validate_documents(docs).select("spaceid", "occupancystate", "reason").collect()] == [
        (number, "a 1, 2", "wrong_type")]


def test_blank_documents_give_no_rows(spark):
    docs = spark.createDataFrame([("f", "\n\t"), ("g", ""), ("h", "[")], "file_name string, body string")
    assert [r.file_name for r in validate_documents(docs).collect()] == ["h"]


def test_replies_must_be_one_object(spark):
    # Made-up replies.
    texts = ['{"insightful_response": "a", "spots": [{"id": 7.50, "id": 7.50}]}', '{"insightful_response": "a"} trailing', "[1]"]
    df = spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply_text string")
    got = parse_replies(df).orderBy("reply_id").collect()
    assert [r.ok for r in got] == [True, False, False] and got[0].spots[0].id == "7.50"


def test_long_chain_is_one_component(spark):
    nodes = spark.range(1000)
    edges = spark.range(999).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    flipped = edges.select((999 - F.col("src")).alias("src"), (999 - F.col("dst")).alias("dst"))
    assert [r.component for r in connected_components(nodes, flipped).select("component").distinct().collect()] == [0]


def test_numbers_and_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("34.05", "2026-03-04T08:15:02"), ("34.05\n", "2026-03-04T08:15:02\n")], "n string, t string")
    got = rows.select(decimal_to_double(F.col("n")), parse_event_time(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(34.05, True), (None, False)]
