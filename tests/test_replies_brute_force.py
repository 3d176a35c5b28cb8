"""Reply parsing against a plain-Python reading of the same rules."""

import json
import os

import pytest

from curbside.plans.replies import FALLBACK_MESSAGE, SPOT_FIELDS, parse_replies
from curbside.sources.tables import read_table
from tests.test_documents_brute_force import _PARSE, _text


def _clean(text):
    t = text.strip()
    if t.startswith("```json"):
        t = t[7:]
    elif t.startswith("```"):
        t = t[3:]
    if t.endswith("```"):
        t = t[:-3]
    return t.strip()


def _parse(text):
    try:
        v = json.loads(_clean(text), **_PARSE)
    except ValueError:
        return (False, None, None)
    if not isinstance(v, dict):
        return (False, None, None)
    message = _text(v.get("insightful_response"))
    spots = v.get("spots")
    spots = spots if isinstance(spots, list) else []
    rows = [tuple(_text(s.get(f)) if isinstance(s, dict) else None for f in SPOT_FIELDS) for s in spots]
    return (True, message if message else FALLBACK_MESSAGE, rows)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_replies_match_python_reading(spark, data_dir, sub):
    replies = read_table(spark, os.path.join(data_dir, sub), "chat_replies")
    expected = {r.reply_id: _parse(r.reply_text) for r in replies.select("reply_id", "reply_text").collect()}
    got = {r.reply_id: (r.ok, r.message, None if r.spots is None else [tuple(s) for s in r.spots])
           for r in parse_replies(replies).collect()}
    assert got == expected
