"""Raw document parsing against a plain-Python reading of the same rules."""

import json
import os
import re

import pytest

from curbside.sources.raw_json import FIELDS, scan_documents, validate_documents
from curbside.sources.tables import read_table


class Number(str):
    """A JSON number kept as its original text."""


_PARSE = dict(parse_float=Number, parse_int=Number)


def _elements(body):
    """Elements of a document, [] for blank bodies, None for an invalid one."""
    if body is None or body.strip() == "":
        return []
    try:
        whole = json.loads(body, **_PARSE)
    except ValueError:
        whole = None
    if isinstance(whole, list):
        return whole
    lines = [ln for ln in re.split(r"\r?\n", body) if ln.strip() != ""]
    try:
        return [json.loads(ln, **_PARSE) for ln in lines]
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _is_string(v):
    return isinstance(v, str) and not isinstance(v, Number)


def _expected(docs):
    scanned, checked = [], []
    for name, body in docs:
        els = _elements(body)
        if els is None:
            checked.append((name, None, None, None, None, "rejected", "invalid_document"))
            continue
        for i, el in enumerate(els):
            if not isinstance(el, dict):
                checked.append((name, i, None, None, None, "rejected", "not_object"))
                continue
            vals = tuple(_text(el.get(f)) for f in FIELDS)
            scanned.append((name, i) + vals)
            if any(el.get(f) is None for f in FIELDS):
                verdict = ("rejected", "missing_field")
            elif not all(_is_string(el.get(f)) for f in FIELDS):
                verdict = ("rejected", "wrong_type")
            else:
                verdict = ("good", None)
            checked.append((name, i) + vals + verdict)
    return scanned, checked


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_documents_match_python_reading(spark, data_dir, sub):
    docs_df = read_table(spark, os.path.join(data_dir, sub), "feed_documents")
    docs = [(r.file_name, r.body) for r in docs_df.select("file_name", "body").collect()]
    exp_scan, exp_checked = _expected(docs)
    got_scan = sorted(tuple(r) for r in scan_documents(docs_df).select(
        "file_name", "element_index", *FIELDS).collect())
    got_checked = sorted((tuple(r) for r in validate_documents(docs_df).select(
        "file_name", "element_index", *FIELDS, "status", "reason").collect()), key=repr)
    assert got_scan == sorted(exp_scan)
    assert got_checked == sorted(exp_checked, key=repr)
