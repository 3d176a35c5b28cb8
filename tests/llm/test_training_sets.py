"""Operators that prepare training sets, against plain readings of small, made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import decontamination, fill_in_middle, whitening

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(8)
    parts = ["a", "bc", "é", "漢字", "😀", " ", "  ", "\n", "\t", ",", "<", "<P", ">", "x1"]
    found = [None, "", " ", "\n \n", "word", " word", "word ", "a <M> b", "<<P", "y" * 3000]
    found += ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(600)]
    return found + [" ".join(rnd.choice(["long", "é", "text"]) for _ in range(400_000))]


def test_middles_are_cut_between_words_and_restored(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("x")).repartition(3)
    found = fill_in_middle.rearrange(df)
    got = {r.doc_id: r for r in found.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()}
    forms = set()
    for i, text in enumerate(texts):
        text = text or ""
        units, digest = UNIT.findall(text), hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        expected = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text) and h3 % 100 < 50:
            expected = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 80 else ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        r = got[i]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *expected), text[:80]
        assert r.back == text
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def _leaks(text, benchmark, window=10):
    """Hit words and items, by comparing all windows."""
    words, hit, items, longest = LETTERS.findall(_lower(text)), set(), set(), 0
    for item, passage in benchmark:
        own = LETTERS.findall(_lower(passage))
        size = min(window, len(own))
        known = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1 if own else 0):
            if tuple(words[k:k + size]) in known:
                hit |= set(range(k, k + size))
                items.add("" if item is None else str(item))
                longest = max(longest, *(next((n for n in range(size, len(own) - j + 1) if words[k:k + n + 1] != own[j:j + n + 1] or j + n == len(own)), 0)
                                         for j in range(len(own) - size + 1) if own[j:j + size] == words[k:k + size]))
    return len(words), len(hit), longest, sorted(items), hit


@pytest.fixture(scope="module")
def leaked():
    rnd = random.Random(3)
    vocabulary = ["a", "b", "É", "d4", "e"]

    def words(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    benchmark = [(k, " ".join(words(rnd.randint(8, 40)))) for k in range(20)]
    benchmark += [(20, "Short one"), (21, "single"), (22, None), (23, "?!"), (24, "a " * 30), (3, "other text, Same id"), (None, "no id here")]
    docs = [None, "", "!!", "single", "x short, ONE y", "a " * 200, "no  id here", "short", benchmark[0][1], f"q {benchmark[1][1]}"]
    for _ in range(150):
        own = words(rnd.randint(0, 30))
        for _ in range(rnd.randint(0, 3)):
            passage = LETTERS.findall(_lower(rnd.choice(benchmark[:20])[1]))
            at = rnd.randint(0, len(passage))
            own += [*passage[at:at + rnd.randint(5, 30)], *rnd.choices(["z", "b", "a"], k=2)]
        docs.append(rnd.choice([" ", ", ", "\n"]).join(own))
    return docs, benchmark


def test_leaks_equal_a_comparison_of_all_windows(spark, leaked, monkeypatch):
    docs, benchmark = leaked
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("found", F.lit("x")).repartition(3)
    tests = spark.createDataFrame(benchmark, "item_id long, text string")
    expected = {i: _leaks(t, benchmark) for i, t in enumerate(docs)}
    for block in (decontamination.BLOCK, 300):  # in one block, and in several
        monkeypatch.setattr(decontamination, "BLOCK", block)
        got = {r.doc_id: r for r in decontamination.find_leaks(df, tests).collect()}
        for i, (n, hits, longest, items, hit) in expected.items():
            r = got[i]
            assert (r.n_words, r.n_hit, r.longest, r["items"]) == (n, hits, longest, items), docs[i]
            assert {k for s in r.spans for k in range(s.start, s.end)} == hit
    kept = decontamination.drop_leaked(df, tests)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}


def test_whitening_equals_a_plain_computation(spark):
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(60, 6)) @ rnd.normal(size=(6, 6))
    rows = [(i, base[k].tolist()) for i, k in enumerate([*range(60), *[7] * 40, *[8] * 3])]
    odd = [(200, None), (201, [None, *[1.0] * 5]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    for weighted in (True, False):
        fit = x if weighted else np.unique(x, axis=0)
        n, total = len(fit), fit.sum(0)
        covariance = np.cov(fit.T, bias=True)
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
        got = sorted(whitening.whiten(df, components=4, weighted=weighted).collect())
        assert [r.vec_id for r in got] == [i for i, _ in rows] and {r.n for r in got} == {n}
        assert [int(r.deviation) for r in got] == ((n * x - total) ** 2).sum(1).tolist()
        w = np.array([r.whitened for r in got])
        plain = (x - total / n) @ axes / np.sqrt(values)
        assert np.allclose(w * np.sign(w[0]), plain * np.sign(plain[0]), atol=1e-8)
        assert np.allclose(got[0].explained, values / np.trace(covariance)) and got[0].identity_error < 1e-9


def test_whitening_of_equal_large_and_unequal_vectors(spark):
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<float>")
    assert [(r.deviation, r.whitened) for r in whitening.whiten(equal).collect()] == [(0, [])] * 5
    assert whitening._squares(np.array([[2 ** 40, 1], [3, 4]])) == [2 ** 80 + 1, 25]
    with pytest.raises(ValueError):
        whitening.whiten(equal.union(spark.createDataFrame([(9, [1.0])], equal.schema)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert fill_in_middle.rearrange(docs).collect() == decontamination.find_leaks(docs, tests).collect() == []
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    odd = spark.createDataFrame([(None, None), (None, "a text"), (3, None), (4, "b"), (4, "b")], docs.schema)
    assert fill_in_middle.rearrange(odd).count() == decontamination.find_leaks(odd, tests).where("n_hit = 0").count() == 5
