"""Document operators against plain readings of small, made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import byte_pairs, exact_dedup, jaccard_join, packing, pseudonyms, quality, secret_scan, substring_dedup
from curbside.llm.automaton import Automaton

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, keep_id string, kept string, ids string, n_words string, component_id string"


def made_up(seed=5):
    """Copies, near copies, shared passages, odd characters, empty, NULL and long texts."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 6))) for _ in range(400)]

    def words(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    passage, texts = words(30), [None, None, "", " \n\t", "one", "one", "One two three", "a b a b a b a b a b a b", "x" * 5000]
    for _ in range(12):
        base = words(rnd.randint(60, 200))
        texts.append(" ".join(base))
        texts.append("  \n".join(base))
        for _ in range(3):
            near = list(base)
            for _ in range(rnd.choice((1, 2, 5))):
                near[rnd.randrange(len(near))] = "edited"
            texts.append(" ".join(near))
        texts.append(" ".join(words(40) + passage + words(40)))
    texts.append("\n".join(" ".join(words(12)) for _ in range(400)))
    ids = list(range(10, 10 + len(texts)))
    rnd.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z", "w", "c") for i, t in rows], SCHEMA).repartition(3)


def test_copy_groups(docs, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.copy_groups(docs).collect()}
    assert got == {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}


def test_similar_groups(docs, rows):
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and name[a] != name[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {i: new if n == old else n for i, n in name.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), name[i]) for i in sets}
    assert {r.doc_id for r in jaccard_join.drop_similar(docs).collect()} == set(name.values())


def test_link_groups_with_many_unrelated_and_chained_sets():
    rnd = np.random.default_rng(3)
    sets = [np.unique(rnd.integers(0, 1 << 60, 50, np.uint64)) for _ in range(30)]
    for _ in range(60):  # chains: each a few values away from an earlier set
        s = sets[rnd.integers(len(sets))].copy()
        s[rnd.integers(0, len(s), 5)] = rnd.integers(0, 1 << 60, 5, np.uint64)
        sets.append(np.unique(s))
    name = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = [new if n == old else n for n in name]
    got = jaccard_join.link_groups(sets)
    assert len(set(zip(got.tolist(), name, strict=True))) == len(set(name)) == len(set(got.tolist()))


def test_repeats(docs, rows):
    seen, expected = set(), {}
    for i, t in sorted(rows):
        w, gone = WORD.findall(t or ""), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()} == expected


def test_repeats_around_a_common_passage(spark):
    passage = " ".join(f"common{k}" for k in range(30))
    texts = [" ".join([*(f"a{i}x{k}" for k in range(20)), passage, *(f"b{i}x{k}" for k in range(20))]) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.id: r for r in substring_dedup.remove_repeats(docs, "id").collect()}
    assert got[0].kept == texts[0] and all(got[i].kept == texts[i].replace(passage + " ", "") for i in range(1, 1500))
    assert substring_dedup._segments(docs).groupBy(substring_dedup._shard()).count().agg(F.max("count")).first()[0] <= substring_dedup.OFTEN


def test_repeats_of_windows_dealt_out_one_by_one(docs, rows, monkeypatch):
    expected = sorted(map(tuple, substring_dedup.remove_repeats(docs).collect()))
    monkeypatch.setattr(substring_dedup, "OFTEN", 3)
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).collect())) == expected


def test_quality_statistics_and_verdicts(docs, rows, spark):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, t in rows:
        t, w = t or "", WORD.findall(t or "")
        found = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {k + d for k in range(len(w) - 2) if found[tuple(w[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r.base_failed and r.kept)
    clean = " ".join(f"word{i}" for i in range(120))
    mixed = spark.createDataFrame([(i, clean + str(i)) for i in range(60)] + [
        (100 + i, " ".join(f"word{i}###" for i in range(120))) for i in range(6)], "doc_id long, text string")
    assert {r.doc_id for r in quality.drop_poor(mixed).collect()} == set(range(60))


def test_repeated_words_of_very_long_texts_and_symbols(spark):
    df = spark.createDataFrame([(1, 1_500_000, "a b c # <x> a b c $"), (2, 0, "*|& %")], "doc_id long, n long, more string")
    df = df.select("doc_id", F.when(F.col("n") > 0, F.concat_ws(" ", F.array_join(F.sequence(F.lit(0).cast("long"), "n").cast("array<string>"), " "), "more"))
                   .otherwise(F.col("more")).alias("text"))
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_symbols) for r in quality.with_statistics(df, "doc_id", "text").collect()}
    assert got == {1: (1_500_010, 6, 4), 2: (2, 0, 4)}


def test_secrets(spark):
    # Made-up credentials and fragments of such.
    parts = ["password", "passwd", "SECRET", "token", "api_key", "APIKey", "=", ":", " ", "'", '"', "abcdefgh", "é", "AKIA",
             "ABCDEFGH1234", "0123456789abcdef", "ff", "-", "==", "\n", "x"]
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(parts) for _ in range(25)) for _ in range(500)] + ["", None]
    rules = {
        "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.s if s.kind in rules] for r in df.select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).collect()}
    for i, t in enumerate(texts):
        found = [(m.start(), list(rules).index(k), k, m.end()) for k, (p, g, n) in rules.items()
                 for m in re.finditer(p, t or "") if len(m[g]) >= n]
        assert got[i] == [(k, a, b) for a, _, k, b in sorted(found)]
    masked = {r.doc_id: r.text for r in secret_scan.redact(df).collect()}
    assert masked[501] is None and all(bool(got[i]) <= ("[secret]" in masked[i]) for i in range(500))


def test_tokens_of_common_services(spark):
    # Made-up tokens in the form of real ones, put together here so that they aren't taken for such.
    body = "Ab3dEf6hIj9kLm2n" * 3
    tokens = {"hub_token": "github_pat" + f"_{body}", "chat_token": "xox" + f"b-1234567890-{body}", "cloud_key": "AI" + f"za{body[:35]}",
              "pay_key": "sk" + f"_live_{body}", "web_token": "eyJ" + f"hbGciOi.eyJ{body}.{body}"}
    df = spark.createDataFrame([(k, f"é use {t}, please") for k, t in tokens.items()], "kind string, text string")
    for r in df.select("*", secret_scan.secret_spans(F.col("text")).alias("s")).collect():
        assert [tuple(s) for s in r.s] == [(r.kind, 6, 6 + len(tokens[r.kind]))]
    assert {r.text for r in secret_scan.redact(df).collect()} == {"é use [secret], please"}


def test_private_keys_go_as_a_whole(spark):
    # Made-up lines in the form of keys.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Ab3/" * 16
    about = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,5F00\n\n"
    texts = {
        f"é {begin}\n{line}\n{line}\nQz9=\n{end}\nmore text": "é [secret]\nmore text",
        f"{begin}\r\n{about}{line}\r\nQz9=\r\n{end} more": "[secret] more",
        f"{begin}\n{about}{line}\n{line}\nQz9=\n\nmore text": "[secret]\n\nmore text",
        f'k = "{begin}\\n{line}\\nQz9=\\n{end}\\n"': 'k = "[secret]\\n"',
        f"{begin}\n{line[:20]}": "[secret]", f"{begin}\nis how it begins": "[secret]\nis how it begins",
        f"{begin}\n{line}\n{end} and {begin}\n{line}\n{end}": "[secret] and [secret]"}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in secret_scan.redact(df).collect()] == list(texts.values())


def test_automaton_finds_what_expressions_match():
    patterns = ["ab*c", "[^a-c]{2,3}d", "(x|yz)+", "a.c?"]
    machine, rnd = Automaton(patterns, anywhere=True), random.Random(1)
    for _ in range(2000):
        data = "".join(rnd.choice("abcdxyz\n") for _ in range(12))
        assert machine.hits(data.encode()) == any(re.search(p, data) for p in patterns)


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    texts = ["card 4111 1111 1111 1111, again 4111111111111111.", "not one: 4111111111111112", "on 2024-02-29 and 2024-02-30",
             "31.12.1999, 12/31/1999", "ann.b@example.com or +1 (319) 555-5132", "from 10.0.0.1 to 300.0.0.1", None, "", "a" * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_pseudonyms", F.lit("x"))
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    assert [got[i].n_pseudonyms for i in range(9)] == [2, 0, 1, 2, 2, 1, 0, 0, 0]
    first, second = re.findall(r"\d[\d ]+\d", got[0].text)
    digits = [int(c) for c in second]
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", first) and first.replace(" ", "") == second != "4111111111111111"
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d and 2024-02-30", got[2].text) and "2024-02-29" not in got[2].text
    assert re.fullmatch(r"[a-z]{3}\.[a-z]@example\.com or \+1 \(\d{3}\) \d{3}-\d{4}", got[4].text)
    assert got[6].text is None and got[8].text == texts[8]
    numbers = spark.range(6 * 7).select(pseudonyms.permute_number(F.col("id"), 6, 7, "k", "t").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(42))


def test_pseudonyms_of_cards_and_phones_beside_other_numbers(spark):
    # Made-up personal data.
    cards = [
        ("", "4111 1111 1111 1111", " 12/27"), ("", "4111111111111111", " 123"), ("room 12 ", "4111111111111111", ""),
        ("in 2024 ", "4111 1111 1111 1111", " 2027"), ("", "3782 822463 10005", " 1234"), ("", "411111 1111111111", ""),
        ("", "4111 1111 1111 1111", " from 10.0.0"), ("5512 ", "4111-1111-1111-1111", "")]
    pairs = ["4111111111111111 5500000000000004", "4111 1111 1111 1111 319 555 5132", "4111111111111111 2024-02-29",
             "4111111111111111 10.0.0.1", "4111111111111111 4111111111111111"]
    phones = ["+44 20 7946 0958", "+49 (0)30 123456", "+353 1 496 0123", "+4930123456"]
    df = spark.createDataFrame(list(enumerate([*map("".join, cards), *pairs, *phones])), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    for i, (before, card, after) in enumerate(cards):
        new = got[i].text.removeprefix(before).removesuffix(after)
        assert got[i].n_pseudonyms == 1 and new != card and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", card), card
    for i, text in enumerate(pairs, len(cards)):
        assert got[i].n_pseudonyms == 2, text
    for i, text in enumerate(phones, len(cards) + len(pairs)):
        code = re.match(r"\+(44|49|353)", text)[0]
        assert got[i].n_pseudonyms == 1 and got[i].text != text and got[i].text.startswith(code), text
        assert re.sub(r"\d", "0", got[i].text) == re.sub(r"\d", "0", text)


def test_pseudonyms_of_social_security_account_and_long_network_numbers(spark):
    # Made-up personal data.
    texts = ["ssn 123-45-6789.", "000-12-3456 and 666-12-3456", "to DE89 3704 0044 0532 0130 00 or DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19",
             "DE88 3704 0044 0532 0130 00", "from 2001:db8:0:0:8a2e:370:7334:1, fe80::1ff:fe23:4567", "std::vector a::b at 12:30:45", "AB12 4111 1111 1111 1111"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.text, r.n_pseudonyms) for r in pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect()]
    assert [n for _, n in got] == [1, 0, 2, 1, 0, 2, 0, 1]
    assert re.fullmatch(r"ssn (?!123-45-6789)\d{3}-\d\d-\d{4}\.", got[0][0])
    spaced, whole = re.findall(r"DE[\d ]*\d", got[2][0])
    for account in (spaced, whole, got[3][0]):
        own = account.replace(" ", "")
        assert account not in texts[2] + texts[3] and int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1
    assert re.fullmatch(r"from [0-9a-f:]+, [0-9a-f]{4}::[0-9a-f]{3}:[0-9a-f]{4}:[0-9a-f]{4}", got[5][0]) and "2001:" not in got[5][0]
    assert all(got[i][0] == texts[i] for i in (1, 4, 6))
    numbers = spark.range(898 * 99).selectExpr("format_string('%03d-%02d-0001', id div 99 + 1 + int(id div 99 >= 665), id % 99 + 1) AS m")
    new = numbers.select(pseudonyms._social(F.col("m"), "k").alias("p"))
    assert new.distinct().count() == 898 * 99 and new.where("p IS NULL OR p LIKE '666%' OR p LIKE '%-00-%'").count() == 0


def _tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_byte_pairs_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    vocabulary = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary)
    got = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()}
    assert all(got[i].ids == library.encode(t or "").ids and got[i].decoded == (t or "") for i, t in rows)
    words, rnd = byte_pairs.Vocabulary(vocabulary), random.Random(4)
    for _ in range(1500):
        t = "".join(rnd.choice(["a", "b", " ", "\n", "\t", "'s", "1", "<|endoftext|>", "é", "　", "\x1c", "\x85", ".", "😀", "\0"])
                    for _ in range(40))
        assert np.frombuffer(words.encode([t])[0], np.int32).tolist() == library.encode(t).ids


def test_texts_without_blanks_are_not_remembered(monkeypatch):
    monkeypatch.setattr(byte_pairs, "LETTERS", 50_000)
    rnd = random.Random(7)
    texts = ["".join(chr(rnd.randint(0x4E00, 0x9000)) for _ in range(1500)) for _ in range(40)] + ["x" * 5000, "ordinary words"]
    words = byte_pairs.Vocabulary(_tokenizer("byte_bpe_50k.json"))
    encoder = packing.Encoder(_tokenizer("word_bpe_49k.json"))
    for _ in range(2):
        assert [words.decode(np.frombuffer(i, np.int32).tolist()) for i in words.encode(texts)] == texts
        assert encoder.encode(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert max(map(len, [*words.known, *encoder, *encoder.words])) <= 64


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(_tokenizer("word_bpe_49k.json"))
    tokens = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in rows}
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=1, size=256).collect()
    covered, sequences = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == covered[p.doc_id] and p.doc_tokens == len(tokens[p.doc_id])
        assert zlib.crc32(p.ids) == zlib.crc32(tokens[p.doc_id][p.start:p.start + p.length].tobytes())
        covered[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered == {i: len(t) for i, t in tokens.items()}
    fills = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        fills.append(end)
    assert max(fills) <= 256 and sum(f < 256 for f in fills) <= docs.rdd.getNumPartitions()


OPERATORS = {
    "copies": exact_dedup.copy_groups, "first copies": exact_dedup.drop_copies, "similar": jaccard_join.similar_groups,
    "distinct": jaccard_join.drop_similar, "repeats": substring_dedup.remove_repeats, "quality": quality.judge_quality,
    "good": quality.drop_poor, "secrets": secret_scan.redact, "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "k"),
    "tokens": lambda d: byte_pairs.encode(d, _tokenizer("byte_bpe_50k.json")),
    "packing": lambda d: packing.pack_documents(d, _tokenizer("word_bpe_49k.json"), end_id=1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_of_nulls(spark, name):
    empty = spark.createDataFrame([], SCHEMA)
    assert OPERATORS[name](empty).collect() == []
    text = " ".join(f"word{i}" for i in range(80))
    odd = spark.createDataFrame([(None, None), (None, text), (3, None), (4, text), (4, text)], "doc_id long, text string")
    n = len(OPERATORS[name](odd.select("*", *[F.lit(None).cast("string").alias(c) for c in ("keep_id", "kept", "ids")])).collect())
    assert n == {"first copies": 3, "good": 4}.get(name, 5)


def test_link_groups_of_sets_that_share_half():
    rnd = np.random.default_rng(4)
    common = rnd.integers(0, 1 << 60, 100, np.uint64)
    sets = [np.unique(np.r_[common, rnd.integers(0, 1 << 60, 100, np.uint64)]) for _ in range(3_000)]
    for i in range(0, 3_000, 10):  # and a few that link
        near = sets[i].copy()
        near[rnd.integers(0, len(near), 8)] = rnd.integers(0, 1 << 60, 8, np.uint64)
        sets.append(np.unique(near))
    want = list(range(3_000)) + list(range(0, 3_000, 10))
    assert jaccard_join.link_groups(sets).tolist() == want


def test_similar_groups_of_hot_blocks_cut_into_slices(spark, monkeypatch):
    """Near copies of one text, pages of one template and chains of copies, with
    blocks and parts so small that all of them are cut."""
    monkeypatch.setattr(jaccard_join, "HOT", 5)
    monkeypatch.setattr(jaccard_join, "PART", 900)
    rnd = np.random.default_rng(5)

    def words(n):
        return [f"w{x}" for x in rnd.integers(0, 1 << 40, n)]

    def edited(text, n):
        text = list(text)
        for at in rnd.integers(0, len(text), n):
            text[at] = words(1)[0]
        return text

    base, template = words(90), words(50)
    texts = [edited(base, int(rnd.integers(0, 4))) for _ in range(60)]
    texts += [template + words(50) for _ in range(40)]
    for _ in range(40):  # chains from earlier texts, some of which link
        texts.append(edited(texts[rnd.integers(len(texts))], 2))
    texts = [" ".join(t) for t in texts]
    sets = [set(zip(*(t.split()[k:] for k in range(5)), strict=False)) for t in texts]
    name = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if name[a] != name[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = [new if n == old else n for n in name]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert got == dict(enumerate(name))
