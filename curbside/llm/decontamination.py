"""Find benchmark texts that leaked into training documents.

Every batch of documents is a shard with a suffix array of its own. The words of the
benchmark get numbers; of a document, only runs of numbered words that are long enough
to hold a whole window are indexed, since nothing else can match. Every suffix of every
benchmark text is then searched in the shard: bisection narrows the range of document
suffixes that begin like it, word by word, until none is left. The length reached is the
longest verbatim match, the range holds its places.

Documents are never shuffled. The benchmark, small beside them, goes to all tasks in
blocks of a bounded size; a document meets one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import hashed_words
from curbside.session import ensure_checkpoint_dir

#: Words of a window. A benchmark text of fewer words is one window as a whole.
WINDOW = 10
#: Characters of benchmark texts that are sent to the tasks at a time.
BLOCK = 16 << 20
#: What is found in a document: hit words as ranges, and the texts that they come from.
FOUND = "struct<n_words:long,n_hit:long,longest:long,spans:array<struct<start:long,end:long>>,items:array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

#: Bytes of words as themselves in lower case, all others as blanks.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x30:0x3A] = np.arange(0x30, 0x3A)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts at a time, and how many each text has."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    plain = _LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    texts = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, texts.buffers()[1], pa.py_buffer(plain)], offset=texts.offset)
    for _, words in hashed_words(texts):
        yield words.hashes, np.diff(words.first)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...``, ``size[i]`` of them for each i."""
    return np.arange(int(size.sum())) + np.repeat(first - np.cumsum(size) + size, size)


class Tests:
    """Benchmark texts as numbered words, and their suffixes that hold a window."""

    def __init__(self, items: pa.Array, texts: pa.Array, window: int):
        parts = list(_words(texts))
        hashes = np.concatenate([h for h, _ in parts]) if parts else np.zeros(0, np.uint64)
        count = np.concatenate([n for _, n in parts]) if parts else np.zeros(0, np.int64)
        self.items = np.array(items.to_pylist(), object)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        first = np.cumsum(count + 1) - count - 1
        self.numbers = np.zeros(int(count.sum()) + len(count), np.int64)  # 0 ends a text
        self.numbers[_ranges(first, count)] = numbers + 1
        need = np.minimum(count, window)
        suffixes = np.where(count > 0, count - need + 1, 0)
        self.at, self.owner, self.need = _ranges(first, suffixes), np.repeat(np.arange(len(count)), suffixes), np.repeat(need, suffixes)
        self.shortest, self.longest = int(need[count > 0].min(initial=window)), int(count.max(initial=0))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words from 1; 0 for those that no benchmark text holds."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, sorted by their first ``depth`` numbers at least."""
    rank, step = np.unique(text, return_inverse=True)[1], 1
    while step < depth and len(text):
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        known, rank = np.unique(rank * (len(text) + 2) + after, return_inverse=True)
        step = depth if len(known) == len(text) else 2 * step
    return np.argsort(rank, kind="stable")


def _bisect(text: np.ndarray, order: np.ndarray, depth: int, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """In each range of suffixes, the first whose word after ``depth`` others is ``number`` or more."""
    low, high = low.copy(), high.copy()
    while (going := np.flatnonzero(low < high)).size:
        middle = (low[going] + high[going]) >> 1
        less = text[order[middle] + depth] < number[going]
        low[going[less]], high[going[~less]] = middle[less] + 1, middle[~less]
    return low


class Shard:
    """Documents with a suffix array of the runs that can hold a window."""

    def __init__(self, texts: pa.Array, tests: Tests):
        self.tests, numbers, counts = tests, [], []
        for hashes, n in _words(texts):
            numbers.append(tests.number(hashes))
            counts.append(n)
        self.count = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        self.first = np.r_[0, np.cumsum(self.count)]
        known = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        edge = np.flatnonzero(np.diff(np.r_[False, known > 0, False]))
        cuts = np.union1d(edge, self.first[1:-1][(np.r_[known, 0] > 0)[self.first[1:-1]]]) if len(edge) else edge
        start, size = cuts[:-1], np.diff(cuts)
        keep = (size >= tests.shortest) & (known[start] > 0)
        start, size = start[keep], size[keep]
        self.place = _ranges(start, size + 1)  # a run and the 0 that ends it
        self.text = known[np.minimum(self.place, len(known) - 1)] if len(start) else np.zeros(0, np.int64)
        self.text[np.cumsum(size + 1) - 1] = 0
        self.order = suffix_array(self.text, tests.longest)

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where windows occur, as ``position, words, benchmark text``, and for each
        indexed position the length of the longest match that begins there."""
        tests, test = self.tests, np.arange(len(self.tests.at))
        low, high = np.zeros(len(test), np.int64), np.full(len(test), len(self.order))
        deeper, found, depth = np.zeros(len(self.order) + 1, np.int64), [], 0
        while len(test):
            number = tests.numbers[tests.at[test] + depth]
            low, high = (_bisect(self.text, self.order, depth, n, low, high) for n in (number, number + 1))
            more = (high > low) & (number > 0)
            test, low, high = test[more], low[more], high[more]
            depth += 1
            # Of one depth, ranges are equal or apart.
            begin, one = np.unique(low, return_index=True)
            deeper[begin] += 1
            np.subtract.at(deeper, high[one], 1)
            whole = tests.need[test] == depth
            if whole.any():
                pairs = np.unique(np.stack([low[whole], high[whole], tests.owner[test[whole]]], 1), axis=0)
                size = pairs[:, 1] - pairs[:, 0]
                found.append((self.order[_ranges(pairs[:, 0], size)], np.full(int(size.sum()), depth), np.repeat(pairs[:, 2], size)))
        longest = np.zeros(len(self.order), np.int64)
        longest[self.order] = np.cumsum(deeper[:-1])
        return *(np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found, strict=True) if found else range(3))), longest

    def found(self, before: pa.Array) -> pa.Array:
        """What the documents share with the tests, joined with what was found before."""
        at, size, owner, longest = self.search()
        n, place = len(self.count), self.place[at]
        doc = np.searchsorted(self.first, place, "right") - 1
        cover = np.zeros(int(self.first[-1]) + 1, np.int64)
        np.add.at(cover, place, 1)
        np.subtract.at(cover, place + size, 1)
        best = np.zeros(n, np.int64)
        np.maximum.at(best, doc, longest[at])
        items: dict[int, set[str]] = {}
        for d, o in np.unique(np.stack([doc, owner], 1), axis=0).tolist():
            items.setdefault(d, set()).add(self.tests.items[o])
        for d in np.flatnonzero(np.array(before.is_valid())).tolist():
            old = before[d].as_py()
            best[d] = max(best[d], old["longest"])
            items.setdefault(d, set()).update(old["items"])
            for span in old["spans"]:
                cover[self.first[d] + span["start"]] += 1
                cover[self.first[d] + span["end"]] -= 1
        hit = np.cumsum(cover[:-1]) > 0
        edge = np.diff(np.r_[False, hit, False].astype(np.int8))
        inner = self.first[1:-1][self.count[1:] > 0]
        inner = np.unique(inner[(inner > 0) & hit[np.minimum(inner, len(hit) - 1)] & hit[inner - 1]]) if len(hit) else inner[:0]
        start, end = (np.union1d(np.flatnonzero(edge == e), inner) for e in (1, -1))
        doc = np.searchsorted(self.first, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - self.first[doc]), pa.array(end - self.first[doc])], ["start", "end"])
        hits = np.r_[0, np.cumsum(hit)]
        return pa.StructArray.from_arrays([
            pa.array(self.count, pa.int64()), pa.array(hits[self.first[1:]] - hits[self.first[:-1]]), pa.array(best),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()), spans).cast(_SPANS),
            pa.array([sorted(items.get(d, ())) for d in range(n)], pa.list_(pa.string()))],
            ["n_words", "n_hit", "longest", "spans", "items"])


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[Tests]:
    """The benchmark's texts, at most about ``BLOCK`` characters at a time."""
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                            F.col(text_col).cast("string").alias("text")).where(F.length("text") > 0).distinct()
    n = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK)
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).toArrow().combine_chunks()
        yield Tests(block["item"].combine_chunks(), block["text"].combine_chunks(), window)


def _shared(text: Column, tests: Tests, before: Column) -> Column:
    @F.arrow_udf(FOUND)
    def shared(texts: pa.Array, before: pa.Array) -> pa.Array:
        return Shard(texts, tests).found(before)
    return shared(text, before)


def _searched(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, benchmark_text: str,
              window: int) -> tuple[DataFrame, str]:
    """``docs`` with what was found in a column more, and the name of that column."""
    name = "found"
    while name in docs.columns:
        name += "_"
    docs, first = docs.withColumn(name, F.lit(None).cast(FOUND)), True
    for tests in _blocks(benchmark, item_col, benchmark_text, window):
        if not first:  # else all blocks would lie in the memory of one task
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        docs, first = docs.withColumn(name, _shared(F.col(text_col).cast("string"), tests, F.col(name))), False
    return docs, name


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", benchmark_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``id_col, n_words, n_hit, longest, spans, items``.

    Words are runs of digits, letters and anything beyond ASCII, in lower case. A
    word is hit if it lies in ``window`` words that follow each other in a benchmark
    text too, or in a whole benchmark text of fewer words. ``spans`` are the ranges of
    hit words, ``items`` the ids (as text, sorted) of the benchmark texts with a window
    in the document, ``longest`` the words of the longest verbatim match.

    NULL and empty texts have no words and match nothing, on either side; without a
    benchmark nothing is hit. Repeated rows are judged each for itself, NULL ids stay
    NULL, and a benchmark text without id is listed as an empty text. Other columns
    are ignored.
    """
    docs, found = _searched(docs.select(id_col, text_col), benchmark, text_col, item_col, benchmark_text, window)
    return docs.select(id_col, f"{found}.*")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                benchmark_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that share a window with the benchmark (see
    ``find_leaks``); all others stay as they are, those without text too."""
    found_docs, found = _searched(docs, benchmark, text_col, item_col, benchmark_text, window)
    return found_docs.where(F.col(f"{found}.n_hit") == 0).select(*docs.columns)
