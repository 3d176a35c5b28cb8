"""Remove passages that already occur earlier in the corpus.

A passage is a window of ``WINDOW`` words. Its *anchor*, the least hash among its
runs of ``RUN`` words, depends on its words alone, so equal passages share it.

1. Anchors are counted over all documents; those found once can't repeat.
2. Around each other anchor, the words of its windows are cut out as a segment and
   sent to the anchor's shard. Equal segments combine before and after the shuffle.
   Of an anchor found very often, each window goes by itself to a shard of its own,
   as a digest: no shard holds all that stands around a common passage.
3. Each shard keeps its segments in a compressed full-text index: a wavelet matrix
   over the Burrows-Wheeler transform. Streamed segments are searched backwards,
   word by word; a window that still matches elsewhere after ``WINDOW`` words is a
   repeat, and all but its first place lose their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import hashed_words, windows
from curbside.session import ensure_checkpoint_dir

WINDOW, RUN = 20, 5
#: Anchors found more often are dealt out window by window.
OFTEN = 1_000
DIGEST = 16
#: Words of segments that a shard indexes at a time (whole anchors always).
INDEXED = 1_000_000
SEGMENT = "anchor long, id long, start int, words binary, n int"


class WaveletMatrix:
    """Ranks of symbols in a sequence, in one packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(-len(ones) % 64 + 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((shift, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(1 << bits)
        self.first = self._sorted_place(every, np.zeros_like(every))

    def _sorted_place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each symbol, put at each position, would come below the last level."""
        for shift, packed, before, zeros in self.levels:
            ones = before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbols >> shift & 1).astype(bool), zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._sorted_place(symbols, at) - self.first[symbols]


class TextIndex:
    """A full-text index of a sequence of small numbers, for patterns of up to 32."""

    def __init__(self, text: np.ndarray):
        order = text
        for step in (1, 2, 4, 8, 16):  # ranks of ever longer beginnings of the suffixes
            after = np.zeros_like(order)
            after[:-step] = order[step:] + 1
            order = np.unique(order * (len(text) + 2) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(order, kind="stable")
        transformed = text[self.suffixes - 1]
        self.below = np.r_[0, np.cumsum(np.bincount(text))]
        self.matrix = WaveletMatrix(transformed, max(1, int(text.max()).bit_length()))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol followed by what low:high begin with.
        All ranges stand for patterns of one length, so equal ones begin alike; each
        is looked up once."""
        _, one, which = np.unique(low * len(self.below) + symbols, return_index=True, return_inverse=True)
        symbols = symbols[one]
        return tuple((self.below[symbols] + self.matrix.rank(symbols, end[one]))[which] for end in (low, high))


def later_copies(segments: list[np.ndarray], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The windows of the segments that also start earlier, in an earlier segment
    or the same one: their segments and their starts there."""
    lengths = np.array([len(s) for s in segments])
    first = np.cumsum(np.r_[0, lengths + 1])[:-1]
    flat = np.zeros(int(lengths.sum()) + len(segments), np.int64)  # 0 ends a segment
    inside = np.ones(len(flat), bool)
    inside[first + lengths] = False
    flat[inside] = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
    index = TextIndex(flat)
    whole = np.maximum(lengths - size + 1, 0)
    owner = np.repeat(np.arange(len(segments)), whole)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    at = first[owner] + start
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(flat))
    for step in range(size - 1, -1, -1):
        low, high = index.extend(flat[at + step], low, high)
        more = high - low > 1  # a match with itself alone ends the search
        owner, start, at, low, high = owner[more], start[more], at[more], low[more], high[more]
    if not len(at):
        return owner, start
    # Equal windows have one range of suffixes; the least of their places is the first.
    ranges, which = np.unique(low, return_inverse=True)
    earliest = np.full(len(ranges), len(flat))
    np.minimum.at(earliest, which, at)
    late = at > earliest[which]
    return owner[late], start[late]


def _anchors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text that has any: its number, the hashes of its anchors, where the windows
    of each begin, how many there are, and the hashes of the text's words."""
    for base, words in hashed_words(texts):
        if len(words.hashes) < WINDOW:
            continue
        runs = windows(words.hashes, RUN)
        place = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - RUN + 1).argmin(axis=1) + np.arange(len(words.hashes) - WINDOW + 1)
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            if b - a >= WINDOW:
                own = place[a:b - WINDOW + 1]
                start = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                yield base + i, runs[own[start]].view(np.int64), start, np.diff(np.r_[start, len(own)]), words.hashes[a:b]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        found = [(h, np.full(len(h), ids[i]), s) for i, h, s, _, _ in _anchors(batch.column(1))]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int32()), strict=True)],
                ["anchor", "id", "start"])


def _united(rows: list[list]) -> list[list]:
    """Known copies that follow each other in a document as one row."""
    out: list[list] = []
    for row in rows:
        if out and row[3] is None is out[-1][3] and row[1] == out[-1][1] and row[2] == out[-1][2] + out[-1][4]:
            out[-1][4] += row[4]
        else:
            out.append(row)
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``id, text, starts`` to segments; rows without starts have none. Of equal
    segments of a batch all but the first come without words: they are copies already.
    A start below 0 stands for ``-1 - start`` of an anchor found very often, whose
    windows come one by one, with a digest for words."""
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        ids, wanted, first, rows = batch.column(0).to_pylist(), batch.column(2), {}, []

        def add(row: list) -> None:
            rows.append(row)
            known = first.setdefault((row[0], row[3]), row)
            if known[1:3] < row[1:3]:
                row[3] = None
            elif known[1:3] > row[1:3]:
                first[row[0], row[3]], known[3] = row, None

        for i, anchors, starts, counts, words in _anchors(batch.column(1)):
            own = wanted[i].values.to_numpy(zero_copy_only=False)
            often, repeated = np.isin(starts, -1 - own), np.isin(starts, own)
            for anchor, start, n in zip(anchors[often].tolist(), starts[often].tolist(), counts[often].tolist(), strict=True):
                for at in range(start, start + n):
                    add([anchor, ids[i], at, hashlib.blake2b(words[at:at + WINDOW], digest_size=DIGEST).digest(), 1])
            for anchor, start, n in zip(anchors[repeated].tolist(), starts[repeated].tolist(), counts[repeated].tolist(), strict=True):
                add([anchor, ids[i], start, words[start:start + n + WINDOW - 1].tobytes(), n])
        rows = _united(rows)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32()), strict=True)], ["anchor", "id", "start", "words", "n"])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments, sorted by anchor, words, id and start, to the ranges of words that go."""
    held: list[tuple[int, int, np.ndarray]] = []
    size, anchor, last, origin = 0, None, None, None
    out: list[tuple[int, int, int]] = []

    def search() -> None:
        held.sort(key=lambda s: s[:2])  # an earlier segment is an earlier place
        owner, start = later_copies([s[2] for s in held])
        if len(owner):
            cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(start) != 1)) + 1
            for a, b in zip(np.r_[0, cut].tolist(), np.r_[cut, len(owner)].tolist(), strict=True):
                doc, begin, _ = held[owner[a]]
                out.append((doc, begin + int(start[a]), begin + int(start[b - 1]) + WINDOW))

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["id", "begin", "end"])
        out.clear()
        return batch

    for batch in batches:
        known = batch.filter(batch.column(3).is_null())
        if len(known):
            begin = known.column(2).cast(pa.int64())
            end = pc.add(begin, pc.add(known.column(4).cast(pa.int64()), WINDOW - 1))
            yield pa.RecordBatch.from_arrays([known.column(1), begin, end], ["id", "begin", "end"])
            batch = batch.filter(batch.column(3).is_valid())
        for a, doc, start, words, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (a, words) == last:
                if (doc, start) != origin:  # else a repeated row
                    out.append((doc, start, start + n + WINDOW - 1))
                continue
            last, origin = (a, words), (doc, start)
            if len(words) == DIGEST:  # equal windows follow each other: nothing to search
                continue
            if a != anchor and size >= INDEXED:
                search()
                held, size = [], 0
            anchor = a
            held.append((doc, start, np.frombuffer(words, np.uint64)))
            size += len(held[-1][2])
        if out:
            yield flushed()
    if held:
        search()
    if out:
        yield flushed()


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, texts = [], [], []
        for text, ranges in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            words, parts, at = (text or b"").split(), [], 0
            n_words.append(len(words))
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges or []):
                parts += words[at:begin] if begin > at else []
                at = max(at, end)
            parts = parts + words[at:] if at else words
            n_removed.append(len(words) - len(parts))
            texts.append(b" ".join(parts).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "kept"])


def _segments(texts: DataFrame) -> DataFrame:
    """The segments of ``id, text`` around anchors found more than once."""
    anchors = texts.where(F.col("id").isNotNull()).mapInArrow(_counted, "anchor long, id long, start int")
    # Stored, so that the join below has two plain sides and a hot anchor can be split.
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "anchor", (F.col("n") > OFTEN).alias("often")).checkpoint()
    start = F.when(F.col("often"), -1 - F.col("start")).otherwise(F.col("start"))
    starts = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_list(start).alias("starts"))
    # A left join, like the last one of remove_repeats: both then read one shuffle of the texts.
    return texts.join(starts, "id", "left").select("id", "text", "starts").mapInArrow(_cut, SEGMENT)


def _shard() -> Column:
    """What segments are dealt out by. Known copies need no search and go by themselves."""
    return (F.when(F.col("words").isNull(), F.xxhash64("id", "start"))
            .when(F.length("words") == DIGEST, F.xxhash64("words")).otherwise(F.col("anchor")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_words, n_removed, kept``.

    Each word goes that lies in a window of 20 words which also starts earlier: in a
    document with a smaller id, or before in the same one. Windows are judged on the
    texts as they come in. ``kept`` holds the words that stay, one space apart.
    NULL and empty texts have no words. Ids are whole numbers; a row with a NULL id
    neither loses words nor takes any. Rows that repeat an id and its text count as
    one document. Other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ranges = (_segments(texts).repartition(_shard()).sortWithinPartitions("anchor", "words", "id", "start")
              .mapInArrow(_searched, "id long, begin long, end long"))
    gone = ranges.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    return texts.join(gone, "id", "left").select("id", "text", "ranges").mapInArrow(
        _kept, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
