"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut into prefix, middle and suffix between words, and the middle goes
last. Where to cut is looked up in a wavelet matrix over character classes. Two bits
describe a byte: whether it ends a unit (a word with the white space before it, or
white space at the end), and whether it begins a character. Units before any place are
the sum of two ranks, characters that of two others; bisection on the former finds
the cuts, the latter gives the lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text in one matrix; a longer text has one of its own.
SLICE = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
OUTPUT = "id string, n_units long, form string, prefix_chars long, middle_chars long, output string"


class ClassMatrix:
    """A wavelet matrix over classes of two bits: ranks of each class at any place."""

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.high = self._ranks(high)
        self.low = self._ranks(np.concatenate([low[~high], low[high]]))
        self.zeros = len(high) - int(self.high[1][-1])

    @staticmethod
    def _ranks(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits in words of 64, and the ones before each word."""
        words = np.packbits(np.r_[bits, np.zeros(-len(bits) % 64 + 64, bool)], bitorder="little").view(np.uint64)
        return words, np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]

    @staticmethod
    def _ones(level: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> np.ndarray:
        words, before = level
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & below)

    def rank(self, high: int, low: int, at: np.ndarray) -> np.ndarray:
        """How many places before ``at`` have the class ``high, low``."""
        ones = self._ones(self.high, at)
        begin, end = (np.full_like(at, self.zeros), self.zeros + ones) if high else (np.zeros_like(at), at - ones)
        found = self._ones(self.low, end) - self._ones(self.low, begin)
        return found if low else end - begin - found


class Units:
    """Units and characters of some texts that follow each other in ``data``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        space = _SPACE[data]
        last = np.zeros(len(data), bool)
        last[offsets[1:][np.diff(offsets) > 0] - 1] = True
        ends = last | (~space & np.r_[space[1:], True])
        self.matrix = ClassMatrix(ends, data & 0xC0 != 0x80)

    def before(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each place."""
        return self.matrix.rank(1, 0, at) + self.matrix.rank(1, 1, at)

    def characters(self, at: np.ndarray) -> np.ndarray:
        return self.matrix.rank(0, 1, at) + self.matrix.rank(1, 1, at)

    def after(self, units: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place between ``low`` and ``high`` with so many units before it."""
        low, high = low.copy(), high.copy()
        while (going := low < high).any():
            middle = (low + high) >> 1
            less = self.before(middle) < units
            low, high = np.where(going & less, middle + 1, low), np.where(going & ~less, middle, high)
        return low


def draws(seed: int, key: str) -> tuple[int, int, int, int]:
    """Four numbers below 2 ** 32 that depend on the seed and the key alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def _rearranged(seed: int, rate: int, suffix_first: int):
    marks = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def rows(ids: list, data: bytes, offsets: np.ndarray) -> pa.RecordBatch:
        units, start, end = Units(np.frombuffer(data, np.uint8), offsets), offsets[:-1], offsets[1:]
        before = units.before(start)
        n = units.before(end) - before
        drawn = np.array([draws(seed, i) if i is not None else (0, 0, 99, 0) for i in ids], np.int64).reshape(-1, 4)
        cuts = [units.after(before + k, start, end) for k in np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1).T]
        prefix = units.characters(cuts[0]) - units.characters(start)
        middle = units.characters(cuts[1]) - units.characters(cuts[0])
        forms, out = [], []
        for i, (a, b, c, d) in enumerate(zip(start.tolist(), *(c.tolist() for c in cuts), end.tolist(), strict=True)):
            text = data[a:d]
            if ids[i] is None or not text or drawn[i, 2] % 100 >= rate or any(m in text for m in marks):
                forms.append("plain")
                out.append(text)
            elif drawn[i, 3] % 100 < suffix_first:
                forms.append("spm")
                out.append(b"".join((marks[1], data[c:d], marks[0], data[a:b], marks[2], data[b:c])))
            else:
                forms.append("psm")
                out.append(b"".join((marks[0], data[a:b], marks[1], data[c:d], marks[2], data[b:c])))
        plain = np.array(forms) == "plain"
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(n), pa.array(forms, pa.string()), pa.array(prefix, mask=plain),
             pa.array(middle, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
            ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
            data, i = memoryview(texts.buffers()[2] or b""), 0
            while i < len(texts):
                j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
                yield rows(ids[i:j], bytes(data[offsets[i]:offsets[j]]), offsets[i:j + 1] - offsets[i])
                i = j
    return run


def rearrange(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_units, form, prefix_chars, middle_chars, output``.

    About ``rate`` in 100 documents are rearranged, ``suffix_first`` in 100 of these as
    ``spm`` (suffix, prefix, middle), the others as ``psm`` (prefix, suffix, middle),
    each part behind its mark. Cuts and forms depend on ``seed`` and the id alone, so a
    rerun gives the same. All else is ``plain``, the text as it is: NULL texts (as empty
    ones), texts that hold a mark, and rows with a NULL id. ``prefix_chars`` and
    ``middle_chars`` are NULL for these. Rows that repeat an id are cut by the same
    draws. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_rearranged(seed, rate, suffix_first), OUTPUT).select(
        F.col("id").cast(kind).alias(id_col), "n_units", "form", "prefix_chars", "middle_chars", "output")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from its output and form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
