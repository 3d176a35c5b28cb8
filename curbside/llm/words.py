"""Word hashes of whole Arrow columns, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= SLICE + 1:  # tables for one very long text aren't kept
            _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts in order: 64-bit hashes, byte ranges in ``data``, and
    where each text begins (``first[i]:first[i + 1]`` are the words of text i)."""
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def _hash(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1], before[1:] = False, inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:], after[:-1] = False, inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    codes = _CODES
    if lower:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power(_BASE, len(data)), out=total[1:])
    hashes = mixed((total[end] - total[start]) * _power(_INVERSE, len(data))[start]) if len(data) else total[:0]
    return Words(hashes, start, end, np.searchsorted(start, offsets), data)


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words (runs of anything but ASCII white space) of the texts, slice by
    slice, each with the index of its first text. NULL texts have no words.
    ``lower``: A to Z count as a to z."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
        yield i, _hash(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower)
        i = j


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` neighbours: one for each start."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + n]
    return mixed(total)
