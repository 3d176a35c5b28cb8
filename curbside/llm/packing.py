"""Pack tokenised documents into training sequences of fixed length.

Overlong documents are first cut into full windows; what is left of each, and
the shorter documents, go by falling length into the tightest window that still
has room (best-fit decreasing). A segment tree over remaining capacities finds
that window in a few steps. Windows that stay open are closed up at the end:
the emptiest give their pieces, cut where needed, to the gaps of the others.

Each task packs its own documents, a buffer of fixed size at a time: nothing is
shuffled, memory is bounded, and a repeated task gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.byte_pairs import byte_letters

#: Tokens that a task packs together.
BUFFER = 16_000_000
#: Stretches of text between blanks that a task remembers, and how long they may be.
REMEMBERED, SHORT = 500_000, 64
#: Letters before this one have one form, and one small letter each.
PLAIN = "\u0130"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoder(dict):
    """Token ids of whole texts, for a tokenizer that lowers its text and splits
    it into words by ``WORDS``: stretches between blanks are encoded once.

    Stretches of Latin letters go straight to the tokenizer's merge model; all
    others take its whole path, which normalises them first.
    """

    def __init__(self, settings: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {b: c for c, b in byte_letters().items()}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, text: str) -> bytes:
        if (text.isascii() or max(text) < PLAIN) and "<|" not in text:
            parts = []
            for w in WORDS.findall(text.lower()):
                own = self.words.get(w)
                if own is None:
                    own = self._word(w)
                    if len(w) <= SHORT:
                        self.words[w] = own
                parts.append(own)
            ids = b"".join(parts)
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(text) <= SHORT:  # texts without blanks would fill the memory
            self[text] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids."""
        if len(self) > REMEMBERED:
            self.clear()
            self.words.clear()
        return [b"".join(map(self.__getitem__, t.split(" "))) for t in texts]


@lru_cache(2)
def _encoder(settings: str) -> Encoder:
    return Encoder(settings)


class OpenWindows:
    """Open windows by remaining capacity: a segment tree counts them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of ``length`` or more."""
        node, count = length + self.leaves, self.count
        if not count[node]:
            # Up until a right-hand neighbour has windows, then down to its least capacity.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def pack(lengths: np.ndarray, size: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of ``item, start, length``. Every token of every item
    lies in one window; all windows but the last are full."""
    windows = [[(i, at, size)] for i in np.flatnonzero(lengths >= size).tolist()
               for at in range(0, int(lengths[i]) - size + 1, size)]
    rest, full = lengths % size, len(windows)
    free, opened = [0] * full, OpenWindows(size)
    for i in np.argsort(-rest, kind="stable").tolist():
        n = int(rest[i])
        if not n:
            break
        found = opened.tightest(n)
        if found is None:
            found = len(windows), size
            windows.append([])
            free.append(size)
        w, capacity = found
        windows[w].append((i, int(lengths[i]) - n, n))
        free[w] = capacity - n
        if free[w]:
            opened.put(w, free[w])
    # Close up: from the emptiest window into the gaps of the fullest.
    order = sorted((w for w in range(full, len(windows)) if free[w]), key=lambda w: free[w])
    gap = 0
    while gap < len(order) - 1:
        target, source = order[gap], order[-1]
        item, start, n = windows[source].pop()
        moved = min(n, free[target])
        windows[target].append((item, start, moved))
        free[target] -= moved
        if moved < n:
            windows[source].append((item, start + moved, n - moved))
        free[source] += moved
        if not windows[source]:
            order.pop()
        gap += not free[target]
    return [w for w in windows if w]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The pieces of documents in sequences of at most ``size`` tokens.

    ``tokenizer``: the JSON text of a tokenizer file that drops white space.
    ``end_id`` ends each document, so NULL and empty texts have that one token.
    Returns per piece the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. Rows that repeat an id are packed each for
    itself; NULL ids stay NULL. Other columns are ignored; an empty table has no
    pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a file of fixed size
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        first = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            windows = pack(np.array([len(t) // 4 for t in tokens]), size)
            rows = [(ids[i], start, n, tokens[i][4 * start:4 * (start + n)], len(tokens[i]) // 4, first + w)
                    for w, pieces in enumerate(windows) for i, start, n in pieces]
            first += len(windows)
            columns = list(zip(*rows, strict=True))
            before = np.cumsum([0, *columns[2]])[:-1]
            sequence = np.array(columns[5])
            starts = np.r_[True, sequence[1:] != sequence[:-1]]
            offset = before - np.maximum.accumulate(np.where(starts, before, 0))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate([*columns, offset])],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                ids += part.column(0).to_pylist()
                tokens += [t + end for t in found]
                held += sum(map(len, found))
                if held >= 4 * BUFFER:
                    yield packed()
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, PIECES).withColumnRenamed("id", id_col)
