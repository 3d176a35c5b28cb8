"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A text is cut into words by the vocabulary's split rule. A short word's parts and
the ranks of its neighbouring pairs lie in two plain rows: the least rank is found
by a scan, its boundary is deleted, and only the two ranks beside it are looked up
again. Words of one length are merged together, a boundary of each at a time. A
very long word takes a heap instead, with the same result. Words repeat, so each
task remembers the ids of those it has seen, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space of more than one character that ends in a blank.
GAP = regex.compile(r"\p{White_Space} ")
#: Bytes up to which a word is merged by scanning.
SHORT = 64
#: Stretches of text between blanks that a task remembers, and the letters of all those
#: that are longer than ``SHORT``.
REMEMBERED, LETTERS = 400_000, 4_000_000
NONE = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files: printable
    ones for themselves, the others moved up from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Vocabulary:
    def __init__(self, settings: str):
        """``settings``: the JSON text of a byte-level tokenizer file."""
        whole = json.loads(settings)
        ids, letters = whole["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.single = [ids[c] for c in sorted(letters, key=letters.get)]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(whole["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(ids[left] << 20 | ids[right], rank)
            self.merged.append(ids[left + right])
        order = sorted(self.ranks)
        self.pairs, self.pair_ranks = np.array(order), np.array([self.ranks[k] for k in order])
        self.results = np.array(self.merged)
        self.letters = np.array(self.single)
        self.letter_ranks = self._rank(self.letters[:, None], self.letters)
        self.known, self.long = {t: np.int32(i).tobytes() for t, i in self.special.items()}, []
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        out = [b""] * len(words)
        lengths = np.array([len(w) for w in words])
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            if n > SHORT:
                for r in rows:
                    out[r] = np.array(self._merge_long([self.single[b] for b in words[r]]), np.int32).tobytes()
                continue
            letters = np.frombuffer(b"".join([words[r] for r in rows.tolist()]), np.uint8).reshape(len(rows), n)
            parts, ranks = self.letters[letters], self.letter_ranks[letters[:, :-1], letters[:, 1:]]
            while len(rows):
                least = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
                best = ranks[np.arange(len(rows)), least] if ranks.shape[1] else np.full(len(rows), NONE)
                ended = best == NONE
                width = 4 * parts.shape[1]
                ids = parts[ended].astype(np.int32).tobytes()
                for i, r in enumerate(rows[ended].tolist()):
                    out[r] = ids[i * width:(i + 1) * width]
                rows, parts, ranks, least, best = (x[~ended] for x in (rows, parts, ranks, least, best))
                if not len(rows):
                    break
                each = np.arange(len(rows))
                parts[each, least] = self.results[best]
                column = np.arange(parts.shape[1] - 1)
                parts = np.take_along_axis(parts, column + (column > least[:, None]), 1)
                column = column[:-1]
                ranks = np.take_along_axis(ranks, column + (column >= least[:, None]), 1)
                for side, has in ((least - 1, least > 0), (least, least < len(column))):
                    r, c = each[has], side[has]
                    ranks[r, c] = self._rank(parts[r, c], parts[r, c + 1])
        return out

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        heap = [(r, i) for i in range(len(parts) - 1) if (r := self.ranks.get(parts[i] << 20 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j == len(parts) or self.ranks.get(parts[i] << 20 | parts[j]) != r:
                continue
            parts[i], parts[j] = self.merged[r], -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < len(parts) and (r := self.ranks.get(parts[a] << 20 | parts[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def _learn(self, texts: list[str]) -> None:
        """Remember the ids of stretches of text that no split rule looks beyond."""
        # Letters after at most one blank are one word; alone, each word is a stretch too.
        mixed = [t for t in texts if not t.removeprefix(" ").isalpha()]
        words = list(map(SPLIT.findall, mixed))
        unseen = list(set(texts).difference(mixed).union(*words).difference(self.known))
        self.long += [t for part in (unseen, mixed) for t in part if len(t) > SHORT]
        self.known.update(zip(unseen, self.merge([w.encode() for w in unseen]), strict=True))
        self.known.update((t, b"".join([self.known[w] for w in found])) for t, found in zip(mixed, words, strict=True) if len(found) != 1)

    def _stretches(self, text: str) -> list[str]:
        """Cut a text so that the split rule looks beyond no cut. A blank belongs
        to what follows it, so that is before each blank which follows no white
        space; where one does, the text is cut into its words."""
        if GAP.search(text) or "\0" in text:
            return SPLIT.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        cut = []
        for text in texts:
            parts, at = [], 0
            for m in self.at_special.finditer(text) if self.at_special else ():
                parts += [*self._stretches(text[at:m.start()]), m[0]]
                at = m.end()
            cut.append(parts + self._stretches(text[at:]) if parts else self._stretches(text))
        if len(self.known) > REMEMBERED:
            self.known = {t: np.int32(i).tobytes() for t, i in self.special.items()}
            self.long.clear()
        if new := set().union(*cut).difference(self.known):
            self._learn(list(new))
        out = [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        if sum(map(len, self.long)) > LETTERS:  # texts without blanks would fill the memory
            for stretch in self.long:
                if stretch not in self.special:
                    self.known.pop(stretch, None)
            self.long.clear()
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def _vocabulary(settings: str) -> Vocabulary:
    return Vocabulary(settings)


def _pieces(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a piece holds about ``size`` bytes of a column."""
    rows = max(1, int(len(batch) * size / max(1, batch.column(column).nbytes)))
    for i in range(0, len(batch), rows):
        yield batch.slice(i, rows)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` as ``ids_col``, an array of
    integers (in place of a column of that name). ``vocabulary`` is the JSON text
    of a byte-level tokenizer file.

    Names of special tokens in a text become those tokens; none is added. NULL
    and empty texts have no ids. Rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size

    def run(batches):
        words = _vocabulary(shared.value)
        for whole in batches:
            for batch in _pieces(whole, len(whole.schema) - 1, 2 << 20):
                found = words.encode([t or "" for t in batch.column(len(batch.schema) - 1).to_pylist()])
                offsets = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], ids_col])

    kept = docs.drop(ids_col).withColumn("__text", F.col(text_col).cast("string"))
    schema = kept.drop("__text").withColumn(ids_col, F.array(F.lit(0))).schema
    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``ids_col`` stand for as
    ``text_col`` (in place of a column of that name): empty for NULL or no ids.
    Bytes that aren't UTF-8 become replacement characters."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        words = _vocabulary(shared.value)
        for whole in batches:
            for batch in _pieces(whole, len(whole.schema) - 1, 2 << 20):
                texts = [words.decode(i or []) for i in batch.column(len(batch.schema) - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                                 [*batch.schema.names[:-1], text_col])

    kept = docs.drop(text_col).withColumn("__ids", F.col(ids_col))
    return kept.mapInArrow(run, kept.drop("__ids").withColumn(text_col, F.lit("")).schema)
