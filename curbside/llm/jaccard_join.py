"""Jaccard self-join of documents in metric space, and its link components.

Documents are sets of word shingles; their Jaccard distance is a metric, so a
document near a pivot can only link with documents near that pivot. Texts
without a common ancestor are all at distance 1 from each other, where
triangle-inequality windows exclude nothing. Regions are therefore found in
three steps, each exact where the one before it was coarse:

1. *Blocks.* A document's least shingles under random orders serve as keys. Two
   linked documents miss each other in all keys with a probability below 1e-9.
2. *Pivots.* In each block, pivots are drawn until every document lies close to
   one. A document joins the regions of all pivots within the linking distance
   widened by that radius, so linked documents share a region. Distances come
   from fixed-size sketches, with a margin for their error. A block of very many
   documents counts as one region, so no task ever holds a whole hot key.
3. *Exact join.* Overlapping regions unite into clusters. Within a cluster,
   pivots take turns with exact set intersections: windows around the distances
   to earlier pivots skip documents that can't link, and only documents outside
   the main component still need a turn.

Equal sets count once. A cluster too large for one task is cut into slices that
share a few pivots, so near copies of one text unite through them at once. What
stays apart meets again by its rarest shingles: two linked documents have one of
them in common, while a passage or page template that many documents share
supplies none. Groups that are still too large are cut into parts, and only
documents outside a group's main component meet every part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import hashed_words, mixed, windows
from curbside.operators.components import connected_components
from curbside.session import ensure_checkpoint_dir

SHINGLE = 5
#: Link when 100 * intersection >= PERCENT * union.
PERCENT = 75
BANDS, ROWS = 42, 3
_ORDERS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: Similarity to a pivot from which a document needn't become a pivot itself,
#: and from which it joins the pivot's region: PERCENT less that radius, less
#: four standard deviations of the sketch.
NEAR, REGION = 0.80, 0.40
#: Documents of a block from which it counts as one region.
HOT = 1_000
#: Shingles of a cluster that one task holds.
PART = 4_000_000
#: Pivots that meet every document of a cluster or slice, and the shingles that
#: a pivot shared by all slices may have.
PIVOTS, PIVOT_SHINGLES = 8, 20_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, words in hashed_words(texts, lower=True):
        hashes = windows(words.hashes, SHINGLE)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                found = np.sort(hashes[a:b - SHINGLE + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            else:  # all its words as one; empty without any
                yield windows(words.hashes[a:b], b - a) if b > a else words.hashes[:0]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each random order."""
    least = np.full(len(_ORDERS), 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 2048):
        part = shingles[i:i + 2048, None] * _ORDERS
        np.minimum(least, part.min(axis=0) >> np.uint64(32), out=least)
    return least


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, marks, keys, sketches = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            least = _sketch(found)
            sizes.append(len(found))
            marks.append(hashlib.blake2b(found, digest_size=16).digest())
            keys.append(mixed(windows_of(least) + band) if len(found) else band[:0])
            sketches.append(least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
            pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "mark", "keys", "sketch"])


def windows_of(least: np.ndarray) -> np.ndarray:
    """One hash for each band of ``ROWS`` least values."""
    total = np.zeros(BANDS, np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        total = mixed(total + column)
    return total


class _Groups:
    """Disjoint groups of 0 .. n - 1; a group is named by its first member."""

    def __init__(self, n: int):
        self.name = np.arange(n)

    def unite(self, members: np.ndarray) -> None:
        names = np.unique(self.name[members])
        if len(names) > 1:
            self.name[np.isin(self.name, names)] = names[0]


def _regions(sketches: np.ndarray, near: float, region: float) -> np.ndarray:
    """For each row of a block, the first row that overlapping regions tie it to."""
    groups, waiting = _Groups(len(sketches)), np.ones(len(sketches), bool)
    while waiting.any():
        pivot = int(waiting.argmax())
        alike = (sketches == sketches[pivot]).mean(axis=1)
        groups.unite(np.flatnonzero(alike >= region))
        waiting &= alike < near
        waiting[pivot] = False
    return groups.name


def _tied(near: float, region: float):
    """Rows ``key, id, sketch``, sorted by key, to the ties ``a, b`` of their regions."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(frames, "key"):
            if not len(rows):
                continue
            ids, keys = rows["id"].to_numpy(), rows["key"].to_numpy()
            sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            size = np.diff(np.r_[first, len(rows)])
            pairs = first[size == 2]  # most blocks
            names = np.arange(len(rows))
            names[pairs + 1] -= (sketches[pairs] == sketches[pairs + 1]).mean(axis=1) >= region
            for at, n in zip(first[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                names[at:at + n] = at + _regions(sketches[at:at + n], near, region)
            ties = pd.DataFrame({"a": ids, "b": ids[names]})
            yield ties[ties["a"] != ties["b"]].drop_duplicates()
    return run


def _whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut a stream that is sorted by ``key`` between two keys, never inside one."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if held and cut == 0 and held[-1][key].iloc[-1] == keys[-1]:
            held.append(frame)
            continue
        yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
        held = [frame.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def _rare_first(size: int, percent: int = PERCENT) -> int:
    """How many of a set's shingles, in any order common to all sets, must hold
    one that each linked set has among its own first ones."""
    return size + percent * -size // 100 + 1


class _Rare:
    """Finds the sets that share one of their rarest shingles with a set."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray, percent: int):
        _, codes, counts = np.unique(flat, return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        placed = np.sort(owner << 32 | rank[codes])  # by set, rarest first
        keep = np.minimum(sizes - -(-percent * sizes // 100) + 1, sizes)
        first = np.r_[0, np.cumsum(sizes)]
        placed = placed[np.arange(len(placed)) - first[owner] < keep[owner]]
        self.ranks, self.first = placed & 0xFFFFFFFF, np.r_[0, np.cumsum(keep)]
        order = np.argsort(self.ranks, kind="stable")
        self.members, self.runs = (placed >> 32)[order], np.searchsorted(self.ranks[order], np.arange(len(counts) + 1))

    def partners(self, i: int) -> np.ndarray:
        ranks = self.ranks[self.first[i]:self.first[i + 1]]
        ranks = ranks[self.runs[ranks + 1] - self.runs[ranks] > 1]
        return np.unique(np.concatenate([self.members[self.runs[r]:self.runs[r + 1]] for r in ranks])) if len(ranks) else ranks


def link_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the first set of its link component (exact)."""
    groups, sizes = _Groups(len(sets)), np.array([len(s) for s in sets])
    flat, first = np.concatenate(sets), np.r_[0, np.cumsum(sizes)[:-1]]
    distances: list[np.ndarray] = []

    def turn(pivot: int, rows: np.ndarray) -> np.ndarray:
        """Unite a set with those of ``rows`` that it links with; its distances."""
        rows = rows[groups.name[rows] != groups.name[pivot]]
        rows = rows[(100 * sizes[rows] >= percent * sizes[pivot]) & (100 * sizes[pivot] >= percent * sizes[rows])]
        for d in distances:  # d(x, y) >= |d(x, p) - d(y, p)|, for the distances that are known
            rows = rows[~(np.abs(d[rows] - d[pivot]) > 1 - percent / 100 + 1e-9)]
        distance = np.full(len(sets), np.nan)
        distance[pivot] = 0
        if len(rows):
            every = len(rows) > len(sets) // 2
            pool = flat if every else np.concatenate([sets[i] for i in rows])
            starts = first if every else np.r_[0, np.cumsum(sizes[rows])[:-1]]
            at = np.searchsorted(sets[pivot], pool)
            hit = sets[pivot][np.minimum(at, sizes[pivot] - 1)] == pool
            common = np.add.reduceat(hit, starts, dtype=np.int64)
            common = common[rows] if every else common
            union = sizes[rows] + sizes[pivot] - common
            distance[rows] = 1 - common / union
            groups.unite(np.r_[pivot, rows[100 * common >= percent * union]])
        return distance

    def main() -> int:
        names, members = np.unique(groups.name, return_counts=True)
        return int(names[members.argmax()])

    waiting, pivot = np.ones(len(sets), bool), 0
    for _ in range(PIVOTS):
        distances.append(turn(pivot, np.arange(len(sets))))
        waiting[pivot] = False
        todo = np.flatnonzero(waiting & (groups.name != main()))
        if not len(todo):
            return groups.name
        pivot = int(todo[0])
    anchor, rare = main(), _Rare(flat, sizes, percent)
    for i in todo.tolist():
        if groups.name[i] != groups.name[anchor]:
            turn(i, rare.partners(i))
    return groups.name


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``part, id, text``, sorted by part, to ``id, component`` within the part."""
    for rows in _whole_groups(frames, "part"):
        for _, part in rows.groupby("part", sort=False):
            ids = part["id"].to_numpy()
            names = link_groups(list(shingle_sets(pa.array(part["text"], pa.large_string()))))
            yield pd.DataFrame({"id": ids, "component": pd.Series(ids).groupby(names).transform("min").to_numpy()})


def _sliced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Like ``_joined`` for rows that also tell the shared pivots, with the rarest
    shingles of each text: those that the fewest pivots have come first."""
    for rows in _whole_groups(frames, "part"):
        for _, part in rows.groupby("part", sort=False):
            ids, shared = part["id"].to_numpy(), np.flatnonzero(part["pivot"])
            sets = list(shingle_sets(pa.array(part["text"], pa.large_string())))
            names = link_groups(sets)
            known, times = np.unique(np.concatenate([sets[i] for i in shared] or [sets[0][:0]]), return_counts=True)
            rare = []
            for found in sets:
                level = np.zeros(len(found), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    level = np.where(known[at] == found, times[at], 0)
                rare.append(found[np.argsort(level, kind="stable")[:_rare_first(len(found))]].view(np.int64))
            yield pd.DataFrame({"id": ids, "component": pd.Series(ids).groupby(names).transform("min").to_numpy(), "rare": rare})


def _parts(shingles: Column) -> Column:
    return F.ceil(shingles / PART).cast("int")


def _slice(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), parts).cast("int")


def _join_large(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``id, component`` of clusters that no single task can hold, given as
    ``id, component, n_shingles, parts``."""
    # A few members, drawn by hash, meet every slice of their cluster.
    pivots = (clusters.where(F.col("n_shingles") <= PIVOT_SHINGLES)
              .groupBy("component", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PIVOTS)).alias("place"))
              .agg(F.min_by("id", F.xxhash64("id", F.lit(2))).alias("id")).select("id", F.lit(True).alias("pivot")))
    slices = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(_slice(F.col("parts"))))
    sliced = (clusters.join(pivots, "id", "left").withColumn("pivot", F.coalesce("pivot", F.lit(False)))
              .select("id", "component", "pivot", F.explode(slices).alias("slice")).join(texts, "id")
              .select(F.xxhash64("component", "slice").alias("part"), "id", "pivot", "text"))
    met = (sliced.repartition("part").sortWithinPartitions("part", "id")
           .mapInPandas(_sliced, "id long, component long, rare array<long>").checkpoint())
    links = met.select("id", "component")
    labels = connected_components(links.select("id"), links.select(F.col("id").alias("src"), F.col("component").alias("dst")))
    keyed = (met.dropDuplicates(["id"]).select("id", F.explode("rare").alias("shingle"))
             .join(clusters.select("id", F.col("component").alias("cluster"), "n_shingles"), "id")
             .join(labels.withColumnRenamed("component", "label"), "id")
             .select("id", "label", "n_shingles", F.xxhash64("cluster", "shingle").alias("key")))
    # Groups around one rare shingle whose members aren't all united yet.
    groups = (keyed.groupBy("key", "label").agg(F.sum("n_shingles").alias("n")).groupBy("key")
              .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("all"),
                   F.count(F.lit(1)).alias("labels")).where("labels > 1")
              .select("key", "main", _parts(F.col("all") - F.col("inside")).alias("outer"), _parts(F.col("inside")).alias("inner"),
                      (F.col("all") <= PART).alias("whole")))
    # Members outside the main component meet all parts, those inside only the outer ones.
    outer, parts = F.col("outer"), F.col("outer") + F.col("inner")
    outside = F.col("label") != F.col("main")
    mine = F.when(outside, _slice(outer)).otherwise(outer + _slice(F.col("inner")))
    others = F.when(outside, F.filter(F.sequence(F.lit(0), parts - 1), lambda other: other != F.col("mine"))).otherwise(
        F.sequence(F.lit(0), outer - 1))
    pairs = F.when(F.col("whole"), F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(F.transform(
        others, lambda other: F.struct(F.least("mine", other).alias("a"), F.greatest("mine", other).alias("b"))))
    again = (keyed.join(groups, "key").withColumn("mine", mine).select("id", "key", F.explode(pairs).alias("pair"))
             .join(texts, "id").select(F.xxhash64("key", "pair").alias("part"), "id", "text"))
    return links.unionByName(again.repartition("part").sortWithinPartitions("part", "id")
                             .mapInPandas(_joined, "id long, component long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Words are runs of anything but ASCII white space, with A to Z lowered. Two
    documents link when they share three quarters of the union of their distinct
    five-word shingles; ``component_id`` is the smallest id that links lead to.
    A text of one to four words is one shingle. NULL and empty texts have none
    and link with nothing. ``id_col`` is a whole number; rows with a NULL id have
    no name to link by and get a NULL component. Rows that repeat an id are all
    returned and linked as one if their texts are equal. An empty table gives an
    empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    seen = texts.mapInArrow(_summaries, "id long, n_shingles long, mark binary, keys array<long>, sketch binary").checkpoint()
    linkable = seen.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    sets = linkable.groupBy("mark").agg(F.min("id").alias("set_id"))
    # One document stands for all with the same set.
    known = linkable.join(sets, linkable["id"] == sets["set_id"], "left_semi").dropDuplicates(["id"])
    keyed = known.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).where("n > 1")
    blocks = keyed.join(shared.where(F.col("n") <= HOT), "key").join(known.select("id", "sketch"), "id")
    hot = keyed.join(shared.where(F.col("n") > HOT), "key").select(F.col("id").alias("a"), F.col("low").alias("b"))
    ties = (blocks.repartition("key").sortWithinPartitions("key", "id").select("key", "id", "sketch")
            .mapInPandas(_tied(NEAR, REGION), "a long, b long").unionByName(hot).distinct().checkpoint())
    members = ties.select(F.explode(F.array("a", "b")).alias("id"))
    clusters = connected_components(members, ties.withColumnsRenamed({"a": "src", "b": "dst"})).join(
        known.select("id", "n_shingles"), "id").checkpoint()
    clusters = clusters.join(clusters.groupBy("component").agg(_parts(F.sum("n_shingles")).alias("parts")), "component")
    texts = texts.dropDuplicates(["id"])
    linked = (clusters.where("parts = 1").select(F.col("component").alias("part"), "id").join(texts, "id").select("part", "id", "text")
              .repartition("part").sortWithinPartitions("part", "id").mapInPandas(_joined, "id long, component long"))
    large = clusters.where("parts > 1")
    if not large.isEmpty():
        linked = linked.unionByName(_join_large(large, texts))
    linked = linked.checkpoint()
    labels = connected_components(linked.select("id"), linked.select(F.col("id").alias("src"), F.col("component").alias("dst")))
    named = sets.join(labels, sets["set_id"] == labels["id"], "left").select(
        F.col("mark"), F.coalesce("component", "set_id").alias("component_id"))
    return seen.join(named, "mark", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id"))).otherwise(F.col("id")).alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each component, with all its
    columns; documents without words and rows with a NULL id all stay."""
    dropped = similar_groups(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias("__drop")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["__drop"], "left_anti")
