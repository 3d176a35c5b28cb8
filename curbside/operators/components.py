"""Connected components of an edge list, by alternating star contraction.

Every round has two steps. In the first, each node links its larger
neighbours to the smallest node it knows; in the second, each node links its
smaller neighbours and itself to the smallest of them. Long chains shrink by a
constant factor each round, so the number of rounds grows with the logarithm
of the longest chain. Edges end as stars around the smallest node of each
component; the loop stops when a round changes nothing, never before.

Each step is a combinable minimum plus a many-to-one join, so a hub with very
many neighbours is split like any skewed join side. The edges of each round
are checkpointed: the lineage stays one round deep and a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import ensure_checkpoint_dir


def _minimum(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """One contraction of ``u, v`` edges with ``u > v``; the same form comes back."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _minimum(both).select("u", F.least("u", "m").alias("m"))
    large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    small = large.join(_minimum(large), "u")
    return (small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and undirected ``edges(src, dst)`` to ``id, component``
    where ``component`` is the smallest id (ordering of the id type) of the
    node's component. Isolated nodes are their own component; edges with a
    NULL end link nothing."""
    ensure_checkpoint_dir(nodes.sparkSession)
    current = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
               .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("u") != F.col("v")))
               .distinct().checkpoint())
    mark = None
    while True:
        digest = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == mark or digest[0] == 0:
            break
        mark = digest
        current = _round(current).checkpoint()
    labels = _minimum(current).select(F.col("u").alias("id"), F.col("m").alias("component"))
    return (nodes.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
