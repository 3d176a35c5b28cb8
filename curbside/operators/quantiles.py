"""Exact order statistics per group without collecting a group's values.

Values are first counted per ``(group, value)`` -- a combinable aggregate whose
size is bounded by the distinct values, not by the rows -- and a cumulative
count over that histogram locates the wanted ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at_ranks(df: DataFrame, group: str, value: str, ranks: dict[str, object]) -> DataFrame:
    """For each group, the value at 1-based rank ``ranks[name]`` (a Column
    expression over ``n``, the group's row count) in ascending order.
    Output: ``group, n`` and one column per rank name."""
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(group).orderBy(value)
    hist = (hist.withColumn("hi", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("lo", F.col("hi") - F.col("c") + 1)
            .withColumn("n", F.sum("c").over(Window.partitionBy(group))))
    aggs = []
    for name, rank in ranks.items():
        hit = (F.col("lo") <= rank) & (rank <= F.col("hi"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    return hist.groupBy(group).agg(F.max("n").alias("n"), *aggs)


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, n, median``: the middle value, or the mean of the two middle
    values for an even count."""
    n = F.col("n")
    lower = F.floor((n + 1) / 2)
    upper = F.ceil((n + 1) / 2)
    out = value_at_ranks(df, group, value, {"__lo": lower, "__hi": upper})
    return out.select(group, "n", ((F.col("__lo") + F.col("__hi")) / 2.0).alias("median"))
