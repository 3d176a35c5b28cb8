"""Latest row per key, as a combinable aggregate (no window, no full sort of
a hot key's rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str, payload: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (NULL is one value): the row with the largest
    ``order_col``, a NULL ``order_col`` counting as older than any value.

    ``order_col`` must be unique within a key (as the event time is within a
    space), so the result is deterministic.
    """
    payload = [c for c in (payload or df.columns) if c not in (key, order_col)]
    o = F.col(order_col)
    best = F.max(F.struct(o.isNotNull().alias("__has"), o.alias("__o"),
                          *[F.col(c).alias(c) for c in payload])).alias("__m")
    out = df.groupBy(key).agg(best)
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.col(key))
        elif c == order_col:
            cols.append(F.col("__m.__o").alias(order_col))
        elif c in payload:
            cols.append(F.col(f"__m.{c}").alias(c))
    return out.select(*cols)
