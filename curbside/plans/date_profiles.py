"""Profiles of the enriched history over any span of dates, from summaries kept per date.

A summary holds counts and two mergeable sketches for each column: one of its distinct
values and one of its distribution. A load renews the summaries of the dates it changed;
a span of dates merges theirs, and the history itself isn't read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.merge import PARTITION_COL, event_dates, prune_to_dates, read_history, read_settled, read_waiting
from curbside.schemas import ENRICHED
from curbside.sources import storage

#: Sizes of the sketches: counts of distinct values are off by about 0.6 %, ranks by about 0.3 %.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
STORED = f"column_name string, rows long, nulls long, distinct binary, distribution binary, {PARTITION_COL} date"


def _number(name: str) -> Column:
    """A column as a number to rank; NULL for text."""
    kind = ENRICHED[name].dataType.simpleString()
    if kind == "timestamp":
        return F.unix_micros(name) / F.lit(1e6)
    return F.col(name) if kind == "double" else F.lit(None).cast("double")


def summarise(enriched: DataFrame) -> DataFrame:
    """One row per event date and column of enriched rows with their ``event_date``."""
    parts = []
    for name in ENRICHED.fieldNames():
        value = F.col(name) + F.lit(0.0) if ENRICHED[name].dataType.simpleString() == "double" else F.col(name)  # -0.0 is 0.0
        parts.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(name).isNull(), 1)).alias("nulls"),
            F.hll_sketch_agg(F.when(F.col(name).isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias("distinct"),
            F.kll_sketch_agg_double(_number(name), QUANTILE_SIZE).alias("distribution")))
    return enriched.groupBy(PARTITION_COL).agg(F.array(*parts).alias("parts")).select(F.inline("parts"), PARTITION_COL)


def renew(spark: SparkSession, live: str, path: str) -> list[date]:
    """Summarise anew the dates that have changed in the live enriched table since the
    last run, and return them."""
    since = max((int(name) for name in storage.list_dirs(spark, f"{path}_read")), default=None)
    files = read_settled(spark, live, ENRICHED).select(PARTITION_COL, F.col("_metadata.file_modification_time").alias("written"))
    if since is not None:
        files = files.where(F.col("written") >= F.timestamp_millis(F.lit(since)))
    changed = files.groupBy(PARTITION_COL).agg(F.max(F.unix_millis("written"))).collect()
    dates = sorted({d for d, _ in changed} | set(event_dates(read_waiting(spark, live, ENRICHED))) - {None}, key=str)
    dates = [d for d in dates if d is not None]
    rows = prune_to_dates(read_history(spark, live, with_partition=True, schema=ENRICHED), dates)
    (summarise(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COL).parquet(path))
    newest = max((written for _, written in changed), default=None)
    if newest is not None and newest != since:
        storage.write_marker(spark, f"{path}_read/{newest}/done")
    return dates


def profile_span(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """One row per column for the rows of all dates from ``first_day`` to ``last_day``:
    ``column_name, rows, nulls, distinct_estimate`` and approximate quantiles."""
    stored = spark.read.schema(STORED).parquet(path).where(F.col(PARTITION_COL).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = stored.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double("distribution", QUANTILE_SIZE).alias("distribution"))
    names = spark.createDataFrame([(name,) for name in ENRICHED.fieldNames()], "column_name string")
    ranked = F.kll_sketch_get_n_double("distribution") > 0
    return names.join(merged, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls")],
        F.coalesce(F.hll_sketch_estimate("distinct"), F.lit(0)).cast("long").alias("distinct_estimate"),
        *[F.when(ranked, F.kll_sketch_get_quantile_double("distribution", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
