"""Insert-only merge of event batches into the occupancy history table.

The history is a Parquet folder partitioned by the UTC event date (NULL
timestamps in the default partition). A batch is compared only with the
partitions of exactly the dates it touches, so a load reads a few days of
history, not all of it, even if one sensor's clock is years behind. Keys compare
NULL-safely: a row with a NULL time is stored once, and replaying any batch adds
nothing. Rows of the landing hour that is still open wait in a table beside it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from curbside.functions.time import utc_date
from curbside.operators.clean import dedupe_events_keep_hour
from curbside.schemas import OCCUPANCY
from curbside.sources import storage, versions

PARTITION_COL = "event_date"


def history_exists(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_SUCCESS") or storage.exists(spark, path)


def stored_schema(schema: StructType = OCCUPANCY) -> StructType:
    return StructType(list(schema.fields) + [StructField(PARTITION_COL, DateType(), True)])


def _rewritten(path: str) -> str:
    return f"{path}_rewritten"


def data_folder(spark: SparkSession, path: str) -> str:
    """Where the rows of the table at ``path`` lie: in its newest rewrite, if any."""
    return versions.latest_folder(spark, _rewritten(path)) or path


def read_settled(spark: SparkSession, path: str, schema: StructType = OCCUPANCY) -> DataFrame:
    """The rows of an insert-only table that nothing can change any more, with
    their ``event_date``."""
    return spark.read.schema(stored_schema(schema)).parquet(data_folder(spark, path))


def waiting_table(path: str) -> str:
    """Where the rows of the landing hour that is still open wait (see ``fold_events``)."""
    return f"{path}_waiting"


def _waiting_state(spark: SparkSession, path: str) -> tuple[int | None, bool]:
    """The newest version of the waiting rows, and whether some of them are being settled."""
    version = versions.latest_version(spark, waiting_table(path))
    return version, version is not None and storage.exists(spark, _settling(path, version))


def _settling(path: str, version: int) -> str:
    return f"{waiting_table(path)}/_settling/{version}"


def read_history(spark: SparkSession, path: str, with_partition: bool = False,
                 schema: StructType = OCCUPANCY) -> DataFrame:
    """Read a stored insert-only table (the history by default), optionally
    with its ``event_date`` partition column. Rows of the landing hour that is
    still open are included, as decided so far."""
    state = None
    while state is None or state != _waiting_state(spark, path):  # else a load ended in between
        state = _waiting_state(spark, path)
        df = read_settled(spark, path, schema)
    version, settling = state
    if version is not None:
        waiting = versions.read_version(spark, waiting_table(path), version, schema=stored_schema(schema))
        if settling:  # a load is at work, or was stopped: some of them may lie in both tables
            waiting = new_rows(waiting, prune_to_dates(df, event_dates(waiting)))
        df = df.unionByName(waiting)
    return df if with_partition else df.drop(PARTITION_COL)


def ensure_history(spark: SparkSession, path: str, schema: StructType = OCCUPANCY) -> None:
    """Create an empty table if none exists."""
    if not history_exists(spark, path):
        (spark.createDataFrame([], stored_schema(schema)).write.mode("ignore")
         .partitionBy(PARTITION_COL).parquet(path))


def _by_key(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) their key among ``keys``."""
    b, t = rows.alias("b"), keys.select("spaceid", "event_timestamp").alias("t")
    cond = (F.col("b.spaceid").eqNullSafe(F.col("t.spaceid"))
            & F.col("b.event_timestamp").eqNullSafe(F.col("t.event_timestamp")))
    return b.join(t, cond, how).select("b.*")


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose ``(spaceid, event_timestamp)`` is not stored yet."""
    return _by_key(batch, stored, "left_anti")


def event_dates(batch: DataFrame) -> list[date | None]:
    """The event dates of a batch, NULL among them if it has rows without a time.
    There is a partition for each, so they are as few as the folders of the table."""
    return [r.d for r in batch.select(utc_date(F.col("event_timestamp")).alias("d")).distinct().collect()]


def prune_to_dates(stored: DataFrame, dates: list[date | None]) -> DataFrame:
    """Keep the partitions of exactly these dates."""
    on = F.col(PARTITION_COL).isin([d for d in dates if d is not None])
    return stored.where(on | F.col(PARTITION_COL).isNull() if None in dates else on)


def _insert_new(batch: DataFrame, path: str, schema: StructType) -> None:
    """Append the rows of the batch whose keys aren't settled yet."""
    spark = batch.sparkSession
    ensure_history(spark, path, schema)
    batch = batch.select(*schema.fieldNames(), utc_date(F.col("event_timestamp")).alias(PARTITION_COL))
    fresh = new_rows(batch, prune_to_dates(read_settled(spark, path, schema), event_dates(batch)))
    # Rebalance on the partition column: adaptive execution packs small
    # dates into few files and splits a large date across several tasks.
    fresh.hint("rebalance", PARTITION_COL).write.mode("append").partitionBy(PARTITION_COL).parquet(data_folder(spark, path))


def merge_into_history(batch: DataFrame, path: str, schema: StructType = OCCUPANCY) -> bool:
    """Insert the batch's new keys into the insert-only table at ``path``.

    ``batch`` holds rows deduplicated on ``(spaceid, event_timestamp)`` with
    the columns of ``schema`` (the history's by default). A batch with no
    rows creates and changes nothing (returns False). Stored rows are never
    updated or deleted.
    """
    batch = batch.select(*schema.fieldNames()).persist()
    try:
        if batch.isEmpty():
            return False
        _insert_new(batch, path, schema)
        return True
    finally:
        batch.unpersist()


def read_waiting(spark: SparkSession, path: str, schema: StructType = OCCUPANCY) -> DataFrame:
    """The rows of the landing hour that is still open."""
    if versions.latest_version(spark, waiting_table(path)) is None:
        return spark.createDataFrame([], schema)
    return versions.read_version(spark, waiting_table(path), schema=schema)


def store_rows(settled: DataFrame, waiting: DataFrame, path: str, schema: StructType = OCCUPANCY,
               follow: Callable[[DataFrame, DataFrame], None] | None = None) -> None:
    """Insert settled rows into the table at ``path`` and replace those that wait.

    ``follow`` may carry the change on to other tables: it gets the rows as settled
    in the table, and those that wait. The new waiting rows become visible last, so a
    load that is stopped anywhere is simply run again.
    """
    spark = settled.sparkSession
    ensure_history(spark, path, schema)
    if not settled.isEmpty():
        version, settling = _waiting_state(spark, path)
        if version is not None and not settling:
            storage.write_marker(spark, _settling(path, version))
        _insert_new(settled, path, schema)
    dates = event_dates(waiting)
    waiting = waiting.withColumn(PARTITION_COL, utc_date(F.col("event_timestamp")))
    waiting = new_rows(waiting, prune_to_dates(read_settled(spark, path, schema), dates)).persist()
    try:
        if follow:
            stored = prune_to_dates(read_settled(spark, path, schema), event_dates(settled))
            # Kept, as other tables look at these rows several times: each time would shuffle both tables anew.
            decided = _by_key(stored, settled, "left_semi").select(*schema.fieldNames()).persist()
            try:
                follow(decided, waiting.select(*schema.fieldNames()))
            finally:
                decided.unpersist()
        versions.publish(waiting.coalesce(1), waiting_table(path))
    finally:
        waiting.unpersist()


def fold_events(events: DataFrame, path: str, follow: Callable[[DataFrame, DataFrame], None] | None = None) -> bool:
    """Fold landed events (``clean_events`` with their ``landing_hour``) into the history.

    The first landing hour that delivers a key decides its row, and any copy of that
    hour can still change it. So the rows of the newest hour wait in a small table
    beside the history, decided anew by each load; once a later hour arrives they are
    settled and join the insert-only history. An hour that lands in many steps thus
    gives the same rows as in one, and readers of the history see them all along.
    Folding a batch again changes nothing; one without rows creates nothing (False).
    ``follow``: see ``store_rows``.
    """
    if events.isEmpty():
        return False
    version = versions.latest_version(events.sparkSession, waiting_table(path))
    if version is not None:
        events = events.unionByName(versions.read_version(events.sparkSession, waiting_table(path), version).drop(PARTITION_COL))
    rows = dedupe_events_keep_hour(events).persist()
    try:
        hour = F.unix_micros(F.col("landing_hour").cast("timestamp"))
        newest = rows.agg(F.max(hour)).first()[0]
        store_rows(rows.where(F.coalesce(hour < newest, F.lit(True))), rows.where(hour == newest), path, follow=follow)
        return True
    finally:
        rows.unpersist()


def compact_history(spark: SparkSession, path: str, schema: StructType = OCCUPANCY) -> bool:
    """Rewrite the table at ``path``, left in many small files by merges, into few
    large ones. False if no merge has added files since the last rewrite.

    The rewrite becomes visible as a whole, when complete; readers that began
    before go on with the old files, which stay where they are. No merge may run
    meanwhile."""
    stored = read_settled(spark, path, schema)
    if storage.exists(spark, f"{data_folder(spark, path)}/_compacted-{len(stored.inputFiles())}"):
        return False
    versions.publish(stored.hint("rebalance", PARTITION_COL), _rewritten(path), partition_by=[PARTITION_COL])
    files = read_settled(spark, path, schema).inputFiles()
    storage.write_marker(spark, f"{data_folder(spark, path)}/_compacted-{len(files)}")
    return True
