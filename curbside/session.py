"""Session helpers: a tuned local session and the shared storage root.

Jobs that persist tables (history, inventory, enriched, raw zone, checkpoints)
write below the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage (HDFS, object store); the library reads
it from the running session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORAGE_SUBDIR = "curbside"


def build_session(master: str = "local[*]", app_name: str = "curbside",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    UTC session time zone, adaptive execution with partition coalescing and
    skew-join splitting, and Arrow for the few pandas hand-offs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables: ``spark.checkpoint.dir``.

    Raises when the session names none; set it to shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/curbside) before running jobs that persist tables")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the storage root for one job run."""
    return f"{storage_root(spark)}/{STORAGE_SUBDIR}/{label}-{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the SparkContext checkpoint
    folder from ``spark.checkpoint.dir`` when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = storage_root(spark)
    sc.setCheckpointDir(f"{root}/{STORAGE_SUBDIR}/rdd-checkpoints")
    return sc.getCheckpointDir()
