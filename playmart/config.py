"""Session settings and shared work folders.

Every job in this package defines days, hours and weeks in UTC, relies on
adaptive query execution for runtime join and skew decisions, and writes
intermediate tables under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Shuffle partition counts are left to the cluster;
# adaptive execution coalesces small partitions and splits skewed ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark 4.1 may skip the shuffle after a union whose sides are partitioned alike. Where such a plan
    # also reuses a shuffle, rows go missing, as a merge of user versions showed.
    "spark.sql.unionOutputPartitioning": "false",
    # JSON objects that repeat a name are still read where a job looks at values of unknown shape.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Streaming state (windows, sessions, deduplication, per-user level history) lives in
# RocksDB on local disk with changelog checkpoints, instead of on the JVM heap.
# Set before the first streaming query of a session starts.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "playmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**SESSION_SETTINGS, **STREAMING_SETTINGS, "spark.ui.enabled": "false", **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that change results (time zone) or plans."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    without it gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="playmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/playmart-work/{name}-{uuid.uuid4().hex[:12]}"
