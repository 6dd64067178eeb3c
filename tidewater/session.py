"""Spark session settings shared by every job.

All jobs assume UTC session time, ANSI mode (so parsing uses ``try_*``
functions), adaptive query execution with skew-join handling, and Arrow for
the few pandas-backed operators.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on; the cluster may add to them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for large clusters (hundreds of executors, tens of terabytes per job).
# Shuffles start with many partitions and adaptive execution merges them
# towards the advisory size, so one setting serves small and huge inputs;
# skewed partitions above the thresholds are split at run time.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``master`` is only set when given, so cluster submissions keep theirs;
    ``cluster=True`` adds ``CLUSTER_SETTINGS``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS, **(CLUSTER_SETTINGS if cluster else {}))
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables, from ``spark.checkpoint.dir``.

    The cluster names it (shared storage every executor and the driver can
    reach); a job fails early instead of falling back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """A named sub-folder of the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), name)
