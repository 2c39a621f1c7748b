"""Spark session settings the jobs assume, and the shared folder for durable state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC keeps event-time buckets and calendar parts stable;
# adaptive execution coalesces small shuffles and splits skewed join partitions at run time;
# streaming state lives in RocksDB off the JVM heap, so large running aggregates spill to
# local disk and are snapshotted to the checkpoint instead of filling executor memory.
# A checkpoint keeps the provider it was created with: to resume a checkpoint written with
# the default provider, pass that provider class in ``extra_conf``.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "shopflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and saved models live under it, so they survive
    the loss of any executor. Without that setting the session's warehouse folder is
    used; raises when neither is set, or on a cluster if that folder is local to a machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is the session's other shared, durable location.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        local = warehouse.startswith("file:") or ("://" not in warehouse and not _shared_by_default(spark))
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set, and the warehouse folder is on one machine only")
        root = f"{warehouse.rstrip('/')}/_shopflow_state"
    return root.rstrip("/")


def _shared_by_default(spark: SparkSession) -> bool:
    """Whether paths without a scheme lead to a shared file system."""
    return not spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the SparkContext so ``DataFrame.checkpoint`` works."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
