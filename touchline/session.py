"""Session helpers: a tuned SparkSession builder and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC wall-clock for TIMESTAMP_NTZ arithmetic,
# adaptive execution for runtime join choice, partition coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for a large cluster reading the whole history (tens of TB and more): many shuffle
# partitions that adaptive execution coalesces to ~256 MB each, 256 MB scan splits, skewed
# join partitions split at 5x the median, and a broadcast threshold that adaptive execution
# checks against measured (not estimated) sizes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def cluster_conf() -> dict:
    """The settings the jobs assume plus the large-cluster sizing above."""
    conf = dict(DEFAULT_CONF)
    conf.update(CLUSTER_CONF)
    return conf


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "touchline",
                  extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  In local mode a folder under the Spark SQL
    warehouse serves when that is unset, and is registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` works as well; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_touchline_checkpoints"
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root, unique to one run of a job."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex}"
