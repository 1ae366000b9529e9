"""Session settings and the shared scratch location for jobs that write.

Jobs that must persist intermediate state (streaming checkpoints, stored Silver
or Gold tables, lineage cuts) write below the folder named by the cluster's
``spark.checkpoint.dir``. That folder is on shared storage in a cluster, so a
lost executor never takes job state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: times are read and written as UTC, adaptive
# execution re-plans joins and coalesces small shuffles, skewed join
# partitions are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Extra settings for large inputs: file splits and shuffle partitions sized
# for roughly 256 MB each (adaptive execution merges smaller ones), and the
# RocksDB state store so that streaming de-duplication state (every event id
# ever seen) lives on local disk with checkpointed changelogs instead of the
# JVM heap.
SCALE_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Shuffle partition count for an input size: about ``target_bytes`` each, at least 3 per core.

    Adaptive execution coalesces partitions that turn out small, so erring
    high is cheap; too few partitions spill.
    """
    return max(3 * cores, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "telemetry", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``.

    Raises when the session has none: jobs never fall back to a machine-local
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/telemetry/{name}-{uuid.uuid4().hex[:12]}"
