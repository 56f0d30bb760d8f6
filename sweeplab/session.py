"""Session helpers: recommended settings and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for: adaptive execution
# re-plans joins (broadcast when the measured side is small), coalesces
# small shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Settings that keep shuffle and scan partitions near ``partition_bytes`` for an input size.

    Shuffle partitions are sized for the input volume (at least twice the
    cores, so every core has work); adaptive execution then merges partitions
    that turn out small and splits skewed ones, both towards the same target.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "sweeplab",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach.  Only
    when it is unset (local runs, tests) is a folder under ``fallback_root``
    chosen and registered with the SparkContext.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback_root is None:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        fallback_root = tempfile.mkdtemp(prefix="sweeplab-")
    path = os.path.join(fallback_root, "checkpoints-" + uuid.uuid4().hex[:8])
    sc.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for a job's stored tables."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name + "-" + uuid.uuid4().hex[:12]


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where a plan with non-deterministic placement (range partitioning,
    partition ids) feeds more than one consumer: every consumer then sees the
    same rows, and a lost executor re-reads the files instead of recomputing
    a different placement.  Unlike an RDD checkpoint, the write computes the
    plan only once.
    """
    path = work_dir(df.sparkSession, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
