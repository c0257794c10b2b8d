"""Session settings and shared scratch space.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and write their
intermediate and demo outputs under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...); it is read from the session and only filled in here when the
session has none, which is the case for local test sessions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs rely on.  UTC keeps timestamp truncation (minutes, hours,
#: days) independent of where the cluster runs; results are also written so that
#: they do not depend on it, but UTC makes displayed values match.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Heap for local sessions, where the driver JVM also runs every task.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", app_name: str = "clickstream",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only if unset.

    A missing setting is filled in with a fresh local folder when Spark runs in
    local mode; on a cluster the setting is required, because a folder on one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickstream jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickstream-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/clickstream-{name}-{uuid.uuid4().hex[:12]}"



def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared scratch space and read back, so that what it took isn't done again by each reader."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
