"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "cardledger", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UI off, UTC clock."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Split a busy card's join even where that costs another shuffle.
               .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming de-duplication keeps every ledger id seen; RocksDB keeps that state on disk.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode, a fresh local folder is set (as tests do); on a cluster an
    unset setting is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        current = tempfile.mkdtemp(prefix="cardledger-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, name: str, base: str) -> str:
    """The lasting folder of a job for one folder of tables: running the job again finds what it wrote before."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(base.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
