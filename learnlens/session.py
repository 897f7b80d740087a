"""Session settings and the shared work folder.

All jobs assume the session time zone is UTC: text timestamps are parsed and
windows are aligned in UTC. Streaming checkpoints and staged tables live under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path chosen by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


ROCKSDB_STATE_STORE = ("org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")


def build_session(master: str | None = None, app_name: str = "learnlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create or fetch a session with UTC time and adaptive execution on.

    ``rocksdb_state`` keeps streaming state in RocksDB, off the JVM heap, which
    suits long-running streams with large state; it must be chosen before a
    stream's first checkpoint.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                                 ROCKSDB_STATE_STORE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, as a URI or path.

    Raises when none is configured: a machine-local fallback would lose state
    as soon as an executor or the driver moves.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running streaming jobs")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/learnlens/{job}/{uuid.uuid4().hex}"
