"""Spark session and shared storage location.

Jobs that persist tables (snapshots, quality history, the feed store) write
under the shared folder the cluster names in ``spark.checkpoint.dir``. The
setting is read from the running session; only a local session without one
gets a private folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state lives in RocksDB, off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app: str = "parcelmark",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables, from ``spark.checkpoint.dir``.

    The context's checkpoint directory is used as it is; it is set (once)
    only when the context has none: from the ``spark.checkpoint.dir`` setting,
    or, for a local session without it, to a new private folder. A cluster
    session without the setting is refused, because a folder on the driver's
    disk is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="parcelmark-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/parcelmark/{label}-{uuid.uuid4().hex[:12]}"
