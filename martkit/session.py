"""Session settings the jobs rely on, and the shared folder for intermediate tables.

Jobs never pick a machine-local folder on their own: intermediate tables and
checkpoints go below the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test run) does
:func:`shared_dir` create a private temporary folder and register it.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job in the library assumes; see README "Running".
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "martkit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext). If neither is set, a fresh temporary
    folder is registered as the SparkContext's checkpoint folder, which is
    only suitable for local runs.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or None
    if not configured:
        existing = sc.getCheckpointDir()
        if existing:
            # getCheckpointDir returns a per-application subfolder; use its parent.
            configured = existing.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="martkit-")
        sc.setCheckpointDir(configured)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below :func:`shared_dir` for one job's output."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    """True when ``path`` names the local file system (no scheme or file:)."""
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_os_path(path)) or ".", exist_ok=True)


def checkpointed(df):
    """``df`` written once to the shared checkpoint folder and read back.

    Used for small intermediates that several branches of a plan read, so they
    are computed once; the copy survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scan_partitions(df, partition_bytes: int = 128 << 20) -> int:
    """Partitions for a range-partitioned pass over ``df``.

    At least ``spark.sql.shuffle.partitions``, and enough for partitions of about
    ``partition_bytes`` of stored input. Only the plan's size estimates are read,
    so nothing runs. Inputs of unknown size don't count.
    """
    session = df.sparkSession
    unknown = session._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    stored = sum(size for size in sizes if size < unknown)
    return max(int(session.conf.get("spark.sql.shuffle.partitions")), math.ceil(stored / partition_bytes))
