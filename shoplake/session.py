"""Session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Checkpoints of numbered rows are compressed, and dropped once nothing
    # refers to them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "shoplake",
                conf: dict[str, str] | None = None,
                shared: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    ``shared`` names the folder that the driver and all executors reach; job
    state and checkpoints go there.  Leave it out where the cluster already
    sets ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if shared and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(shared)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder.  There is no fallback: a machine-local folder would not be visible
    to executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    path = path or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir, or pass one to "
                           "get_session(shared=...)")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shoplake/{prefix}-{uuid.uuid4().hex[:12]}"
