"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, runtime re-planning of shuffles and skewed
# joins, and JSON objects that repeat a name (the last value counts).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on (days are UTC dates)."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a running session; the
            # session then keeps the value it was started with.
            pass
    return spark


def build_session(master: str = "local[*]", app_name: str = "tidewell",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Start (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_LOCAL_SHARED_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, kept for the rest of
    the application so that later jobs of the same run share it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_context_checkpoint(spark, conf_dir)
        return conf_dir
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    app = sc.applicationId
    if app not in _LOCAL_SHARED_DIRS:
        _LOCAL_SHARED_DIRS[app] = tempfile.mkdtemp(prefix="tidewell-")
        _ensure_context_checkpoint(spark, _LOCAL_SHARED_DIRS[app])
    return _LOCAL_SHARED_DIRS[app]


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
