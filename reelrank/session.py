"""Spark session defaults and the shared state folder.

Jobs that keep state (snapshots, streaming checkpoints, quarantine tables)
write below one root folder.  On a cluster that folder must be shared storage,
so it is taken from the session: ``spark.reelrank.state.dir`` if set, else the
folder named by ``spark.checkpoint.dir``.  Only a local-mode session with
neither setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_DIR_CONF = "spark.reelrank.state.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "reelrank",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the settings the jobs rely on.

    UTC session time (file labels and 30-minute windows are UTC), adaptive
    execution with skew-join splitting and partition coalescing, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def state_root(spark: SparkSession) -> str:
    """Root folder for job state, read from the session settings."""
    root = _conf(spark, STATE_DIR_CONF)
    if root:
        return root.rstrip("/")
    ckpt = _conf(spark, CHECKPOINT_DIR_CONF) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        root = ckpt.rstrip("/") + "/reelrank-state"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="reelrank-state-")
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} or {STATE_DIR_CONF} to a shared folder; "
            "a cluster job cannot keep state in a machine-local folder"
        )
    spark.conf.set(STATE_DIR_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_DIR_CONF)
    if not configured:
        configured = state_root(spark) + "/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the state root for one run of ``job``."""
    return f"{state_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
