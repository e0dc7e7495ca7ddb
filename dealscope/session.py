"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins and coalesces small shuffles at runtime, and splits skewed partitions
# (one customer or deal key can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM does not JIT-compile methods above 8,000 bytes of bytecode; wide
    # cleaning projections generate such methods, and they run several times
    # slower interpreted than Spark's non-fused fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dealscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, published tables and lineage cuts live under
    ``spark.checkpoint.dir``. On a cluster the setting must exist, since a
    machine-local folder would be lost with its executor; a local-mode
    session without it gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="dealscope-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, default_dir: str) -> str:
    """Use the configured checkpoint folder, or ``default_dir`` when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        os.makedirs(default_dir, exist_ok=True)
        spark.sparkContext.setCheckpointDir(default_dir)
        root = default_dir
    return root


# Session-level SQL settings the jobs rely on; applied at job start when a
# caller's session still has Spark's defaults.
_JOB_SQL_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


def tune_for_jobs(spark: SparkSession) -> None:
    """Prepare a session for the jobs: a checkpoint folder, and SQL limits lowered where needed."""
    checkpoint_root(spark)
    for key, limit in _JOB_SQL_CONF.items():
        current = spark.conf.get(key, None)
        if current is None or int(current) > limit:
            spark.conf.set(key, str(limit))


def list_files(spark: SparkSession, path_text: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of a file, or of the files directly in a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path_text)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted((str(st.getPath()), int(st.getLen()), int(st.getModificationTime()))
                  for st in fs.listStatus(path))
