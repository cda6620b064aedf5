"""Session settings and the shared output folder.

Jobs never pick a machine-local folder on their own. Anything they persist goes
below ``fieldwork.output.dir`` when that setting is present, otherwise below the
cluster's checkpoint folder (``spark.checkpoint.dir`` or the folder given to
``SparkContext.setCheckpointDir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "fieldwork.output.dir"

# Settings a job session should carry: UTC times, adaptive execution with skew
# splitting, Arrow batches for the few Python steps, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ARROW_BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def build_session(master: str = "local[*]", app_name: str = "fieldwork",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Clusters normally install the package on every node or pass it with
    ``--py-files``; this does the same at run time by zipping the package
    once per session and adding it with ``addPyFile``.
    """
    import tempfile
    import zipfile

    if spark.conf.get("fieldwork.shipped", "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="fieldwork-pkg-")
    archive = os.path.join(folder, "fieldwork.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("fieldwork.shipped", "true")


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: UTC session time (dates and hours are
    UTC), Arrow batches that stay small when rows hold long texts, and the
    package available to Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, most in ARROW_BATCH.items():
        spark.conf.set(key, most)
    ship_package(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names.

    A local-mode session that names none (a laptop or a test) gets a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldwork-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    return None


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's persisted results.

    Resolution order: the ``fieldwork.output.dir`` setting, then a
    ``fieldwork`` folder beside the checkpoint folder's job directories.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        base = checkpoint_dir(spark)
        if not base:
            raise RuntimeError(
                "No output folder: set fieldwork.output.dir or spark.checkpoint.dir "
                "to a shared folder")
        root = os.path.join(base, "fieldwork")
        spark.conf.set(OUTPUT_DIR_KEY, root)
    return os.path.join(root, *parts) if parts else root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's staging files, unique per call."""
    return output_dir(spark, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh scratch folder and read from there, so that
    steps which share them compute them once."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_checkpoint(spark: SparkSession) -> str:
    """Checkpoint folder for lineage cuts; fails when the session names none."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return found
