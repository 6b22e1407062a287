"""Reading the input tables and choosing folders for written tables.

Every job takes its input folder as an argument.  Folders that jobs write
(tiers, reports, quarantine, commit logs) live under a shared root: the
folder the cluster names in ``spark.checkpoint.dir``.  Only when a local
session has no such setting does :func:`shared_root` create one, so that a
laptop run needs no configuration; on a cluster the setting is required,
because executors cannot see a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a local session without either gets a fresh temporary folder, set as the
    context's checkpoint folder (``spark.checkpoint.dir`` itself cannot be
    changed once the session runs).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="hashpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/hashpulse-work/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared root.

    Unlike a cached or locally checkpointed frame, a reliable checkpoint
    survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
