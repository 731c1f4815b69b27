"""Where jobs keep intermediate and written data.

Jobs cut lineage with reliable checkpoints and write their tables under the folder that the
cluster names in ``spark.checkpoint.dir``: a folder every executor can reach. The setting is
read from the session. Only a local-mode session without it gets a fresh temporary folder,
since on a single machine a local folder is shared by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, set on the context if needed.

    A remote (Spark Connect) session has no local context; there the setting must be present.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session exposes no SparkContext
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        return configured.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tabtally-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared folder, for one job's output."""
    return f"{checkpoint_root(spark)}/tabtally/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` reliably into the shared folder and return a DataFrame reading it.

    This cuts the lineage (a lost executor does not recompute the inputs) and lets a small
    intermediate result be measured and reused without running its plan again. The eager
    checkpoint runs the plan once: the write reuses the shuffle output of the plan's last stage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
