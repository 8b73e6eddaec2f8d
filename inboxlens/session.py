"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Snapshots, reject outputs, stream checkpoints and exports go below that
folder, so they live on storage every executor can reach. A session without
a checkpoint folder gets a fresh local one only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError, PySparkNotImplementedError):
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return folder.rstrip("/")
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir")
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        folder = tempfile.mkdtemp(prefix="inboxlens-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
