"""Shared folders for the tables and checkpoints a job writes.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir``.
Only a single-machine (local master) session without that setting gets a
private folder of its own; a cluster session must name a shared one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
