"""Shared storage for tables a job writes on the way to its result.

Jobs that cut lineage or publish intermediate tables write them under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
shared file system every executor can reach.  A local session with no such
setting gets a fresh temporary folder; a cluster session without one is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vecclass-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/vecclass/{name}-{uuid.uuid4().hex}"
