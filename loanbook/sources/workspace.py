"""The shared folder that jobs write their tables and progress markers to.

On a cluster this is the folder named by the session's `spark.checkpoint.dir`,
which every executor can reach. Nothing is ever written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: loanbook jobs that write tables need a shared folder")
    return root


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder for outputs derived from the raw tables under `source_dir`.

    Outputs of different source folders never share a path, so jobs over two
    data sets in one session cannot overwrite each other.
    """
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "loanbook", tag, *parts)


def fresh_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A new, unused folder under work_dir, for a run that must start from empty state."""
    return work_dir(spark, source_dir, *parts, f"run-{uuid.uuid4().hex[:12]}")


def set_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> None:
    """Name a checkpoint folder only when the session has none (local runs and tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(folder)
