"""Session-level settings the jobs read: scratch location and size limits.

Intermediate tables and job outputs whose location is not given by the caller
go under a shared folder.  That folder is ``tripmart.output.dir`` when the
session sets it, else the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Only a
local-mode session without either setting gets a fresh local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "tripmart.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Largest dimension, in rows, that is sent to every task as a broadcast
# hash table.  Larger dimensions are joined with a shuffle instead.
BROADCAST_ROWS_KEY = "tripmart.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage before running jobs"
        )
    local = tempfile.mkdtemp(prefix="tripmart-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Shared root for job outputs that the caller did not place."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the output root for one run of a job."""
    return f"{output_root(spark)}/tripmart-{label}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """Output folder of a job: always the same one under ``tripmart.output.dir``, so a rerun
    replaces its outputs; a new folder if that is not set."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    return f"{configured.rstrip('/')}/{job}" if configured else fresh_dir(spark, job)


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI or a plain path (for local tooling)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))
