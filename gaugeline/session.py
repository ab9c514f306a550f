"""Session-level helpers: where jobs write their tables.

Jobs that persist stages (raw log, quarantine, tier tables, update logs) write
under the shared folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage (HDFS, S3, ...). Only a local-mode session
without the setting gets a private scratch folder, so tests and laptops work
without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF} to a shared folder before running jobs that write tables"
        )
    # spark.checkpoint.dir cannot change in a running session, but the
    # context's checkpoint folder can; later calls find it there.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), "gaugeline", job, uuid.uuid4().hex)
