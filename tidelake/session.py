"""Session helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCRATCH_NAME = "tidelake"


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a private temporary folder, so that tests run anywhere.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder; tidelake writes "
                    "its tables and checkpoints there")
            root = tempfile.mkdtemp(prefix="tidelake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one job's output."""
    return f"{shared_dir(spark)}/{SCRATCH_NAME}/{label}-{uuid.uuid4().hex[:12]}"
