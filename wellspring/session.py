"""Where a job keeps the tables it writes.

Tables are written under the shared folder the cluster names in ``spark.checkpoint.dir``, the
same folder ``DataFrame.checkpoint()`` uses to cut lineage. On a local session without that
setting (tests, notebooks) a fresh folder under the system temporary directory is set instead;
a cluster session without it is refused, because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary one in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="wellspring-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_KEY, root)
    return root


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh warehouse root for one run of ``job`` under the checkpoint folder.

    Each run gets its own folder, so a DataFrame returned by an earlier run keeps reading
    the files it was built on.
    """
    return f"{checkpoint_root(spark)}/wellspring/{job}/run-{uuid.uuid4().hex[:12]}"
