"""Where jobs put the files they write when the caller names no folder.

Published tables, staged files and stream checkpoints must live on storage every
executor can reach. The session names such a folder in ``spark.checkpoint.dir``;
jobs read it from there. Only a local-mode session without that setting gets a fresh
folder on the local disk, because there the local disk is all the cluster has.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job output (its checkpoint folder).

    Raises when a cluster session has none, rather than writing to one machine's disk.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no context object; only its settings are visible.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the cluster.") from None
        return root
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs write their output and checkpoints under it."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark).rstrip("/"), f"{job}-{uuid.uuid4().hex[:12]}")
