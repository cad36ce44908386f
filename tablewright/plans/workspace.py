"""Scratch folders for jobs that write intermediate or audited outputs.

Intermediate data goes under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir`` (read from the session), never a machine-local temp
folder. Only when the setting is absent in a local-mode session (a laptop run
or a test) is a fresh local folder created and registered; on a cluster a
missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only if none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or an "
                           "object store); jobs keep intermediate data there")
    local = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
