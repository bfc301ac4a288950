"""Where jobs write their tables when the caller names no location.

Jobs write under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
in a fresh sub-folder per run. Only when the session names none (a local
session, as in tests) is a local folder created and registered as the session's
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="boxsense-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's tables under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "boxsense-runs", f"{name}-{uuid.uuid4().hex[:12]}")
