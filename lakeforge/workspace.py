"""Where jobs put the tables they write when the caller names no folder.

On a cluster this must be shared storage, so the folder comes from the session's ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own (and the setting is filled in).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set to a new local folder only for local sessions.

    The folder is also registered with the SparkContext, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running lakeforge jobs")
    root = tempfile.mkdtemp(prefix="lakeforge-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lakeforge/{job}-{uuid.uuid4().hex[:12]}"


def to_uri(path: str) -> str:
    """Absolute local paths become ``file:`` URIs; URIs pass through."""
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
