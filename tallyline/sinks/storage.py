"""Shared storage locations and committed-version bookkeeping.

Checkpoints, staging versions and stream state live under the folder the
cluster names in ``spark.checkpoint.dir``, so they survive the loss of any
executor. The library only sets that folder itself when it is unset and the
session runs in local mode (tests, a laptop); on a cluster it must be set.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tallyline-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return "/".join([checkpoint_root(spark), "tallyline", *parts, new_version()])


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written and no longer needs."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
