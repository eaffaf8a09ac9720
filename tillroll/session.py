"""Spark session settings and the shared work folder.

Jobs that write (loads, refreshes, CSV exports, stream checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared storage on a real cluster. Only a local-mode session without that
setting gets a fresh folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions;
# streaming state (de-duplication keys, running aggregates) lives in RocksDB
# on local disk rather than on the executors' heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """Return a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set, a local-mode session gets a new folder under the
    system temporary directory; a cluster session raises instead, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Folders handed out by new_work_dir in this process; only these may be replaced.
_MADE_THIS_RUN: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared root for one run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE_THIS_RUN.add(path)
    return path


def made_this_run(path: str) -> bool:
    """Whether ``path`` lies in a folder this run made, so replacing it removes nothing else."""
    path = path.rstrip("/")
    return any(path == p or path.startswith(p + "/") for p in _MADE_THIS_RUN)


def hadoop_fs(spark: SparkSession, path: str):
    """(file system, Path class) for ``path`` through Hadoop's API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def mark_committed(spark: SparkSession, folder: str, marker: str) -> None:
    """Write the empty file ``marker`` into ``folder``; readers trust only marked folders."""
    fs, path = hadoop_fs(spark, folder)
    fs.create(path(f"{folder}/{marker}"), True).close()


def committed_children(spark: SparkSession, folder: str, marker: str) -> list[tuple[str, int]]:
    """(name, modification time) of the sub-folders of ``folder`` holding ``marker``."""
    fs, path = hadoop_fs(spark, folder)
    root = path(folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and fs.exists(path(f"{folder}/{name}/{marker}")):
            out.append((name, int(status.getModificationTime())))
    return out


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can inspect a local folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))
