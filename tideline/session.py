"""Where jobs keep their tables, checkpoints and exports.

A job's files live under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only a local session without that setting
gets a fresh folder of its own, and the setting is then filled in.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tideline-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


_MADE_HERE: set[str] = set()


def claim_output(path: str) -> None:
    """Record that this process wrote ``path``, so it may replace it later."""
    _MADE_HERE.add(path.rstrip("/"))


def may_replace(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is absent or was written by this process."""
    return path.rstrip("/") in _MADE_HERE or not path_exists(spark, path)


def unique_name(base: str) -> str:
    """A catalog table name no other run uses."""
    return f"{base}_{uuid.uuid4().hex[:10]}"


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for a location (driver-side metadata calls)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (for example a partition's _SUCCESS)."""
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, True).close()


def touch_all(spark: SparkSession, paths: list[str], threads: int = 16) -> None:
    """Create many marker files; the metadata calls run concurrently."""
    if not paths:
        return
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(threads, len(paths))) as pool:
        list(pool.map(lambda p: touch(spark, p), paths))
