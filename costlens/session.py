"""Session settings and the shared work folder.

Jobs that write (CSV folders, snapshots, the totals history) or cut lineage
need a folder every executor can reach.  That is the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
(tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``; when unset on a local-mode session a
    fresh temporary folder is created and registered.  A cluster session
    without the setting is an error: a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="costlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def stable_folder(spark: SparkSession, name: str) -> str:
    """The same folder for ``name`` on every call in this session, so a rerun
    writes over its previous outputs."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/costlens/{name}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the shared work area."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/costlens/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath
