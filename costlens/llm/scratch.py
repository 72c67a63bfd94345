"""Intermediate tables in the shared checkpoint folder.

A step that is read more than once, or whose size should steer the join that
follows, is written and read back.  The copy survives lost executors, ends the
lineage, and has a size Spark knows, so Spark itself broadcasts a small table
and shuffles a large one.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from costlens.session import checkpoint_dir

_written: list[str] = []
_lock = threading.Lock()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder, remembered for :func:`clear_scratch`."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with _lock:
        _written.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete the tables this process has written so far.

    Call it when the results that read them have been written or collected.
    """
    with _lock:
        paths, _written[:] = list(_written), []
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
