"""File sinks: CSV folders, CSV to Parquet, and dated Parquet snapshots.

Every writer produces a folder of part files written in parallel by the
executors; nothing is funnelled through one task or the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


# Text survives a round trip: outer white space is kept, quotes are doubled
# (a backslash is an ordinary character), and values may hold line breaks.
_EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV has no nested types: arrays, maps and structs become JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as a CSV folder with a header line.

    The header is written even when the report has no rows.  An existing
    folder at ``path`` is replaced, so a rerun for the same day overwrites.
    """
    ready = _csv_ready(df)
    ready.write.mode("overwrite").options(**_EXACT_TEXT).csv(path)
    spark = df.sparkSession
    if not _has_header(spark, path):
        # An empty result produced no part file; write a header-only file.
        header_only = spark.createDataFrame([], ready.schema).coalesce(1)
        header_only.write.mode("overwrite").options(**_EXACT_TEXT).csv(path)


def _has_header(spark: SparkSession, path: str) -> bool:
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(fs_path):
        name = status.getPath().getName()
        if name.startswith("part-") and status.getLen() > 0:
            return True
    return False


# The writer stores NULL as an empty field and '' as a quoted empty field.  The
# reader's default NULL marker is '' too, which would turn both into NULL; a
# control character that does not occur in report text keeps them apart.
_NULL_MARKER = "\u0001"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder back with every column as text; '' stays ''."""
    return (spark.read.options(**_EXACT_TEXT, multiLine=True, inferSchema=False)
            .option("nullValue", _NULL_MARKER).csv(path))


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Re-read a CSV report inferring column types from its text and store it
    as Parquet.  Returns the stored rows."""
    typed = spark.read.options(**_EXACT_TEXT, multiLine=True, inferSchema=True).csv(csv_path)
    typed.write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def snapshot_dir(root: str, report: str, as_of: dt.datetime) -> str:
    """``<root>/metric=<report>/year=Y/month=M/day=D`` with unpadded numbers."""
    d = as_of.astimezone(dt.timezone.utc).date()
    return f"{root.rstrip('/')}/metric={report}/year={d.year}/month={d.month}/day={d.day}"


def export_snapshot(df: DataFrame, root: str, report: str, as_of: dt.datetime) -> str:
    """Store a report as the dated snapshot of its run day.

    The day's own folder is overwritten (not a dynamic partition overwrite, which
    would leave yesterday's rows behind when today's result is empty); other
    days are untouched.  Returns the day folder.
    """
    path = snapshot_dir(root, report, as_of)
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots under ``root`` with metric, year, month and day columns."""
    return spark.read.option("basePath", root).parquet(root)
