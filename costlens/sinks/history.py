"""The persistent fleet-totals history and its keyed merge.

The history holds one row per date with the 35 fleet measures, stored as
Parquet partitioned by month.  A run merges its daily totals into it: new
dates are inserted, existing dates are replaced with all measures (NULLs
included), other dates are kept.  Only the months a run touches are read and
rewritten.

Plain Parquet has no ``MERGE``, so the merge is staged: the merged months are
written to a staging folder first and then swapped in with a dynamic partition
overwrite.  The staging copy is removed only after the swap succeeded.  If a run
dies during the swap, the next one finishes it first, from the complete staging
copy left behind, and marks that copy as applied.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from costlens.plans.key_metrics import TOTAL_MEASURES, _measure_type
from costlens.session import file_system

MONTH = "month"


def history_schema() -> StructType:
    from pyspark.sql.types import _parse_datatype_string

    fields = [StructField("date", DateType(), True)]
    for m in TOTAL_MEASURES:
        fields.append(StructField(m, _parse_datatype_string(_measure_type(m, monthly=True)), True))
    fields.append(StructField(MONTH, StringType(), True))
    return StructType(fields)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as (date, 35 measures)."""
    return spark.read.schema(history_schema()).parquet(path).drop(MONTH)


def _swap_in(spark: SparkSession, staging: str, path: str, schema: StructType) -> None:
    staged = spark.read.schema(schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


def finish_earlier_swap(spark: SparkSession, path: str, schema: StructType) -> None:
    """Swap in a complete staging copy that a run left behind when it died."""
    fs, pattern = file_system(spark, f"{path.rstrip('/')}_staging_*")
    for found in fs.globStatus(pattern) or []:
        staging = found.getPath().toString()
        if exists(spark, f"{staging}/_SUCCESS") and not exists(spark, f"{staging}/_APPLIED"):
            _swap_in(spark, staging, path, schema)
            fs.create(file_system(spark, f"{staging}/_APPLIED")[1]).close()


def swap_staged_months(spark: SparkSession, path: str, months: DataFrame, schema: StructType) -> None:
    """Replace whole months of the table at ``path`` by those of ``months``, which may read it."""
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    months.write.mode("overwrite").partitionBy(MONTH).parquet(staging)
    _swap_in(spark, staging, path, schema)
    fs, jstaging = file_system(spark, staging)
    fs.delete(jstaging, True)


def upsert_history(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge daily totals into the history at ``path`` (created if absent)."""
    cols = ["date", *TOTAL_MEASURES]
    upd = updates.where(F.col("date").isNotNull()).select(
        *cols, F.date_format("date", "yyyy-MM").alias(MONTH)
    )
    if not exists(spark, path):
        # First run: nothing to merge with, write the history directly.
        upd.write.mode("overwrite").partitionBy(MONTH).parquet(path)
        return
    finish_earlier_swap(spark, path, history_schema())
    old = spark.read.schema(history_schema()).parquet(path)
    # A row per date, needed three times; without this all tenants are summed up each time.
    upd = upd.persist()
    try:
        touched = upd.select(MONTH).distinct()
        old_touched = old.join(touched, MONTH, "left_semi")
        kept = old_touched.join(upd.select("date"), "date", "left_anti")
        swap_staged_months(spark, path, kept.unionByName(upd), history_schema())
    finally:
        upd.unpersist()
