"""Stored daily cloud costs, kept up to date by changed tenant-days.

Beside each tenant-day's cost lies a digest of its cost lines: their number and
two sums of row hashes, which neither order nor partitioning changes but any
added, removed or repeated line does.  A refresh digests the table again and
recomputes only the days whose digest differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from costlens.operators.currency import convert_currency
from costlens.sinks.history import exists, finish_earlier_swap, swap_staged_months

_KEYS = ["tenant", "usage_start"]
_DIGEST = ["lines", "hashes", "other_hashes"]
STORED = StructType([StructField(name, kind) for name, kind in (
    ("tenant", StringType()), ("usage_start", DateType()), ("lines", LongType()), ("hashes", DecimalType(38, 0)),
    ("other_hashes", DecimalType(38, 0)), ("cost", DoubleType()), ("month", StringType()))])


def day_digests(lines: DataFrame) -> DataFrame:
    """Digest of every tenant-day's rows, equal only if they hold the same rows equally often."""
    row = lambda seed: F.xxhash64(F.lit(seed), F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    return lines.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum(row(1)).cast("decimal(38,0)").alias("hashes"),
                                     F.sum(row(2)).cast("decimal(38,0)").alias("other_hashes"))


def read_daily_costs(spark: SparkSession, path: str) -> DataFrame:
    """``(tenant, usage_start, cost)`` as stored; null where no line could be converted."""
    return spark.read.schema(STORED).parquet(path).where("lines > 0").select(*_KEYS, "cost")


def refresh_daily_costs(lines: DataFrame, rates: DataFrame, path: str, changes: str) -> DataFrame:
    """Bring the costs stored at ``path`` (created if absent) up to date with ``lines``.

    Returns the changed tenant-days, written to the new folder ``changes``:
    ``is_new`` (not stored before), ``old_cost`` and ``new_cost``.  A day whose
    lines are all gone has no new cost and leaves the stored costs.  Running
    again on the same lines changes nothing.  Costs are those at the rates of
    the run that stored them.
    """
    spark = lines.sparkSession
    if exists(spark, path):
        finish_earlier_swap(spark, path, STORED)
        stored = spark.read.schema(STORED).parquet(path)
    else:
        stored = spark.createDataFrame([], STORED)
    before = stored.select(*_KEYS, *[F.col(c).alias(f"old_{c}") for c in (*_DIGEST, "cost")])
    same = F.lit(True)
    for c in _DIGEST:
        same = same & (F.coalesce(c, F.lit(0)) == F.coalesce(f"old_{c}", F.lit(0)))
    changed = day_digests(lines).join(before, _KEYS, "full").where(~same)
    changed.select(*_KEYS, *_DIGEST, "old_lines", "old_cost").write.parquet(f"{changes}_days")
    changed = spark.read.parquet(f"{changes}_days")

    costs = convert_currency(lines.where("cost IS NOT NULL").join(changed.select(*_KEYS), _KEYS, "left_semi"), rates, _KEYS, "currency",
                             {"new_cost": F.col("cost")}).withColumn("new_cost", F.col("new_cost").cast("double"))
    changed.join(costs, _KEYS, "left").write.parquet(changes)
    changed = spark.read.parquet(changes)

    month = F.date_format("usage_start", "yyyy-MM").alias("month")
    updates = changed.select(*_KEYS, *[F.coalesce(c, F.lit(0)).cast(STORED[c].dataType).alias(c) for c in _DIGEST],
                             F.col("new_cost").alias("cost"), month)
    kept = stored.join(updates.select("month").distinct(), "month", "left_semi").join(updates, _KEYS, "left_anti")
    swap_staged_months(spark, path, kept.unionByName(updates), STORED)
    return changed.select(*_KEYS, (F.coalesce("old_lines", F.lit(0)) == 0).alias("is_new"), "old_cost", "new_cost")
