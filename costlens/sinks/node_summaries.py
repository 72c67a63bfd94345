"""Distinct active nodes over any range of months, from stored summaries.

Each tenant and month has one sketch of its nodes.  Sketches merge, so a range
is answered by joining its months' sketches: nodes active in several months
count once, and no usage line is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.columns import date_lit

# 2 ** 14 registers: a standard error of 0.65 %, at most 16 KB a sketch.
SKETCH_BITS = 14


def store_node_summaries(usage: DataFrame, path: str, since: dt.date | None = None) -> None:
    """Write the node sketch of every tenant and month of ``usage`` under ``path``.

    ``since`` limits it to months from that date's on: a daily run renews the
    months that still change, and those before stay as they are stored.
    """
    lines = usage.where("node IS NOT NULL")
    if since:
        lines = lines.where(F.col("usage_start") >= date_lit(since.replace(day=1)))
    nodes = lines.groupBy("tenant", F.date_format("usage_start", "yyyy-MM").alias("month")).agg(
        F.hll_sketch_agg(F.to_json(F.array("cluster_id", "node")), F.lit(SKETCH_BITS)).alias("nodes"))
    nodes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def nodes_by_range(spark: SparkSession, path: str) -> DataFrame:
    """``(tenant, first_month, last_month, nodes)`` for every two months in which
    a tenant has an active node, the first not after the last."""
    months = spark.read.schema("tenant string, nodes binary, month string").parquet(path)
    starts = months.select("tenant", F.col("month").alias("first_month"))
    ranges = starts.join(months, "tenant").where("first_month <= month")
    upto = Window.partitionBy("tenant", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("tenant", "first_month", F.col("month").alias("last_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("nodes").over(upto)).cast("double").alias("nodes"))
