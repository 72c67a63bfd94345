"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is the least
    node of its component.

    Each pass links the larger neighbours of every node to its least neighbour,
    then its smaller neighbours likewise, until nothing changes: a logarithmic
    number of passes in practice, each linear in the edges.  A node with very
    many links is reduced in each task before the shuffle, and its joined rows
    are split by adaptive execution.  Passes end in reliable checkpoints.
    """
    checkpoint_dir(edges.sparkSession)
    now = edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = mark
        around = _both_ways(now)
        low = around.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = around.filter("b > a").join(low, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), "low")
        small = large.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = small.union(low).filter("a <> b").distinct().checkpoint()
