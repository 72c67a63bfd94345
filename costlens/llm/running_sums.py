"""Running sums over the rows of a table that no single task could hold.

Rows are dealt to tasks by ranges of their order.  Each task sums up its own
range and starts from what all earlier ranges come to, so only one row for
each range ever meets in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.scratch import stored


def sums_before(rows: DataFrame, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """Add, under each name of ``sums``, that column's sum over all rows before this one.

    It is 0 for the first row.  ``order`` must leave no ties, or rows that tie
    are taken in any order.  The names ``range_no`` and ``of_range`` must be free.
    """
    earlier = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = stored(rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()), "ranges")
    totals = dealt.groupBy(F.col("range_no").alias("of_range")).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    starts = totals.select("of_range", F.struct(*[earlier(name, Window.orderBy("of_range")).alias(name) for name in sums]).alias("start"))
    within = Window.partitionBy("range_no").orderBy(*order)
    return dealt.join(starts, F.col("range_no") == F.col("of_range")).select(
        *[dealt[c] for c in rows.columns], *[(F.col("start")[name] + earlier(c, within)).alias(name) for name, c in sums.items()])
