"""Ranks of all rows of a large table, by a distributed radix sort.

Digits of the sort key are taken from the least to the most significant.  Each
pass is a stable counting sort: rows lie in blocks, every block counts its
digits, prefix sums over digits and blocks give each of them the place where
its rows go, and a row's rank among the equal digits of its block does the
rest.  No task sees more than a block or the counts of one digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.scratch import stored

BLOCK_BITS = 20         # rows of a block, as a power of two
DIGIT_BITS = 14


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Rows with ``at`` moved to their places (from 0) by a stable sort on ``digit``.

    ``rows`` lie in the order of ``(block, at)``.
    """
    rows = rows.withColumn("digit", digit)
    counts = stored(rows.groupBy("block", "digit").agg(F.count(F.lit(1)).alias("n")), "digit-counts")
    earlier = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each digit there is, so a single task adds up at most 2 ** DIGIT_BITS of them.
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
        F.col("digit").alias("of_digit"), earlier("n", Window.orderBy("digit")).alias("digit_start"))
    starts = counts.join(digits, F.col("digit") == F.col("of_digit")).select(
        F.col("block").alias("of_block"), "of_digit",
        (F.col("digit_start") + earlier("n", Window.partitionBy("of_digit").orderBy("block"))).alias("start"))
    placed = rows.join(starts, (F.col("block") == F.col("of_block")) & (F.col("digit") == F.col("of_digit")))
    within = F.row_number().over(Window.partitionBy("block", "digit").orderBy("at")) - 1
    return placed.withColumn("at", F.col("start") + within).drop("digit", "of_block", "of_digit", "start")


def with_rank(rows: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """Add each row's rank (1, 2, 3, ...) in ascending order of the whole-number columns ``keys``.

    The first key counts most; nulls come last.  Rows equal in all keys get
    neighbouring ranks in any order.  The names ``block``, ``at`` and ``digit``
    must be free.
    """
    bounds = rows.agg(*[F.struct(F.min(k).alias("low"), F.max(k).alias("high"), (F.count(F.lit(1)) > F.count(k)).alias("nulls"))
                        .alias(f"k{i}") for i, k in enumerate(keys)]).first()
    digits = [digit for key, own in reversed(list(zip(keys, bounds))) for digit in _digits(key, *own)]
    # Rows lie in the blocks in which the input was written.
    now = stored(rows.withColumn("at", F.monotonically_increasing_id()), "rank-input")
    now = now.withColumn("block", F.shiftright("at", 33))
    for digit in digits or [F.lit(0)]:
        now = stored(counting_pass(now, digit), "rank-pass").withColumn("block", F.shiftright("at", BLOCK_BITS))
    return now.withColumn(rank, F.col("at") + 1).drop("at", "block")


def _digits(key: str, low: int | None, high: int | None, nulls: bool) -> list[Column]:
    """Digits of a key from the least significant on, as few as its range needs."""
    if low is None or low == high:
        return [F.col(key).isNull().cast("int")] if nulls and low is not None else []
    known = F.coalesce(F.col(key), F.lit(low)).cast("long")
    if high - low < 1 << 62:
        bits, above = (high - low).bit_length(), known - F.lit(low)
    else:  # too far apart to subtract: flipping the sign bit orders all longs as unsigned ones
        bits, above = 64, known.bitwiseXOR(F.expr("-9223372036854775807L - 1L"))
    passes = -(-bits // DIGIT_BITS)
    width = -(-bits // passes)
    found = [F.shiftrightunsigned(above, width * n).bitwiseAND((1 << width) - 1).cast("int") for n in range(passes)]
    return found + ([F.col(key).isNull().cast("int")] if nulls else [])
