"""Newest row per key.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering and whose trailing fields are the payload.  Unlike a
``row_number()`` window this is an ordinary aggregate: each task keeps only the
running best row per key before the shuffle (partial aggregation), so a key
that holds a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys`` holding the row that is greatest by ``order``.

    ``order`` is a list of column expressions compared left to right, largest
    wins; NULL sorts lowest inside each comparison.  To make NULL win instead
    (``DESC NULLS FIRST``), put ``c.isNull()`` before ``c``.  The output has
    ``keys`` followed by ``payload``.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def newest_by_id(df: DataFrame, key: str, id_col: str, payload: Sequence[str]) -> DataFrame:
    """Row with the highest ``id_col`` per ``key`` (ids are unique)."""
    payload = [p for p in payload if p != id_col]
    return latest_per_key(df, [key], [F.col(id_col)], [id_col, *payload])
