"""Conversion of amounts to the base currency."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import over_known, to_money


def rate_lookup(rates: DataFrame) -> DataFrame:
    """(_currency_key, _rate) by currency code as stored.

    Codes are stored in lower case; a second spelling of a code must not give
    an amount twice.  The planner broadcasts the table by its size.
    """
    return rates.select(F.col("currency_type").alias("_currency_key"), F.col("exchange_rate").alias("_rate"))


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    keys: Sequence[str],
    currency_col: str,
    amounts: dict[str, Column],
    combine: dict[str, Callable[[dict[str, Column]], Column]] | None = None,
) -> DataFrame:
    """Sum amounts per (keys, currency as stored), divide each sum by the rate
    of the lower-cased currency, then sum across currencies per ``keys``.

    ``amounts`` maps output names to the expression summed at the first level.
    ``combine`` adds measures built from the converted per-currency sums (given
    as a dict name -> Column), e.g. cost plus credit; NULL in either part makes
    that currency's term NULL, which the outer SUM then skips.

    Currencies without a rate (NULL included) drop out through the inner join.
    Aggregating before the join keeps the join input at one row per key and
    currency, whatever the size of the fact table.
    """
    lines = df.select(*keys, F.col(currency_col).alias("_currency"), *[expr.alias(name) for name, expr in amounts.items()])
    per_currency = lines.groupBy(*keys, "_currency").agg(*[over_known("sum", name).alias(name) for name in amounts])
    joined = per_currency.join(
        rate_lookup(rates), F.lower(F.col("_currency")) == F.col("_currency_key"), "inner"
    )
    converted = {name: to_money(F.col(name)) / F.col("_rate") for name in amounts}
    outer = [F.sum(expr).alias(name) for name, expr in converted.items()]
    for name, fn in (combine or {}).items():
        outer.append(F.sum(fn(converted)).alias(name))
    return joined.groupBy(*keys).agg(*outer)
