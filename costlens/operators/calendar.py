"""Date windows, calendars and monthly roll-ups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import date_lit, month_label


def month_window(df: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with ``start <= date_col < end``.

    The bounds are literals compared with the bare column, so the predicate is
    pushed into the Parquet scan (and prunes month partitions when the table is
    partitioned by month).
    """
    c = F.col(date_col)
    return df.where((c >= date_lit(start)) & (c < date_lit(end)))


def calendar(tenants: DataFrame, start: dt.date, last: dt.date) -> DataFrame:
    """One row per (tenant, date) for every day from ``start`` to ``last``
    inclusive.  Empty when ``last`` is before ``start`` (``sequence`` would count
    down instead)."""
    if last < start:
        return tenants.select("tenant", F.lit(None).cast("date").alias("date")).limit(0)
    days = F.sequence(date_lit(start), date_lit(last), F.expr("INTERVAL 1 DAY"))
    return tenants.select("tenant", F.explode(days).alias("date"))


def fill_calendar(
    facts: DataFrame,
    tenants: DataFrame,
    start: dt.date,
    last: dt.date,
    tenant_out: str = "schema",
) -> DataFrame:
    """Lay per-(tenant, date) facts on a day calendar.

    Every tenant gets a row for each day of ``[start, last]``; days without
    facts keep NULL measures.  Output keys come from the calendar side, so a
    fact dated outside the calendar survives as a row whose tenant and date are
    NULL.  ``facts`` must have columns ``tenant`` and ``date``; the output has
    ``tenant_out``, ``date`` and the fact measures.

    Most days of most tenants have no facts, so the facts of each partition are
    hashed and the calendar streams past them; neither side is sorted.
    """
    cal = calendar(tenants, start, last).select(
        F.col("tenant").alias("_cal_tenant"), F.col("date").alias("_cal_date")
    )
    measures = [c for c in facts.columns if c not in ("tenant", "date")]
    joined = cal.join(
        facts.hint("shuffle_hash"),
        (cal["_cal_tenant"] == facts["tenant"]) & (cal["_cal_date"] == facts["date"]),
        "full",
    )
    return joined.select(
        F.col("_cal_tenant").alias(tenant_out),
        F.col("_cal_date").alias("date"),
        *[facts[m] for m in measures],
    )


def monthly_rollup(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    month_col: str = "month",
    prefix: str = "",
) -> DataFrame:
    """Day to month: SUM for flows, MAX for levels, month labelled ``yyyy-MM``."""
    aggs = {m: F.sum(m) for m in sums}
    aggs.update({m: F.max(m) for m in maxes})
    ordered = [c for c in df.columns if c in aggs]
    return df.groupBy(*keys, month_label(date_col).alias(month_col)).agg(
        *[aggs[m].alias(prefix + m) for m in ordered]
    )
