"""Drill-downs of the cloud cost metrics.

* :func:`unconverted_costs` lists what the base-currency figures leave out:
  cost lines whose currency has no exchange rate (NULL included) never reach
  the daily or monthly cost reports, so their volume is reported here.
* :func:`provider_cost_monthly` splits a tenant's monthly base-currency cost by
  cloud and connected account (the line's ``source_uuid``).
* :func:`cloud_cost_cube` adds subtotals by tenant, cloud and month to that.
* :func:`cost_restatement_monthly` compares today's rates with those of the day.
* :func:`cost_line_outcomes` says of every cost line whether it is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import date_lit
from costlens.operators.calendar import month_window
from costlens.operators.cohorts import eligible_tenants
from costlens.operators.currency import convert_currency, rate_lookup
from costlens.sources.tables import Tables, scan_tenant_tables


def _window_lines(t: Tables, p: RunParams) -> DataFrame:
    start, end = p.key_metrics_window
    tenants = eligible_tenants(t.customers, p, exclude=p.excluded_tenants, distinct=False)
    return scan_tenant_tables(month_window(t.cloud_costs, "usage_start", start, end), tenants)


def unconverted_costs(t: Tables, p: RunParams) -> DataFrame:
    """Per tenant, cloud and currency as stored: cost lines of the key-metrics
    window that cannot be converted because the currency has no rate.

    Columns: tenant, cloud, currency, line_count, cost (raw sum in that
    currency), first_day, last_day.  The rates table is broadcast (one row per
    currency) and applied as an anti join, so only unmatched lines are grouped.
    """
    lines = _window_lines(t, p)
    rates = rate_lookup(t.exchange_rates)
    missing = lines.join(rates, F.lower(F.col("currency")) == F.col("_currency_key"), "left_anti")
    return missing.groupBy("tenant", "cloud", "currency").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("cost").cast("decimal(38,9)").alias("cost"),
        F.min("usage_start").alias("first_day"),
        F.max("usage_start").alias("last_day"),
    )


def provider_cost_monthly(t: Tables, p: RunParams) -> DataFrame:
    """Monthly base-currency cost per tenant, cloud and connected account over
    the key-metrics window, rounded to cents once per month.

    Lines are summed per (tenant, cloud, account, month, currency), converted
    and summed across currencies, the same conversion the daily metrics use.
    """
    lines = _window_lines(t, p).withColumn("month", F.date_format("usage_start", "yyyy-MM"))
    monthly = convert_currency(
        lines, t.exchange_rates, ["tenant", "cloud", "source_uuid", "month"], "currency",
        {"cost": F.col("cost")},
    )
    return monthly.select(
        "tenant", "cloud", "source_uuid", "month", F.col("cost").cast("decimal(38,2)").alias("cost")
    )


CUBE_LEVELS = [
    ("tenant", "cloud", "source_uuid", "month"), ("tenant", "cloud", "month"), ("tenant", "month"), ("cloud", "month"),
    ("month",), ("tenant",), ("cloud",), (),
]


def cloud_cost_cube(t: Tables, p: RunParams) -> DataFrame:
    """Monthly account costs with all their subtotals, down to the grand total.

    ``level`` names the columns that a row is for (``all`` for the total of
    everything); the others are NULL.  Every row sums the same account months in
    cents, so the rows of one level add up to those of a coarser one exactly.
    ``accounts`` counts the distinct accounts behind a row.

    Cost lines are summed by account and month first: only those sums are
    repeated for each level.
    """
    dimensions = CUBE_LEVELS[0]
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in dimensions])
    return provider_cost_monthly(t, p).groupingSets(CUBE_LEVELS, *dimensions).agg(
        level.alias("level"), F.count_distinct("source_uuid").alias("accounts"), F.sum("cost").cast("decimal(38,2)").alias("cost")
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *dimensions, "accounts", "cost")


def cost_restatement_monthly(t: Tables, p: RunParams) -> DataFrame:
    """Cloud cost per tenant and month at the rates of each day and at current
    rates, over all lines that have both; the others are counted.

    Lines are summed per tenant, day and currency before they meet the rates.
    """
    lines = t.cloud_costs.where("cost IS NOT NULL").groupBy(
        "tenant", "usage_start", F.lower("currency").alias("code")).agg(
        F.sum("cost").cast("double").alias("cost"), F.count(F.lit(1)).alias("lines"))
    history = t.exchange_rate_history.dropDuplicates(["currency_type", "effective_date"])
    until = F.lead("effective_date").over(Window.partitionBy("currency_type").orderBy("effective_date"))
    # A row per currency and day: lines then meet one rate each, not all of their currency.
    last = F.greatest("effective_date", F.coalesce(F.date_sub(until, 1), t.cloud_costs.select(F.max("usage_start")).scalar(), F.col("effective_date")))
    history = history.withColumn("last", last).select(
        "currency_type", F.explode(F.sequence("effective_date", "last")).alias("rate_day"), F.col("exchange_rate").alias("daily_rate"))
    priced = lines.join(history, (F.col("code") == F.col("currency_type")) & (F.col("usage_start") == F.col("rate_day")), "left").join(
        rate_lookup(t.exchange_rates), F.col("code") == F.col("_currency_key"), "left")
    both = F.col("daily_rate").isNotNull() & F.col("_rate").isNotNull()
    at = lambda rate: F.sum(F.when(both, F.col("cost") / F.col(rate).cast("double")))
    return priced.groupBy("tenant", F.date_format("usage_start", "yyyy-MM").alias("month")).agg(
        at("daily_rate").alias("cost_at_daily_rates"), at("_rate").alias("cost_at_current_rates"),
        F.sum(F.when(both, 0).otherwise(F.col("lines"))).alias("unconverted_lines"))


def cost_line_outcomes(t: Tables, p: RunParams) -> DataFrame:
    """Every cloud and cluster line with an amount, and its ``outcome``:
    ``published`` by the key-metrics reports, or the first reason why not.

    ``undated`` lines lie after the run date; they are published without tenant
    and month.
    """
    columns = ["tenant", "source_uuid", "usage_start"]
    lines = t.cloud_costs.select(F.col("cloud").alias("platform"), *columns, "currency", F.col("cost").alias("amount")).union(
        t.ocp_usage.select(F.lit("OCP"), *columns, "raw_currency", "infrastructure_raw_cost").where(
            "infrastructure_raw_cost IS NOT NULL")).where("amount IS NOT NULL")
    known = t.customers.select(F.col("schema_name").alias("known_tenant")).distinct()
    read = eligible_tenants(t.customers, p, exclude=p.excluded_tenants).withColumnRenamed("tenant", "read_tenant")
    rates = rate_lookup(t.exchange_rates).select("_currency_key").distinct()
    start, end = p.key_metrics_window
    outcome = (F.when(~F.col("platform").isin("AWS", "Azure", "GCP", "OCP"), "other_platform")
               .when(F.col("usage_start") < date_lit(start), "before_window")
               .when(F.col("usage_start") >= date_lit(end), "after_window")
               .when(F.col("known_tenant").isNull(), "unknown_tenant")
               .when(F.col("read_tenant").isNull(), "left_out_tenant")
               .when(F.col("_currency_key").isNull(), "no_rate")
               .when(F.col("usage_start") > date_lit(p.as_of_date), "undated")
               .otherwise("published"))
    return (lines.join(known, F.col("tenant") == F.col("known_tenant"), "left")
            .join(read, F.col("tenant") == F.col("read_tenant"), "left")
            .join(rates, F.lower("currency") == F.col("_currency_key"), "left")
            .select(*lines.columns, outcome.alias("outcome")))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Lines, tenants and unconverted amount per platform, currency and outcome."""
    keys = ["platform", "currency", "outcome"]
    tenants = outcomes.groupBy(*keys, "tenant").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    return tenants.groupBy(*keys).agg(
        F.sum("lines").alias("line_count"), F.count(F.lit(1)).alias("tenant_count"),
        F.sum("amount").cast("decimal(38,9)").alias("amount"))
