"""Removing customers that left from every table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.sources.schemas import TENANT_TABLES
from costlens.sources.tables import Tables

# Columns that name a provider in tables of other owners.
PROVIDER_LINKS = {"manifests": "provider_id", "sources": "provider_uuid", "cloud_costs": "source_uuid",
                  "ocp_usage": "source_uuid", "report_periods": "provider_id"}
TABLES = ("customers", "users", "customer_notes", "providers", "sources", "manifests", *TENANT_TABLES)


def marked_rows(t: Tables, name: str, orgs: Sequence[str]) -> DataFrame:
    """A table's rows with ``leaves``: whether they belong to the organisations ``orgs``.

    That is by customer, organisation, tenant or provider, whichever the table
    has.  A tenant name that a remaining customer shares stays.  Each list of
    keys is made distinct before the join, so rows stay as often as they were.
    """
    gone = F.coalesce(F.col("org_id").isin(*orgs), F.lit(False))
    leavers, remaining = t.customers.where(gone), t.customers.where(~gone)
    tenants = leavers.select("schema_name").join(remaining, "schema_name", "left_anti")
    providers = t.providers.join(leavers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")

    rows, leaves = t.table(name), F.lit(False)

    def linked(keys: DataFrame, column: str) -> Column:
        nonlocal rows
        key, mark = f"_key_{column}", f"_leaves_{column}"
        rows = rows.join(keys.toDF(key).distinct().withColumn(mark, F.lit(True)), F.col(column) == F.col(key), "left")
        return F.col(mark).isNotNull()

    columns = rows.columns
    if "org_id" in columns:
        leaves = leaves | gone
    if "customer_id" in columns:
        leaves = leaves | linked(leavers.select("id"), "customer_id")
    if "tenant" in columns:
        leaves = leaves | linked(tenants, "tenant")
    if name in PROVIDER_LINKS:
        leaves = leaves | linked(providers.select("uuid"), PROVIDER_LINKS[name])
    return rows.select(*columns, leaves.alias("leaves"))


def removal_counts(t: Tables, orgs: Sequence[str]) -> DataFrame:
    """``(table_name, removed_rows, kept_rows)``, reading only the key columns."""
    counts = None
    for name in TABLES:
        one = marked_rows(t, name, orgs).agg(F.count_if("leaves").alias("removed_rows"), F.count_if(~F.col("leaves")).alias("kept_rows"))
        one = one.select(F.lit(name).alias("table_name"), "removed_rows", "kept_rows")
        counts = one if counts is None else counts.union(one)
    return counts


def write_without(t: Tables, orgs: Sequence[str], path: str) -> None:
    """Copies of all tables without the rows of ``orgs``, as an input folder."""
    for name in TABLES:
        marked_rows(t, name, orgs).where("NOT leaves").drop("leaves").write.parquet(f"{path}/{name}.parquet")
