"""External customers one by one: their size and cost, and who belongs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import email_domain
from costlens.operators.calendar import month_window
from costlens.operators.cohorts import external_cohort
from costlens.operators.components import components
from costlens.operators.currency import convert_currency
from costlens.sources.tables import Tables

CLOUDS = ("AWS", "Azure", "GCP")


def customer_profile(t: Tables, p: RunParams) -> DataFrame:
    """One line per external customer: users, connected accounts and clusters,
    nodes, last upload, and the base-currency cost of the last full month.

    Every table is reduced to one row per customer or tenant before it is joined.
    """
    customers = external_cohort(t, p).select(F.col("id").alias("customer_id"), "account_id", "org_id", "schema_name")
    users = t.users.groupBy("customer_id").agg(F.countDistinct("username").alias("user_count"))
    uploads = t.manifests.groupBy(F.col("provider_id").alias("uuid")).agg(F.max("completed_datetime").alias("last_upload"))
    providers = t.providers.join(uploads, "uuid", "left").groupBy("customer_id").agg(
        F.count_if(F.col("type").isin(*CLOUDS)).alias("cloud_accounts"),
        F.count_if(F.col("type") == "OCP").alias("clusters"), F.max("last_upload").alias("last_upload"))
    nodes = t.cluster_inventory.where(F.col("resource_type") == "node").select(
        F.col("tenant").alias("schema_name"), "cluster_id", "resource_name").distinct().groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("nodes"))
    start, end = p.month_bounds(1)[0], p.month_bounds(0)[0]

    def cost(lines: DataFrame, currency: str, amount: str, name: str) -> DataFrame:
        month = month_window(lines, "usage_start", start, end)
        return convert_currency(month, t.exchange_rates, ["tenant"], currency, {name: F.col(amount)}).withColumnRenamed(
            "tenant", "schema_name")

    found = customers.join(users, "customer_id", "left").join(providers, "customer_id", "left").join(
        nodes, "schema_name", "left").join(
        cost(t.cloud_costs, "currency", "cost", "cloud_cost"), "schema_name", "left").join(
        cost(t.ocp_usage, "raw_currency", "infrastructure_raw_cost", "cluster_cost"), "schema_name", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select("customer_id", "account_id", "org_id", *map(count, ("user_count", "cloud_accounts", "clusters", "nodes")),
                        "last_upload", F.col("cloud_cost").cast("double"), F.col("cluster_cost").cast("double"))


def linked_customers(t: Tables, p: RunParams) -> DataFrame:
    """Group external customers into organisations: those that share a username
    or an email domain, directly or through others.

    Users without a domain or in the house domain link nobody, nor does an empty
    domain.  Each shared name links its customers to the least of them, so a
    domain used by very many customers gives one link for each.
    """
    customers = external_cohort(t, p).select(F.col("id").alias("customer_id"))
    domain = email_domain("email")
    users = t.users.where(domain != p.house_domain).join(customers, "customer_id", "left_semi")
    names = users.select("customer_id", F.explode(F.array(
        F.struct(F.lit("login").alias("kind"), F.col("username").alias("name")),
        F.struct(F.lit("domain").alias("kind"), F.nullif(domain, F.lit("")).alias("name")))).alias("shared")).where(
        "shared.name IS NOT NULL").distinct()
    least = names.groupBy("shared").agg(F.min("customer_id").alias("least"))
    roots = components(names.join(least, "shared").select(F.col("customer_id").alias("a"), F.col("least").alias("b")))
    grouped = customers.join(roots, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("organisation_id"))
    sizes = grouped.groupBy("organisation_id").agg(F.count(F.lit(1)).alias("customer_count"))
    return grouped.join(sizes, "organisation_id").select("customer_id", "organisation_id", "customer_count")
