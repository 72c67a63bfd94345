"""Adoption reports: how many external customers, users and providers there are.

All of them start from the external customer cohort (a small dimension) and
meet the provider and user tables through joins on the customer id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import date_lit, ts_lit
from costlens.operators.cohorts import external_cohort, house_cohort
from costlens.sources.tables import Tables


def _ext(t: Tables, p: RunParams) -> DataFrame:
    return external_cohort(t, p)


def _house(t: Tables, p: RunParams) -> DataFrame:
    return house_cohort(t, p)


def _owned(providers: DataFrame, cohort: DataFrame) -> DataFrame:
    """Providers joined to their cohort customer (customer columns prefixed)."""
    c = cohort.select(*[F.col(x).alias(f"c_{x}") for x in cohort.columns])
    return providers.join(c, providers["customer_id"] == c["c_id"], "inner")


def count_filtered_users(t: Tables, p: RunParams) -> DataFrame:
    """Distinct usernames (house users included) of external customers that
    own at least one provider."""
    owners = t.providers.select(F.col("customer_id").alias("owner_id"))
    ext = _ext(t, p)
    ext_owning = ext.join(owners, ext["id"] == owners["owner_id"], "left_semi").select(
        F.col("id").alias("ext_id")
    )
    users = t.users.join(ext_owning, t.users["customer_id"] == ext_owning["ext_id"], "left_semi")
    return users.agg(F.countDistinct("username").alias("count"))


def _ext_users(t: Tables, p: RunParams) -> DataFrame:
    ext = _ext(t, p)
    return ext.join(t.users.select("customer_id", "username"), ext["id"] == F.col("customer_id"), "inner")


def count_filtered_users_by_account(t: Tables, p: RunParams) -> DataFrame:
    """Distinct usernames per external (account, domain array, organisation)."""
    return (
        _ext_users(t, p)
        .groupBy("account_id", "domain", "org_id")
        .agg(F.countDistinct("username").alias("count"))
        .select("count", "account_id", "domain", "org_id")
    )


def count_filtered_users_by_domain(t: Tables, p: RunParams) -> DataFrame:
    """Distinct usernames credited to each external domain: every user of a
    customer counts for each of the customer's domains."""
    users = _ext_users(t, p).select("id", "username", "domain")
    # Only usernames of several customers can meet in a domain and need telling
    # apart there; the others are counted per customer first.
    spread = users.groupBy("username").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    single = spread.where("first_id = last_id").groupBy("first_id").agg(F.count("username").alias("count"))
    own = _ext(t, p).join(single, F.col("id") == F.col("first_id")).select("count", F.explode("domain").alias("domain"))
    several = spread.where("first_id < last_id").select(F.col("username").alias("shared"))
    shared = users.join(several, F.col("username") == F.col("shared"), "left_semi").select(
        "username", F.explode("domain").alias("domain"))
    shared = shared.groupBy("domain").agg(F.countDistinct("username").alias("count")).select("count", "domain")
    return own.unionByName(shared).groupBy("domain").agg(F.sum("count").alias("count")).select("count", "domain")


def count_filtered_accounts(t: Tables, p: RunParams) -> DataFrame:
    """Distinct organisations of external customers ('' counts as one)."""
    return _ext(t, p).agg(F.countDistinct("org_id").alias("count"))


def count_customers_by_setup_state(t: Tables, p: RunParams) -> DataFrame:
    """External (account, organisation, domain) groups owning providers that
    are all set up, mixed, or none set up.  NULL setup states are ignored;
    all three counts are NULL when no group exists."""
    setup = F.col("setup_complete")
    groups = (
        _owned(t.providers, _ext(t, p))
        .groupBy("c_account_id", "c_org_id", "c_domain")
        .agg(
            F.count_if(setup == F.lit(True)).alias("t"),
            F.count_if(setup == F.lit(False)).alias("f"),
        )
    )
    tt, ff = F.col("t"), F.col("f")
    return groups.agg(
        F.sum(F.when((tt > 0) & (ff == 0), 1).otherwise(0)).cast("bigint").alias("count_configured"),
        F.sum(F.when((tt > 0) & (ff > 0), 1).otherwise(0)).cast("bigint").alias("count_mixed"),
        F.sum(F.when((tt == 0) & (ff > 0), 1).otherwise(0)).cast("bigint").alias("count_unconfigured"),
    )


def list_filtered_accounts(t: Tables, p: RunParams) -> DataFrame:
    """One row per external customer."""
    return _ext(t, p).select("account_id", "domain", "org_id")


def list_filtered_accounts_with_new_source_last_7_days(t: Tables, p: RunParams) -> DataFrame:
    """Providers of external customers created on or after the run date minus
    six days (UTC dates; later dates are kept), by type then setup state."""
    since = date_lit(p.as_of_date - dt.timedelta(days=6))
    rows = _owned(t.providers, _ext(t, p)).where(F.to_date("created_timestamp") >= since)
    return rows.orderBy(F.col("type").asc_nulls_last(), F.col("setup_complete").asc_nulls_last()).select(
        F.col("c_account_id").alias("account_id"),
        F.col("c_domain").alias("domain"),
        "name",
        "type",
        "setup_complete",
        F.col("c_org_id").alias("org_id"),
    )


def _providers_of(t: Tables, cohort: DataFrame) -> DataFrame:
    ids = cohort.select(F.col("id").alias("cohort_id"))
    return t.providers.join(ids, t.providers["customer_id"] == ids["cohort_id"], "left_semi")


def _by_type(providers: DataFrame) -> DataFrame:
    return (
        providers.groupBy("type", "setup_complete")
        .agg(F.countDistinct("uuid").alias("count"))
        .orderBy(F.col("type").asc_nulls_last(), F.col("setup_complete").asc_nulls_last())
    )


def count_providers_by_type(t: Tables, p: RunParams) -> DataFrame:
    """Distinct external providers per type and setup state."""
    return _by_type(_providers_of(t, _ext(t, p)))


def count_internal_providers_by_type(t: Tables, p: RunParams) -> DataFrame:
    """Distinct providers of house customers per type and setup state."""
    return _by_type(_providers_of(t, _house(t, p)))


def count_internal_providers_by_account(t: Tables, p: RunParams) -> DataFrame:
    """Distinct providers of house customers per type, setup state and account."""
    rows = _owned(t.providers, _house(t, p))
    keys = ["type", "setup_complete", "c_account_id", "c_org_id"]
    return (
        rows.groupBy(*keys)
        .agg(F.countDistinct("uuid").alias("count"))
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
        .select(
            "type", "setup_complete", "count",
            F.col("c_account_id").alias("account_id"), F.col("c_org_id").alias("org_id"),
        )
    )


def count_providers_by_filtered_account(t: Tables, p: RunParams) -> DataFrame:
    """Distinct providers per external (account, domain array, organisation)."""
    return (
        _owned(t.providers, _ext(t, p))
        .groupBy("c_account_id", "c_domain", "c_org_id")
        .agg(F.countDistinct("uuid").alias("count"))
        .select(
            "count",
            F.col("c_account_id").alias("account_id"),
            F.col("c_domain").alias("domain"),
            F.col("c_org_id").alias("org_id"),
        )
    )


def count_providers_by_setup_state(t: Tables, p: RunParams) -> DataFrame:
    """Distinct external providers per setup state (NULL is its own group)."""
    return (
        _providers_of(t, _ext(t, p))
        .groupBy("setup_complete")
        .agg(F.countDistinct("uuid").alias("count"))
        .select("count", "setup_complete")
    )


def count_providers_by_setup_state_and_filtered_account(t: Tables, p: RunParams) -> DataFrame:
    """External providers per account group, type and setup state, with the
    completed count of each main type.  Inside one group type and state are
    fixed, so each per-type count is the group count or 0: no extra distinct
    aggregation is needed."""
    keys = ["c_account_id", "c_org_id", "c_domain", "type", "setup_complete"]
    grouped = _owned(t.providers, _ext(t, p)).groupBy(*keys).agg(
        F.countDistinct("uuid").alias("count")
    )
    done = F.col("setup_complete") == F.lit(True)

    def per_type(name):
        return F.when((F.col("type") == name) & done, F.col("count")).otherwise(F.lit(0)).cast("bigint")

    return grouped.select(
        "count",
        F.col("c_account_id").alias("account_id"),
        F.col("c_domain").alias("domain"),
        "type",
        "setup_complete",
        per_type("OCP").alias("ocp_setup_complete_count"),
        per_type("AWS").alias("aws_setup_complete_count"),
        per_type("Azure").alias("azure_setup_complete_count"),
        per_type("GCP").alias("gcp_setup_complete_count"),
        F.col("c_org_id").alias("org_id"),
    )


def count_openshift_clusters_by_infrastructure(t: Tables, p: RunParams) -> DataFrame:
    """Recently reporting external clusters by the cloud they run on (NULL
    infrastructure is on premises; other clouds count only in the total)."""
    clusters = _providers_of(t, _ext(t, p)).where(
        (F.col("type") == "OCP") & (F.col("data_updated_timestamp") >= ts_lit(p.fresh_cutoff))
    )
    infra = F.col("infrastructure_type")
    flags = clusters.groupBy("uuid").agg(
        F.max(infra == "AWS").alias("aws"),
        F.max(infra == "Azure").alias("azure"),
        F.max(infra == "GCP").alias("gcp"),
        F.max(infra.isNull()).alias("prem"),
    )
    return flags.agg(
        F.count(F.lit(1)).alias("total_cluster_count"),
        F.count_if(F.col("aws")).alias("ocp_on_aws_cluster_count"),
        F.count_if(F.col("azure")).alias("ocp_on_azure_cluster_count"),
        F.count_if(F.col("gcp")).alias("ocp_on_gcp_cluster_count"),
        F.count_if(F.col("prem")).alias("ocp_on_prem_cluster_count"),
    )
