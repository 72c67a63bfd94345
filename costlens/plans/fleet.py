"""Cluster fleet reports: operator builds of each cluster's latest upload, and
the per-provider status list.

The five ``count_*_clusters`` reports share one operator,
:func:`latest_upload_counts`, that differs only in the manifest flag and the
predicate applied to the latest upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import ts_lit, unknown_if_null
from costlens.operators.cohorts import external_cohort
from costlens.plans.uploads import newest_uploads
from costlens.sources.tables import Tables


def latest_upload_counts(t: Tables, flag: str, keep, relabel_account: bool = True) -> DataFrame:
    """Count clusters by the operator build of their latest upload.

    ``keep`` tests the flag of each provider's newest upload only, so an older
    upload never stands in for a newer one.  Rows are counted per raw output key.
    """
    c = F.col
    newest = newest_uploads(t).select("provider_id", f"{flag}.*").withColumnRenamed("flag", flag).where(keep(c(flag)))
    prov = t.providers.select(
        c("uuid").alias("p_uuid"), c("type").alias("p_type"), c("customer_id").alias("p_customer_id")
    )
    cust = t.customers.select(c("id").alias("c_id"), "account_id", "org_id")
    joined = newest.join(prov, newest["provider_id"] == prov["p_uuid"], "inner").join(
        cust, c("p_customer_id") == cust["c_id"], "inner"
    )
    keys = ["account_id", "org_id", "assembly_id", flag, "operator_version", "cluster_id", "p_type"]
    counted = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    account = unknown_if_null("account_id") if relabel_account else c("account_id")
    return counted.select(
        "count", "assembly_id", flag, "operator_version", "cluster_id",
        account.alias("account_id"), c("p_type").alias("source_type"), "org_id",
    )


def count_airgapped_clusters(t: Tables, p: RunParams) -> DataFrame:
    """Clusters whose latest upload says the operator is air-gapped."""
    return latest_upload_counts(t, "operator_airgapped", lambda f: f == F.lit(True))


def count_connected_clusters(t: Tables, p: RunParams) -> DataFrame:
    """Clusters whose latest upload says the operator is connected (NULL is in
    neither this nor the air-gapped report)."""
    return latest_upload_counts(t, "operator_airgapped", lambda f: f == F.lit(False))


def count_certified_clusters(t: Tables, p: RunParams) -> DataFrame:
    """Clusters whose latest upload comes from a certified operator."""
    return latest_upload_counts(t, "operator_certified", lambda f: f == F.lit(True))


def count_community_clusters(t: Tables, p: RunParams) -> DataFrame:
    """Clusters whose latest upload comes from a community operator."""
    return latest_upload_counts(t, "operator_certified", lambda f: f == F.lit(False))


def count_errored_clusters(t: Tables, p: RunParams) -> DataFrame:
    """Clusters whose latest upload reports operator errors (an empty error
    object counts).  Errors are compared as JSON values, so texts differing
    only in key order or spacing are one group, and text that is not JSON counts
    as it stands; the account is not relabelled."""
    return latest_upload_counts(t, "operator_errors", lambda f: f.isNotNull(), relabel_account=False)


def cust_providers(t: Tables, p: RunParams) -> DataFrame:
    """External providers that have a source, one row per linking source, with
    their newest manifest by creation time (NULL newest, ties to the higher id)
    and whether it completed within the freshness period."""
    ext = external_cohort(t, p).select(
        F.col("id").alias("c_id"), F.col("account_id").alias("c_account_id"),
        F.col("org_id").alias("c_org_id"),
    )
    links = t.sources.select(F.col("provider_uuid").alias("linked_uuid"))
    newest = newest_uploads(t).select(F.col("provider_id").alias("m_provider_id"), "by_time.*").withColumnRenamed("cluster_id", "m_cluster_id")
    rows = (
        t.providers.join(ext, F.col("customer_id") == ext["c_id"], "inner")
        .join(links, F.col("uuid") == links["linked_uuid"], "inner")
        .join(newest, F.col("uuid") == newest["m_provider_id"], "left")
    )
    active = F.coalesce(F.col("completed_datetime") >= ts_lit(p.fresh_cutoff), F.lit(False))
    return rows.orderBy(
        F.col("uuid").asc_nulls_last(), F.col("c_account_id").asc_nulls_last(),
        F.col("c_org_id").asc_nulls_last(),
    ).select(
        F.col("c_account_id").alias("account_id"),
        "uuid", "type",
        active.alias("is_active"),
        "setup_complete", "created_timestamp",
        F.coalesce("data_updated_timestamp", "created_timestamp").alias("data_updated_timestamp"),
        "assembly_id",
        F.col("m_cluster_id").alias("cluster_id"),
        "operator_airgapped", "operator_version",
        F.col("c_org_id").alias("org_id"),
    )
