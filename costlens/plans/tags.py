"""Tag key counts per tenant and platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.operators.cohorts import eligible_tenants
from costlens.sources.tables import Tables, scan_tenant_tables

# Output column for each platform's distinct tag keys.
PLATFORM_COLUMNS = {
    "OCP": "openshift_label_key_count",
    "AWS": "aws_tag_key_count",
    "Azure": "azure_tag_key_count",
    "GCP": "gcp_label_key_count",
}


def tag_key_counts(t: Tables, p: RunParams) -> DataFrame:
    """Distinct non-NULL tag keys (case-sensitive) per eligible tenant on each
    platform; 0 when a tenant has none.

    The (tenant, platform, key) triples are de-duplicated once and then counted
    with conditional counts, instead of one distinct aggregate per platform.
    """
    tenants = eligible_tenants(t.customers, p)
    keys = (
        scan_tenant_tables(t.tag_summaries, tenants)
        .where(F.col("key").isNotNull() & F.col("platform").isin(*PLATFORM_COLUMNS))
        .select("tenant", "platform", "key")
        .distinct()
    )
    counts = keys.groupBy(F.col("tenant").alias("k_tenant")).agg(
        *[F.count_if(F.col("platform") == plat).alias(name) for plat, name in PLATFORM_COLUMNS.items()]
    )
    out = tenants.join(counts, tenants["tenant"] == counts["k_tenant"], "left")
    return out.select(
        F.col("tenant").alias("customer"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in PLATFORM_COLUMNS.values()],
    )


def cust_tag_report(t: Tables, p: RunParams, counts: DataFrame | None = None) -> DataFrame:
    """Publishes the per-tenant tag key counts unchanged (raw tenant names)."""
    return counts if counts is not None else tag_key_counts(t, p)
