"""One health line per provider: source links, latest upload and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import ts_lit
from costlens.plans.uploads import newest_uploads
from costlens.sources.tables import Tables


def provider_health_status(t: Tables, p: RunParams) -> DataFrame:
    """Per provider with a customer: number of linking sources, the highest-id
    manifest and its completion time, and the active / stale / orphaned flags
    that the separate health reports list.

    Links are counted per provider before the join, so a provider with many
    sources still contributes one row.
    """
    links = t.sources.groupBy(F.col("provider_uuid").alias("l_uuid")).agg(
        F.count(F.lit(1)).alias("source_count")
    )
    latest = newest_uploads(t).select(
        F.col("provider_id").alias("m_provider_id"),
        F.col("by_id.id").alias("latest_manifest_id"),
        F.col("by_id.completed_datetime").alias("latest_completed"),
    )
    cust = t.customers.select(F.col("id").alias("c_id"))
    prov = t.providers.join(cust, t.providers["customer_id"] == cust["c_id"], "left_semi")
    rows = prov.join(links, prov["uuid"] == links["l_uuid"], "left").join(
        latest, prov["uuid"] == latest["m_provider_id"], "left"
    )
    cutoff = ts_lit(p.fresh_cutoff)
    done = F.col("latest_completed")
    count = F.coalesce(F.col("source_count"), F.lit(0)).cast("bigint")
    return rows.select(
        "uuid", "customer_id", "type",
        count.alias("source_count"),
        (count == 0).alias("is_orphaned"),
        "latest_manifest_id",
        "latest_completed",
        F.coalesce(done >= cutoff, F.lit(False)).alias("is_active"),
        F.coalesce(done <= cutoff, F.lit(False)).alias("is_stale"),
        F.col("credentials").isNotNull().alias("has_credentials"),
    )
