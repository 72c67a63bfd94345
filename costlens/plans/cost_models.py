"""Cost-model assignments and how customers use cost-model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import (
    is_empty_json_object,
    json_array_has_object_key,
    json_text_key,
    ts_lit,
)
from costlens.operators.cohorts import cohort_customers, eligible_tenants, external_cohort
from costlens.sources.tables import Tables, scan_tenant_tables


def cost_model_assignments(t: Tables, p: RunParams) -> DataFrame:
    """One row per cost model of an eligible tenant and per mapped provider
    that has an authentication record; unmapped models give no row.

    Copies of a model (equal uuid within a tenant) and repeated uuids in its
    provider list are collapsed, so each (tenant, model, provider) appears once.
    """
    models = scan_tenant_tables(t.cost_models, eligible_tenants(t.customers, p, distinct=False)).dropDuplicates(
        ["tenant", "uuid"]
    )
    mapped = models.select("*", F.explode(F.array_distinct("provider_uuids")).alias("mapped_uuid"))
    auth = t.providers.where(F.col("credentials").isNotNull()).select(
        F.col("uuid").alias("p_uuid"), "credentials"
    )
    rows = mapped.join(auth, mapped["mapped_uuid"] == auth["p_uuid"], "inner")
    return rows.select(
        F.col("tenant").alias("customer"),
        F.col("uuid").alias("cost_model_id"),
        "source_type",
        F.to_date("created_timestamp").alias("created_timestamp"),
        F.to_date("updated_timestamp").alias("updated_timestamp"),
        "rates", "markup", "distribution",
        F.col("uuid").alias("cost_model_map_id"),
        F.col("p_uuid").alias("provider_id"),
        json_text_key("credentials", "cluster_id").alias("cluster_id"),
    )


def cust_cost_model_report(t: Tables, p: RunParams, assignments: DataFrame | None = None) -> DataFrame:
    """Cost-model assignments of external customers, with account and organisation."""
    rows = assignments if assignments is not None else cost_model_assignments(t, p)
    ext = external_cohort(t, p).select(
        "account_id", "org_id", "schema_name"
    )
    return rows.join(ext, rows["customer"] == ext["schema_name"], "inner").select(
        "account_id", "cost_model_id", "source_type", "created_timestamp",
        "updated_timestamp", "provider_id", "cluster_id", "org_id",
    )


def cust_cost_model_counts_report(t: Tables, p: RunParams, assignments: DataFrame | None = None) -> DataFrame:
    """Per customer with a recently updated mapped provider: how many cost
    models use tag rates, CPU or memory distribution, and cloud markup.

    ``total`` counts all, ``active`` those mapped to a provider and
    ``inactive`` the unmapped ones; every assignment row is mapped, so inactive
    is 0.  A family's counts are NULL when the customer has no such model (no
    OCP row for the distribution families).
    """
    rows = assignments if assignments is not None else cost_model_assignments(t, p)
    fresh = t.providers.where(F.col("data_updated_timestamp") >= ts_lit(p.fresh_cutoff)).select(
        F.col("uuid").alias("fresh_uuid")
    )
    active_tenants = (
        rows.join(fresh, rows["provider_id"] == fresh["fresh_uuid"], "left_semi")
        .select(F.col("customer").alias("active_tenant"))
        .distinct()
    )
    tag = json_array_has_object_key("rates", "tag_rates")
    ocp = F.col("source_type") == "OCP"
    markup = (F.col("source_type") != "OCP") & ~is_empty_json_object("markup")
    mapped = F.col("cost_model_map_id").isNotNull()
    model = F.col("cost_model_id")
    dist = F.col("distribution")
    fam = rows.groupBy("customer").agg(
        F.countDistinct(F.when(tag, model)).alias("tag_total"),
        F.countDistinct(F.when(tag & mapped, model)).alias("tag_active"),
        F.countDistinct(F.when(tag & ~mapped, model)).alias("tag_inactive"),
        F.count_if(ocp).alias("ocp_rows"),
        F.count_if(ocp & (dist == "cpu")).alias("cpu_total"),
        F.count_if(ocp & (dist == "cpu") & mapped).alias("cpu_active"),
        F.count_if(ocp & (dist == "cpu") & ~mapped).alias("cpu_inactive"),
        F.count_if(ocp & (dist == "memory")).alias("mem_total"),
        F.count_if(ocp & (dist == "memory") & mapped).alias("mem_active"),
        F.count_if(ocp & (dist == "memory") & ~mapped).alias("mem_inactive"),
        F.countDistinct(F.when(markup, model)).alias("mk_total"),
        F.countDistinct(F.when(markup & mapped, model)).alias("mk_active"),
        F.countDistinct(F.when(markup & ~mapped, model)).alias("mk_inactive"),
    )
    fc = cohort_customers(t.customers, t.users, p)
    base = active_tenants.join(fc, active_tenants["active_tenant"] == fc["schema_name"], "inner")
    out = base.join(fam, base["active_tenant"] == fam["customer"], "left")

    def family(prefix: str, present, name: str):
        cols = []
        for kind in ("total", "active", "inactive"):
            value = F.when(present, F.col(f"{prefix}_{kind}")).cast("bigint")
            cols.append(value.alias(f"count_{kind}_cost_models_{name}"))
        return cols

    return out.select(
        "account_id", "org_id", "schema_name", "domain",
        *family("tag", F.col("tag_total") > 0, "with_tag_rates"),
        *family("cpu", F.col("ocp_rows") > 0, "cpu_distribution"),
        *family("mem", F.col("ocp_rows") > 0, "memory_distribution"),
        *family("mk", F.col("mk_total") > 0, "with_cloud_markup"),
    )
