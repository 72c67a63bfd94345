"""Key metrics: daily cost and capacity staging, fleet totals and monthly reports.

Daily staging (one row per tenant and calendar day, for every tenant at once):

* :func:`cloud_costs_daily`      AWS, Azure and GCP cost in the base currency
* :func:`cluster_costs_daily`    raw cluster infrastructure cost and cost-model charges
* :func:`cluster_capacity_daily` node counts by role, compute capacity and storage,
  per CPU architecture

Each decimal measure is rounded half away from zero to cents once, on the daily
row, and monthly reports sum those rounded days.  The calendar runs from the
window start to the run date; facts dated after the run date (but inside the
window) survive as rows whose tenant and date are NULL.

Known properties of the capacity staging, kept on purpose so the figures agree
with the published history: storage measures repeat on every architecture row
of a day, a cluster with nodes of two architectures counts once per
architecture, and days with storage but no compute give a row with a NULL
architecture.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import cents, days_in_month, over_known
from costlens.operators.calendar import fill_calendar, month_window
from costlens.operators.cohorts import eligible_tenants
from costlens.operators.currency import convert_currency
from costlens.operators.misc import pseudonymize
from costlens.sources.tables import Tables, scan_tenant_tables

# ---------------------------------------------------------------------------
# Measure catalogue: name, type and monthly roll-up rule.
# ---------------------------------------------------------------------------
CLOUD_MEASURES = [
    "aws_unblended_cost",
    "aws_calculated_amortized_cost",
    "azure_pretax_cost",
    "gcp_unblended_cost",
    "gcp_total",
]
CLUSTER_COST_MEASURES = [
    "total_infrastructure_raw_cost",
    "total_cost_model_costs",
    "infra_total_cost_model",
    "infra_cost_model_cpu_cost",
    "infra_cost_model_memory_cost",
    "infra_cost_model_volume_cost",
    "sup_total_cost_model",
    "sup_cost_model_cpu_cost",
    "sup_cost_model_memory_cost",
    "sup_cost_model_volume_cost",
]
# Capacity measures in output order; counts are whole numbers, the rest cents.
CAPACITY_COUNTS = {
    "cluster_count", "node_count", "infra_node_count", "control_plane_node_count",
    "worker_node_count", "pvc_count",
}
CAPACITY_MEASURES = [
    "cluster_count",
    "node_count",
    "infra_node_count",
    "control_plane_node_count",
    "worker_node_count",
    "infra_node_cpu_cores",
    "control_plane_node_cpu_cores",
    "worker_node_cpu_cores",
    "infra_node_mem_gb",
    "control_plane_node_mem_gb",
    "worker_node_mem_gb",
    "pvc_count",
    "cluster_capacity_cores",
    "cluster_capacity_core_hours",
    "cluster_capacity_memory_gb",
    "cluster_capacity_memory_gb_hours",
    "volume_request_gb",
    "volume_request_gb_mo",
    "pvc_capacity_gb",
    "pvc_capacity_gb_mo",
]
# Flows (hours and month fractions) add up over a month; levels take the peak.
CAPACITY_SUMMED = {
    "cluster_capacity_core_hours",
    "cluster_capacity_memory_gb_hours",
    "volume_request_gb_mo",
    "pvc_capacity_gb_mo",
}
CONTROL_PLANE_ROLES = ("master", "control-plane")

TOTAL_MEASURES = [f"total_{m}" for m in CLOUD_MEASURES + CLUSTER_COST_MEASURES + CAPACITY_MEASURES]


def _measure_type(name: str, monthly: bool = False) -> str:
    base = name[len("total_"):] if name.startswith("total_") and name[len("total_"):] in CAPACITY_COUNTS else name
    if base in CAPACITY_COUNTS:
        return "bigint"
    return "decimal(38,2)" if monthly else "decimal(33,2)"


def _staging_tenants(t: Tables, p: RunParams, distinct: bool = True) -> DataFrame:
    return eligible_tenants(t.customers, p, exclude=p.excluded_tenants, distinct=distinct)


def _window(df: DataFrame, p: RunParams) -> DataFrame:
    start, end = p.key_metrics_window
    return month_window(df, "usage_start", start, end)


# ---------------------------------------------------------------------------
# Daily staging
# ---------------------------------------------------------------------------
def cloud_costs_daily(t: Tables, p: RunParams) -> DataFrame:
    """Daily cloud cost per tenant in the base currency.

    One scan of the cost lines feeds all five measures: amounts are summed per
    (tenant, day, currency) with a conditional sum per cloud, converted, and
    summed across currencies.  GCP's total adds credits per currency; a
    currency-day whose credits are all NULL adds nothing to it.
    """
    tenants = _staging_tenants(t, p)
    facts = scan_tenant_tables(_window(t.cloud_costs, p), _staging_tenants(t, p, distinct=False))
    cloud = F.col("cloud")

    def on(name):
        return lambda c: F.when(cloud == name, F.col(c))

    daily = convert_currency(
        facts,
        t.exchange_rates,
        keys=["tenant", "usage_start"],
        currency_col="currency",
        amounts={
            "aws_unblended_cost": on("AWS")("cost"),
            "aws_calculated_amortized_cost": on("AWS")("amortized_cost"),
            "azure_pretax_cost": on("Azure")("cost"),
            "gcp_unblended_cost": on("GCP")("cost"),
            "_gcp_credit": on("GCP")("credit_amount"),
        },
        combine={"gcp_total": lambda q: q["gcp_unblended_cost"] + q["_gcp_credit"]},
    ).withColumnRenamed("usage_start", "date")
    start, _ = p.key_metrics_window
    staged = fill_calendar(daily.drop("_gcp_credit"), tenants, start, p.as_of_date)
    return staged.select("schema", "date", *[cents(m).alias(m) for m in CLOUD_MEASURES])


def _cost_model_currency(t: Tables) -> DataFrame:
    """(tenant, source_uuid, currency) for every provider mapped to a model.
    Copies of one model (equal uuid) are collapsed first."""
    models = t.cost_models.select("tenant", "uuid", "currency", "provider_uuids").dropDuplicates(
        ["tenant", "uuid"]
    )
    return models.select(
        "tenant", "currency", F.explode(F.array_distinct("provider_uuids")).alias("source_uuid")
    )


def cluster_costs_daily(t: Tables, p: RunParams) -> DataFrame:
    """Daily raw infrastructure cost and cost-model charges per tenant.

    Raw cost is converted by the line's own currency.  Charges of rate type
    ``Infrastructure`` and ``Supplementary`` are converted by the currency of
    the cost model the line's provider is mapped to.  The lines are read once
    and reduced to sums per (tenant, day, line currency, provider), so the join
    with the model map never sees raw lines.
    """
    tenants = _staging_tenants(t, p)
    usage = scan_tenant_tables(_window(t.ocp_usage, p), _staging_tenants(t, p, distinct=False))
    keys = ["tenant", "usage_start"]

    rate = F.col("cost_model_rate_type")
    parts = {"cpu": "cost_model_cpu_cost", "memory": "cost_model_memory_cost",
             "volume": "cost_model_volume_cost"}
    row_total = F.col(parts["cpu"]) + F.col(parts["memory"]) + F.col(parts["volume"])
    sums = {"raw": F.col("infrastructure_raw_cost")}
    for prefix, rate_name in (("infra", "Infrastructure"), ("sup", "Supplementary")):
        for part, c in parts.items():
            sums[f"{prefix}_{part}"] = F.when(rate == rate_name, F.col(c))
        sums[f"{prefix}_total"] = F.when(rate == rate_name, row_total)
    group = ["tenant", "usage_start", "raw_currency", "source_uuid"]
    lines = usage.select(*group, rate.isin("Infrastructure", "Supplementary").alias("is_charge"),
                         *[value.alias(name) for name, value in sums.items()]).groupBy(*group).agg(
        F.count_if("is_charge").alias("charge_lines"), *[over_known("sum", name).alias(name) for name in sums])

    # Each reduced row gives a raw-cost row in the line's currency and, if it has
    # charge lines, a charge row that takes its currency from the cost model.
    split = lines.withColumn("charge", F.explode(
        F.when(F.col("charge_lines") > 0, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    models = _cost_model_currency(t).select(
        F.col("tenant").alias("model_tenant"), F.col("source_uuid").alias("model_source"),
        F.col("currency").alias("model_currency"))
    priced = split.join(models, F.col("charge") & (F.col("tenant") == F.col("model_tenant"))
                        & (F.col("source_uuid") == F.col("model_source")), "left")
    priced = priced.withColumn("currency", F.when(F.col("charge"), F.col("model_currency")).otherwise(F.col("raw_currency")))
    amounts = {"total_infrastructure_raw_cost": F.when(~F.col("charge"), F.col("raw"))}
    for prefix in ("infra", "sup"):
        amounts[f"{prefix}_total_cost_model"] = F.when(F.col("charge"), F.col(f"{prefix}_total"))
        for part in parts:
            amounts[f"{prefix}_cost_model_{part}_cost"] = F.when(F.col("charge"), F.col(f"{prefix}_{part}"))
    daily = convert_currency(priced, t.exchange_rates, keys, "currency", amounts).withColumnRenamed("usage_start", "date")
    start, _ = p.key_metrics_window
    staged = fill_calendar(daily, tenants, start, p.as_of_date)
    staged = staged.withColumn(
        "total_infrastructure_raw_cost",
        F.coalesce(F.col("total_infrastructure_raw_cost"), F.lit(0).cast("decimal(38,17)")),
    ).withColumn(
        "total_cost_model_costs", F.col("infra_total_cost_model") + F.col("sup_total_cost_model")
    )
    return staged.select("schema", "date", *[cents(m).alias(m) for m in CLUSTER_COST_MEASURES])


def _usage_peaks(usage: DataFrame) -> DataFrame:
    """Usage lines reduced to one row per tenant, day, cluster and item: the
    node of pod lines, the volume claim of storage lines without a rate type.

    Cluster capacity counts on pod lines without a rate type only; ``measured``
    tells whether the node has one.
    """
    pod = F.col("data_source") == "Pod"
    untyped = F.col("cost_model_rate_type").isNull()
    return usage.where(pod | ((F.col("data_source") == "Storage") & untyped)).groupBy(
        "tenant", F.col("usage_start").alias("date"), "cluster_id", pod.alias("is_pod"),
        F.when(pod, F.col("node")).otherwise(F.col("persistentvolumeclaim")).alias("item"),
    ).agg(
        F.max(untyped).alias("measured"),
        F.max("node_capacity_cpu_cores").alias("cores"),
        F.max("node_capacity_memory_gigabytes").alias("memory"),
        F.max(F.when(untyped, F.col("cluster_capacity_cpu_core_hours"))).alias("core_hours"),
        F.max(F.when(untyped, F.col("cluster_capacity_memory_gigabyte_hours"))).alias("memory_hours"),
        *[fn(c).alias(f"{fn.__name__}_{name}") for fn in (F.max, F.sum) for name, c in (
            ("request", "volume_request_storage_gigabyte_months"),
            ("capacity", "persistentvolumeclaim_capacity_gigabyte_months"))],
    )


def _by_role(located: DataFrame) -> DataFrame:
    """Nodes, cores and memory of each role per tenant, day and architecture."""
    peaks = located.groupBy("tenant", "date", "architecture", "stored_architecture", "item", "node_role").agg(
        F.max("cores").alias("cores"), F.max("memory").alias("memory"))
    measures = []
    for name, roles in (("infra", ["infra"]), ("control_plane", CONTROL_PLANE_ROLES), ("worker", ["worker"])):
        for suffix, value in (("count", F.lit(1)), ("cpu_cores", F.col("cores")), ("mem_gb", F.col("memory"))):
            measures.append(F.sum(F.when(F.col("node_role").isin(*roles), value)).alias(f"{name}_node_{suffix}"))
    return peaks.groupBy("tenant", "date", "architecture").agg(*measures)


def _by_cluster(located: DataFrame) -> DataFrame:
    """Clusters, their nodes and capacity per tenant, day and architecture."""
    clusters = located.where("measured").groupBy(
        "tenant", "date", "architecture", "stored_architecture", "cluster_id").agg(
        F.countDistinct("item").alias("nodes"), F.max("core_hours").alias("core_hours"),
        F.max("memory_hours").alias("memory_hours"))
    return clusters.groupBy("tenant", "date", "architecture").agg(
        F.countDistinct("cluster_id").alias("cluster_count"),
        F.sum("nodes").alias("node_count"),
        F.sum(F.col("core_hours") / 24).alias("cluster_capacity_cores"),
        F.sum("core_hours").alias("cluster_capacity_core_hours"),
        F.sum(F.col("memory_hours") / 24).alias("cluster_capacity_memory_gb"),
        F.sum("memory_hours").alias("cluster_capacity_memory_gb_hours"),
    )


def cluster_capacity_daily(t: Tables, p: RunParams) -> DataFrame:
    """Daily node counts by role, compute capacity and storage per tenant and
    CPU architecture (NULL or empty architecture shows as ``unknown``).

    Nodes get role and architecture from the inventory, by node name within the
    tenant.  A day's architecture is reported once one of its nodes has a pod
    line without a rate type.  Storage GB is a claim's peak GB-month times the
    days in that month, and stands beside every architecture of the day.

    The usage lines are read once; their daily peaks are staged, because all
    three parts start from them.
    """
    usage = scan_tenant_tables(_window(t.ocp_usage, p), _staging_tenants(t, p, distinct=False))
    peaks = t.staged(_usage_peaks(usage), "usage_peaks")

    stored = F.col("architecture")
    inventory = t.cluster_inventory.where(F.col("resource_type") == "node").select(
        "tenant", F.col("resource_name").alias("item"), "node_role", stored.alias("stored_architecture"),
        F.coalesce(F.nullif(stored, F.lit("")), F.lit("unknown")).alias("architecture")).distinct()
    located = peaks.where("is_pod").join(inventory, ["tenant", "item"])
    compute = _by_role(located).join(_by_cluster(located), ["tenant", "date", "architecture"])

    days = days_in_month("date")
    storage = peaks.where("NOT is_pod").groupBy("tenant", "date").agg(
        F.count("item").alias("pvc_count"),
        F.sum(F.col("max_request") * days).alias("volume_request_gb"),
        F.sum("sum_request").alias("volume_request_gb_mo"),
        F.sum(F.col("max_capacity") * days).alias("pvc_capacity_gb"),
        F.sum("sum_capacity").alias("pvc_capacity_gb_mo"),
    )
    start, _ = p.key_metrics_window
    staged = fill_calendar(compute.join(storage, ["tenant", "date"], "full"), _staging_tenants(t, p), start, p.as_of_date)
    measures = [(F.col(m).cast("bigint") if m in CAPACITY_COUNTS else cents(m)).alias(m) for m in CAPACITY_MEASURES]
    return staged.select("schema", "date", *measures[:2], "architecture", *measures[2:])


# ---------------------------------------------------------------------------
# Staging shared by one run
# ---------------------------------------------------------------------------
@dataclass
class KeyMetricsStaging:
    """The three daily staging tables of one run.

    Each feeds both a monthly report and the fleet totals, so with ``reuse``
    it is written on first use and read back (:meth:`Tables.staged`).  The
    staging is small (tenants x days) while recomputing it means rescanning the
    largest tables.
    """

    tables: Tables
    params: RunParams
    # Persist only when more than one consumer reads the staging.
    reuse: bool = True

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.tables.staged(df, name) if self.reuse else df

    @cached_property
    def cloud(self) -> DataFrame:
        return self._keep(cloud_costs_daily(self.tables, self.params), "cloud")

    @cached_property
    def cluster_costs(self) -> DataFrame:
        return self._keep(cluster_costs_daily(self.tables, self.params), "cluster_costs")

    @cached_property
    def capacity(self) -> DataFrame:
        return self._keep(cluster_capacity_daily(self.tables, self.params), "capacity")

    def release(self) -> None:
        """Delete the staging; call it when all that reads it is written."""
        for name in ("cloud", "cluster_costs", "capacity"):
            self.__dict__.pop(name, None)
        self.tables.release_staged()


# ---------------------------------------------------------------------------
# Fleet totals
# ---------------------------------------------------------------------------
def fleet_totals_from(cloud: DataFrame, cluster_costs: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per date, the sum of every staging measure over tenants and
    architectures; rows with a NULL date are dropped (they cannot be merged
    into the history by date).  Each staging table is summed by itself, so its
    rows never carry the measures of the others; only one row per date and
    table is brought together."""
    totals = None
    for staged, measures in ((cloud, CLOUD_MEASURES), (cluster_costs, CLUSTER_COST_MEASURES), (capacity, CAPACITY_MEASURES)):
        part = staged.where(F.col("date").isNotNull()).groupBy("date").agg(
            *[over_known("sum", m).cast(_measure_type(m, monthly=True)).alias(f"total_{m}") for m in measures])
        totals = part if totals is None else totals.unionByName(part, allowMissingColumns=True)
    # At most one of a date's rows has a value for a measure.
    return totals.groupBy("date").agg(*[F.max(m).alias(m) for m in TOTAL_MEASURES])


def fleet_totals_daily(t: Tables, p: RunParams, staging: KeyMetricsStaging | None = None) -> DataFrame:
    s = staging or KeyMetricsStaging(t, p, reuse=False)
    return fleet_totals_from(s.cloud, s.cluster_costs, s.capacity)


# ---------------------------------------------------------------------------
# Monthly reports
# ---------------------------------------------------------------------------
def _monthly(staged: DataFrame, keys_extra: list[str], rules: dict[str, str],
             rename: dict[str, str] | None = None, order: list[str] | None = None) -> DataFrame:
    aggs = []
    for m, rule in rules.items():
        aggs.append(over_known(rule, m).cast(_measure_type(m, monthly=True)).alias(m))
    # Grouped by the month's first day: only the months found are written out as text.
    grouped = staged.groupBy("schema", F.trunc("date", "month").alias("month"), *keys_extra).agg(*aggs).withColumn(
        "month", F.date_format("month", "yyyy-MM"))
    sort = [F.col("schema").asc_nulls_last(), F.col("month").asc_nulls_last()]
    sort += [F.col(k).asc_nulls_last() for k in keys_extra]
    out = pseudonymize(grouped.orderBy(*sort), "schema", "id")
    cols = order or out.columns
    renames = rename or {}
    return out.select(*[F.col(c).alias(renames.get(c, c)) for c in cols])


def customer_km_cloud_costs(t: Tables, p: RunParams, staging: KeyMetricsStaging | None = None) -> DataFrame:
    """Monthly cloud cost per pseudonymised tenant (sums of rounded days)."""
    s = staging or KeyMetricsStaging(t, p, reuse=False)
    return _monthly(s.cloud, [], {m: "sum" for m in CLOUD_MEASURES},
                    order=["id", "month", *CLOUD_MEASURES])


def customer_km_openshift_costs(t: Tables, p: RunParams, staging: KeyMetricsStaging | None = None) -> DataFrame:
    """Monthly cluster cost and cost-model charges per pseudonymised tenant."""
    s = staging or KeyMetricsStaging(t, p, reuse=False)
    return _monthly(s.cluster_costs, [], {m: "sum" for m in CLUSTER_COST_MEASURES},
                    order=["id", "month", *CLUSTER_COST_MEASURES])


def customer_km_openshift_infra(t: Tables, p: RunParams, staging: KeyMetricsStaging | None = None) -> DataFrame:
    """Monthly capacity per pseudonymised tenant and architecture: flows are
    summed, levels take the month's peak."""
    s = staging or KeyMetricsStaging(t, p, reuse=False)
    rules = {m: ("sum" if m in CAPACITY_SUMMED else "max") for m in CAPACITY_MEASURES}
    order = ["id", "month", *CAPACITY_MEASURES]
    order.insert(4, "architecture")
    rename = {m: f"total_{m}" for m in CAPACITY_MEASURES}
    rename["architecture"] = "node_architecture"
    return _monthly(s.capacity, ["architecture"], rules, rename=rename, order=order)


def monthly_totals(history: DataFrame) -> DataFrame:
    """Monthly roll-up of the whole totals history: costs are summed, capacity
    follows the per-tenant rule (flows summed, levels at their peak)."""
    aggs = []
    for m in CLOUD_MEASURES + CLUSTER_COST_MEASURES:
        aggs.append(F.sum(f"total_{m}").cast("decimal(38,2)").alias(f"total_{m}"))
    for m in CAPACITY_MEASURES:
        fn = F.sum if m in CAPACITY_SUMMED else F.max
        aggs.append(fn(f"total_{m}").cast(_measure_type(m, monthly=True)).alias(f"total_{m}"))
    return (
        history.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(*aggs)
        .orderBy(F.col("month").asc_nulls_last())
    )
