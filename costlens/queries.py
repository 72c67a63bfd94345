"""Job entry points: one function per report, pipeline, operator and sink.

Each takes a ``SparkSession`` and the folder holding the input tables and
returns a lazy DataFrame.  Run parameters come from :class:`RunParams`
(defaults overridable with ``costlens.*`` session settings).  Jobs that write
(exports, history, streams) write under a fresh folder inside the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.operators import cohorts
from costlens.operators.calendar import fill_calendar as _fill_calendar
from costlens.operators.calendar import month_window as _month_window
from costlens.operators.calendar import monthly_rollup as _monthly_rollup
from costlens.operators.currency import convert_currency as _convert_currency
from costlens.operators.latest import newest_by_id
from costlens.operators.misc import manifest_progress as _manifest_progress
from costlens.operators.misc import pseudonymize as _pseudonymize
from costlens.plans import (
    accounts,
    adoption,
    cost_breakdown,
    cost_models,
    fleet,
    key_metrics,
    offboarding,
    outliers,
    status,
    suite,
    tags,
    versions,
)
from costlens.session import run_folder, stable_folder
from costlens.sinks import files, node_summaries
from costlens.sinks.history import read_history
from costlens.sinks.history import upsert_history as _upsert_history
from costlens.sources.tables import Tables
from costlens.sources.tables import scan_table as _scan_table
from costlens.sources.tables import scan_tenant_tables as _scan_tenant_tables
from costlens.streaming import jobs, silence


def _ctx(spark: SparkSession, root: str) -> tuple[Tables, RunParams]:
    return Tables(spark, root), RunParams.from_conf(spark)


def _report(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        t, p = _ctx(spark, root)
        return fn(t, p)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# ---- adoption ---------------------------------------------------------------
count_filtered_users = _report(adoption.count_filtered_users)
count_filtered_users_by_account = _report(adoption.count_filtered_users_by_account)
count_filtered_users_by_domain = _report(adoption.count_filtered_users_by_domain)
count_filtered_accounts = _report(adoption.count_filtered_accounts)
count_customers_by_setup_state = _report(adoption.count_customers_by_setup_state)
list_filtered_accounts = _report(adoption.list_filtered_accounts)
list_filtered_accounts_with_new_source_last_7_days = _report(
    adoption.list_filtered_accounts_with_new_source_last_7_days
)
count_providers_by_type = _report(adoption.count_providers_by_type)
count_internal_providers_by_type = _report(adoption.count_internal_providers_by_type)
count_internal_providers_by_account = _report(adoption.count_internal_providers_by_account)
count_providers_by_filtered_account = _report(adoption.count_providers_by_filtered_account)
count_providers_by_setup_state = _report(adoption.count_providers_by_setup_state)
count_providers_by_setup_state_and_filtered_account = _report(
    adoption.count_providers_by_setup_state_and_filtered_account
)
count_openshift_clusters_by_infrastructure = _report(adoption.count_openshift_clusters_by_infrastructure)
provider_health_status = _report(status.provider_health_status)

# ---- cluster fleet ----------------------------------------------------------
count_airgapped_clusters = _report(fleet.count_airgapped_clusters)
count_connected_clusters = _report(fleet.count_connected_clusters)
count_certified_clusters = _report(fleet.count_certified_clusters)
count_community_clusters = _report(fleet.count_community_clusters)
count_errored_clusters = _report(fleet.count_errored_clusters)
cust_providers = _report(fleet.cust_providers)

# ---- cross-tenant pipelines and their reports --------------------------------
cost_model_assignments = _report(cost_models.cost_model_assignments)
cust_cost_model_report = _report(cost_models.cust_cost_model_report)
cust_cost_model_counts_report = _report(cost_models.cust_cost_model_counts_report)
tag_key_counts = _report(tags.tag_key_counts)
cust_tag_report = _report(tags.cust_tag_report)


def cloud_costs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily base-currency cloud cost per tenant (persisted staging)."""
    t, p = _ctx(spark, root)
    return key_metrics.KeyMetricsStaging(t, p).cloud


def cluster_costs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily cluster cost and cost-model charges per tenant (persisted staging)."""
    t, p = _ctx(spark, root)
    return key_metrics.KeyMetricsStaging(t, p).cluster_costs


def cluster_capacity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily capacity per tenant and architecture (persisted staging)."""
    t, p = _ctx(spark, root)
    return key_metrics.KeyMetricsStaging(t, p).capacity


fleet_totals_daily = _report(key_metrics.fleet_totals_daily)
unconverted_costs = _report(cost_breakdown.unconverted_costs)
provider_cost_monthly = _report(cost_breakdown.provider_cost_monthly)
cloud_cost_cube = _report(cost_breakdown.cloud_cost_cube)
cost_restatement_monthly = _report(cost_breakdown.cost_restatement_monthly)


def published_cost_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account for every cost line by what became of it.  Lines that are not
    published go to a quarantine table; fails if the counts miss a line."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "published_cost_reconciliation")
    outcomes = cost_breakdown.cost_line_outcomes(t, p)
    outcomes.where(~F.col("outcome").isin("published", "undated")).write.partitionBy("outcome").parquet(f"{work}/quarantine")
    cost_breakdown.outcome_totals(outcomes).write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")
    counted = totals.agg(F.coalesce(F.sum("line_count"), F.lit(0))).first()[0]
    lines = t.cloud_costs.where("cost IS NOT NULL").count() + t.ocp_usage.where("infrastructure_raw_cost IS NOT NULL").count()
    if counted != lines:
        raise ValueError(f"{lines} cost lines, but {counted} accounted for")
    return totals


cost_outliers_daily = _report(outliers.cost_outliers_daily)


def active_nodes_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nodes of each tenant over every range of months, within about
    two percent, from one stored summary per tenant and month."""
    t, _ = _ctx(spark, root)
    path = f"{run_folder(spark, 'active_nodes_by_range')}/summaries"
    node_summaries.store_node_summaries(t.ocp_usage, path)
    return node_summaries.nodes_by_range(spark, path)


# ---- single customers and providers ------------------------------------------
customer_profile = _report(accounts.customer_profile)
linked_customers = _report(accounts.linked_customers)
operator_version_history = _report(versions.operator_version_history)


def customer_offboarding(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of every table without the customers that left and report
    what went.  Fails unless all rows are accounted for and none is left over."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "customer_offboarding")
    offboarding.write_without(t, p.departed_orgs, f"{work}/tables")
    offboarding.removal_counts(t, p.departed_orgs).write.parquet(f"{work}/removed")
    removed = spark.read.parquet(f"{work}/removed")
    cleaned = Tables(spark, f"{work}/tables")
    left = {r.table_name: r for r in offboarding.removal_counts(cleaned, p.departed_orgs).collect()}
    for row in removed.collect():
        if row.removed_rows + row.kept_rows != t.table(row.table_name).count() or (0, row.kept_rows) != left[row.table_name][1:]:
            raise ValueError(f"rows removed and kept don't add up: {row}, then {left[row.table_name]}")
    return removed

# ---- monthly key metrics ------------------------------------------------------
customer_km_cloud_costs = _report(key_metrics.customer_km_cloud_costs)
customer_km_openshift_costs = _report(key_metrics.customer_km_openshift_costs)
customer_km_openshift_infra = _report(key_metrics.customer_km_openshift_infra)


def _refresh(spark: SparkSession, t: Tables, p: RunParams, history_path: str, out_root: str) -> None:
    """One key-metrics run: stage, merge totals into history, publish reports."""
    staging = key_metrics.KeyMetricsStaging(t, p)
    try:
        _upsert_history(spark, history_path, key_metrics.fleet_totals_daily(t, p, staging))
        reports = {
            "customer_km_cloud_costs": key_metrics.customer_km_cloud_costs(t, p, staging),
            "customer_km_openshift_costs": key_metrics.customer_km_openshift_costs(t, p, staging),
            "customer_km_openshift_infra": key_metrics.customer_km_openshift_infra(t, p, staging),
            "customer_km_totals": key_metrics.monthly_totals(read_history(spark, history_path)),
        }
        for name, df in reports.items():
            files.export_snapshot(df, f"{out_root}/snapshots", name, p.as_of)
    finally:
        staging.release()


def customer_km_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fleet totals over the persisted history after this run's merge."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "customer_km_totals")
    history = f"{work}/history"
    _upsert_history(spark, history, key_metrics.fleet_totals_daily(t, p))
    t.release_staged()
    return key_metrics.monthly_totals(read_history(spark, history))


def key_metrics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Three daily runs on one history (a month earlier, the run date, and the
    run date again as after a restart); returns the history."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "key_metrics_refresh")
    history = f"{work}/history"
    earlier = p.replace(as_of=p.as_of - dt.timedelta(days=31))
    for run in (earlier, p, p):
        _refresh(spark, t, run, history, work)
    return read_history(spark, history)


def upsert_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the run's fleet totals into a history holding the previous
    month's run; returns the merged history."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "upsert_history")
    history = f"{work}/history"
    prior = p.replace(as_of=p.as_of - dt.timedelta(days=31))
    _upsert_history(spark, history, key_metrics.fleet_totals_daily(t, prior))
    _upsert_history(spark, history, key_metrics.fleet_totals_daily(t, p))
    t.release_staged()
    return read_history(spark, history)


# ---- run and publication ----------------------------------------------------
def run_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Compute and publish every report due on the run date.  Outputs go to
    one folder per session and input, so running it again replaces that day's
    outputs and another input's history stays apart."""
    t, p = _ctx(spark, root)
    out = suite.RunOutputs(stable_folder(spark, f"report_suite/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"))
    return suite.run_report_suite(t, p, out)


fleet_gauges = _report(suite.fleet_gauges)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the external-account list as a CSV folder and read it back as text."""
    t, p = _ctx(spark, root)
    path = f"{run_folder(spark, 'export_csv')}/list_filtered_accounts"
    files.export_csv(adoption.list_filtered_accounts(t, p), path)
    return files.read_csv_text(spark, path)


def csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write provider counts by type as CSV, re-read with inferred types, store as Parquet."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "csv_to_parquet")
    files.export_csv(adoption.count_providers_by_type(t, p), f"{work}/csv")
    return files.csv_to_parquet(spark, f"{work}/csv", f"{work}/parquet")


def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store provider counts by setup state as the run day's snapshot; reruns
    replace that day.  Returns the snapshot root read back."""
    t, p = _ctx(spark, root)
    work = run_folder(spark, "export_snapshot")
    report = adoption.count_providers_by_setup_state(t, p)
    for _ in range(2):
        files.export_snapshot(report, work, "count_providers_by_setup_state", p.as_of)
    return files.read_snapshots(spark, work).select(
        "count", "setup_complete", "metric",
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
    )


# ---- operators --------------------------------------------------------------
def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The providers table with its declared schema."""
    return _scan_table(spark, root, "providers")


def scan_tenant_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cost lines of every eligible tenant."""
    t, p = _ctx(spark, root)
    return _scan_tenant_tables(t.cloud_costs, cohorts.eligible_tenants(t.customers, p, distinct=False))


def eligible_tenants(spark: SparkSession, root: str) -> DataFrame:
    t, p = _ctx(spark, root)
    return cohorts.eligible_tenants(t.customers, p)


def customer_domains(spark: SparkSession, root: str) -> DataFrame:
    t, p = _ctx(spark, root)
    return cohorts.customer_domains(t.users, p.house_domain)


def external_customers(spark: SparkSession, root: str) -> DataFrame:
    t, p = _ctx(spark, root)
    return cohorts.external_customers(t.customers, t.users, p)


def house_customers(spark: SparkSession, root: str) -> DataFrame:
    t, p = _ctx(spark, root)
    return cohorts.house_customers(t.customers, t.users, p)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest manifest of each provider by highest id."""
    t, _ = _ctx(spark, root)
    return newest_by_id(t.manifests, "provider_id", "id",
                        ["id", "creation_datetime", "completed_datetime"])


def month_window(spark: SparkSession, root: str) -> DataFrame:
    """Cost lines inside the key-metrics window."""
    t, p = _ctx(spark, root)
    start, end = p.key_metrics_window
    return _month_window(t.cloud_costs, "usage_start", start, end)


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    """Daily base-currency cost per tenant over all cost lines (unrounded)."""
    t, _ = _ctx(spark, root)
    daily = _convert_currency(t.cloud_costs, t.exchange_rates, ["tenant", "usage_start"],
                              "currency", {"cost_base": F.col("cost")})
    return daily.select("tenant", "usage_start", F.col("cost_base").cast("double"))


def fill_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Cost-line count for every eligible tenant and day of the window."""
    t, p = _ctx(spark, root)
    tenants = cohorts.eligible_tenants(t.customers, p, exclude=p.excluded_tenants)
    start, _ = p.key_metrics_window
    counts = (
        _month_window(t.cloud_costs, "usage_start", start, p.as_of_date + dt.timedelta(days=1))
        .groupBy("tenant", F.col("usage_start").alias("date"))
        .agg(F.count(F.lit(1)).alias("cost_rows"))
    )
    filled = _fill_calendar(counts, tenants, start, p.as_of_date, tenant_out="tenant")
    return filled.where(F.col("tenant").isNotNull()).select(
        "tenant", "date", F.coalesce("cost_rows", F.lit(0)).cast("bigint").alias("cost_rows")
    )


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Cluster usage per tenant, cluster and month: charges summed, peak cores."""
    t, _ = _ctx(spark, root)
    usage_rows = t.ocp_usage.select(
        "tenant", "cluster_id", "usage_start",
        F.col("cost_model_cpu_cost").alias("cpu_cost"),
        F.col("node_capacity_cpu_cores").alias("peak_node_cores"),
    )
    rolled = _monthly_rollup(usage_rows, ["tenant", "cluster_id"], "usage_start",
                             sums=["cpu_cost"], maxes=["peak_node_cores"])
    return rolled.withColumn("cpu_cost", F.col("cpu_cost").cast("decimal(38,9)"))


def pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    """MD5 pseudonym of every eligible tenant."""
    t, p = _ctx(spark, root)
    return _pseudonymize(cohorts.eligible_tenants(t.customers, p), "tenant", "id")


def manifest_progress(spark: SparkSession, root: str) -> DataFrame:
    t, _ = _ctx(spark, root)
    return _manifest_progress(t.manifests)


# ---- streams ----------------------------------------------------------------
def _stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to watch and file filter for a table stored as one file or as a
    folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return path, None
    return root, f"{name}.parquet"


def manifest_progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the manifest records, stop, restart on the same checkpoint, and
    return the current progress per manifest."""
    Tables(spark, root)
    work = run_folder(spark, "manifest_progress_stream")
    source, glob = _stream_source(spark, root, "manifests")
    for _ in range(2):
        q = jobs.start_manifest_progress(spark, source, f"{work}/out", f"{work}/checkpoint",
                                         file_glob=glob)
        q.awaitTermination()
    return jobs.read_manifest_progress(spark, f"{work}/out")


def daily_cloud_cost_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cost lines, stop, restart on the same checkpoint, and return
    the daily base-currency cost per tenant."""
    t, _ = _ctx(spark, root)
    work = run_folder(spark, "daily_cloud_cost_stream")
    source, glob = _stream_source(spark, root, "cloud_costs")
    for _ in range(2):
        q = jobs.start_daily_cloud_cost(spark, source, f"{work}/out", f"{work}/checkpoint",
                                        file_glob=glob)
        q.awaitTermination()
    return jobs.read_daily_cloud_cost(spark, f"{work}/out", t.exchange_rates)


def spend_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cost lines, stop, restart on the same checkpoint, and return
    the spending alerts that stand."""
    t, _ = _ctx(spark, root)
    work = run_folder(spark, "spend_alerts_stream")
    source, glob = _stream_source(spark, root, "cloud_costs")
    for _ in range(2):
        jobs.start_spend_alerts(spark, source, f"{work}/out", f"{work}/checkpoint", t.exchange_rates, file_glob=glob).awaitTermination()
    return jobs.read_spend_alerts(spark, f"{work}/out", t.exchange_rates)


def provider_silence_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the upload records, stop, restart on the same checkpoint, and
    return the providers that are silent for 48 hours or longer."""
    Tables(spark, root)
    work = run_folder(spark, "provider_silence_stream")
    source, glob = _stream_source(spark, root, "manifests")
    for _ in range(2):
        silence.start_silence_alerts(spark, source, f"{work}/out", f"{work}/checkpoint", file_glob=glob).awaitTermination()
    return silence.read_silence_alerts(spark, f"{work}/out")
