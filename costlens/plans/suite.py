"""The daily report run: which reports are due, and publishing each one.

A report definition names its function, its audience (``target``), when it is
due (every run, weekly or with the daily key metrics), whether it only runs in
the adoption namespace, and the labels of its gauge if it publishes one.

Publishing writes the report once, as the dated Parquet snapshot of the run
day; the CSV folder and the gauge samples are produced from that snapshot, so
no report is computed twice.  Inputs read by several reports (the daily
key-metrics staging) are persisted for the run and released at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.plans import adoption, cost_models, fleet, health, key_metrics, tags, usage
from costlens.sinks.files import export_csv, export_snapshot
from costlens.sinks.gauges import gauge_samples
from costlens.sinks.history import read_history, upsert_history
from costlens.sources.tables import Tables

ALWAYS, WEEKLY, DAILY = "always", "weekly", "daily"
MARKETING, ENGINEERING, METRICS = "marketing", "engineering", "prometheus"


@dataclass(frozen=True)
class ReportSpec:
    name: str
    build: Callable[["RunContext"], DataFrame]
    target: str
    cadence: str = ALWAYS
    adoption_only: bool = False
    gauge: tuple[str, ...] | None = None


class RunContext:
    """Inputs and shared intermediate results of one run."""

    def __init__(self, tables: Tables, params: RunParams, history_path: str | None = None):
        self.t = tables
        self.p = params
        self.history_path = history_path
        self.staging = key_metrics.KeyMetricsStaging(tables, params)
        # Cohorts read by many reports are computed once per run.
        tables.keep_shared = True

    def history(self) -> DataFrame:
        return read_history(self.t.spark, self.history_path)

    def release(self) -> None:
        self.t.release_shared()
        self.staging.release()


def _plain(fn):
    return lambda ctx: fn(ctx.t, ctx.p)


def _staged(fn):
    return lambda ctx: fn(ctx.t, ctx.p, staging=ctx.staging)


GAUGE3 = ("account_id", "org_id", "source_type")

REPORTS: list[ReportSpec] = [
    # Adoption (marketing) and house-customer (engineering) reports.
    ReportSpec("count_filtered_users", _plain(adoption.count_filtered_users), MARKETING,
               adoption_only=True, gauge=()),
    ReportSpec("count_filtered_users_by_account", _plain(adoption.count_filtered_users_by_account),
               MARKETING, adoption_only=True),
    ReportSpec("count_filtered_users_by_domain", _plain(adoption.count_filtered_users_by_domain),
               MARKETING, adoption_only=True, gauge=("domain",)),
    ReportSpec("count_filtered_accounts", _plain(adoption.count_filtered_accounts), MARKETING,
               adoption_only=True, gauge=()),
    ReportSpec("count_customers_by_setup_state", _plain(adoption.count_customers_by_setup_state),
               MARKETING, adoption_only=True),
    ReportSpec("list_filtered_accounts", _plain(adoption.list_filtered_accounts), MARKETING,
               adoption_only=True),
    ReportSpec("list_filtered_accounts_with_new_source_last_7_days",
               _plain(adoption.list_filtered_accounts_with_new_source_last_7_days), MARKETING,
               adoption_only=True),
    ReportSpec("count_providers_by_type", _plain(adoption.count_providers_by_type), MARKETING,
               adoption_only=True),
    ReportSpec("count_internal_providers_by_type", _plain(adoption.count_internal_providers_by_type),
               ENGINEERING, adoption_only=True),
    ReportSpec("count_internal_providers_by_account",
               _plain(adoption.count_internal_providers_by_account), ENGINEERING, adoption_only=True),
    ReportSpec("count_providers_by_filtered_account",
               _plain(adoption.count_providers_by_filtered_account), MARKETING, adoption_only=True,
               gauge=("domain", "account_id", "org_id")),
    ReportSpec("count_providers_by_setup_state", _plain(adoption.count_providers_by_setup_state),
               MARKETING, adoption_only=True, gauge=("setup_complete",)),
    ReportSpec("count_providers_by_setup_state_and_filtered_account",
               _plain(adoption.count_providers_by_setup_state_and_filtered_account), MARKETING,
               adoption_only=True, gauge=("domain", "account_id", "org_id", "type", "setup_complete")),
    ReportSpec("count_openshift_clusters_by_infrastructure",
               _plain(adoption.count_openshift_clusters_by_infrastructure), MARKETING,
               adoption_only=True),
    # Ingestion health.
    ReportSpec("invalid_sources", _plain(health.invalid_sources), ENGINEERING),
    ReportSpec("count_invalid_sources", _plain(health.count_invalid_sources), METRICS, gauge=GAUGE3),
    ReportSpec("orphaned_providers", _plain(health.orphaned_providers), ENGINEERING),
    ReportSpec("count_orphaned_providers", _plain(health.count_orphaned_providers), METRICS,
               gauge=GAUGE3),
    ReportSpec("stale_providers", _plain(health.stale_providers), ENGINEERING),
    ReportSpec("count_stale_providers", _plain(health.count_stale_providers), METRICS, gauge=GAUGE3),
    ReportSpec("active_providers", _plain(health.active_providers), ENGINEERING),
    ReportSpec("count_active_providers", _plain(health.count_active_providers), METRICS, gauge=GAUGE3),
    ReportSpec("incomplete_manifests", _plain(health.incomplete_manifests), ENGINEERING),
    ReportSpec("count_incomplete_manifests", _plain(health.count_incomplete_manifests), METRICS,
               gauge=GAUGE3),
    ReportSpec("empty_tenants", _plain(health.empty_tenants), ENGINEERING),
    ReportSpec("count_empty_tenants", _plain(health.count_empty_tenants), METRICS, gauge=()),
    # Cluster fleet.
    ReportSpec("count_airgapped_clusters", _plain(fleet.count_airgapped_clusters), ENGINEERING),
    ReportSpec("count_connected_clusters", _plain(fleet.count_connected_clusters), ENGINEERING),
    ReportSpec("count_community_clusters", _plain(fleet.count_community_clusters), ENGINEERING),
    ReportSpec("count_certified_clusters", _plain(fleet.count_certified_clusters), ENGINEERING),
    ReportSpec("count_errored_clusters", _plain(fleet.count_errored_clusters), ENGINEERING),
    ReportSpec("cust_providers", _plain(fleet.cust_providers), MARKETING),
    # Weekly.
    ReportSpec("cust_cost_model_report", _plain(cost_models.cust_cost_model_report), MARKETING,
               cadence=WEEKLY),
    ReportSpec("cust_cost_model_counts_report", _plain(cost_models.cust_cost_model_counts_report),
               MARKETING, cadence=WEEKLY),
    ReportSpec("cust_node_report", _plain(usage.cust_node_report), MARKETING, cadence=WEEKLY),
    # Daily.
    ReportSpec("cust_tag_report", _plain(tags.cust_tag_report), ENGINEERING, cadence=DAILY),
    ReportSpec("customer_km_cloud_costs", _staged(key_metrics.customer_km_cloud_costs), MARKETING,
               cadence=DAILY),
    ReportSpec("customer_km_openshift_costs", _staged(key_metrics.customer_km_openshift_costs),
               MARKETING, cadence=DAILY),
    ReportSpec("customer_km_openshift_infra", _staged(key_metrics.customer_km_openshift_infra),
               MARKETING, cadence=DAILY),
    ReportSpec("customer_km_totals", lambda ctx: key_metrics.monthly_totals(ctx.history()),
               MARKETING, cadence=DAILY),
]

# The tenant-size report exists as a function but is not part of the daily run.
OPTIONAL_REPORTS: list[ReportSpec] = [
    ReportSpec("cust_size_report", _plain(usage.cust_size_report), ENGINEERING, cadence=WEEKLY),
]

SPECS = {spec.name: spec for spec in REPORTS + OPTIONAL_REPORTS}


def due_reports(p: RunParams, target: str | None = None, include_optional: bool = False) -> list[ReportSpec]:
    """Reports due on the run date, in run order, optionally for one audience."""
    specs = REPORTS + (OPTIONAL_REPORTS if include_optional else [])
    due = []
    for spec in specs:
        if spec.cadence == WEEKLY and not p.weekly_due:
            continue
        if spec.cadence == DAILY and not p.run_daily:
            continue
        if spec.adoption_only and p.namespace != p.adoption_namespace:
            continue
        if target is not None and spec.target != target:
            continue
        due.append(spec)
    return due


def report_gauges(spark: SparkSession, spec: ReportSpec, rows: DataFrame, p: RunParams) -> DataFrame:
    return gauge_samples(rows, spec.name, list(spec.gauge or ()), p.namespace)


@dataclass
class RunOutputs:
    """Where a run published its results."""

    root: str

    @property
    def csv_root(self) -> str:
        return f"{self.root}/csv"

    @property
    def snapshot_root(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def gauge_path(self) -> str:
        return f"{self.root}/gauges"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"


def _publish(spark: SparkSession, spec: ReportSpec, ctx: RunContext, out: RunOutputs) -> tuple:
    # Jobs of the run share one scheduler pool (used when FAIR scheduling is on).
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", "costlens-reports")
    day_dir = export_snapshot(spec.build(ctx), out.snapshot_root, spec.name, ctx.p.as_of)
    stored = spark.read.parquet(day_dir)
    export_csv(stored, f"{out.csv_root}/{spec.name}")
    return spec, day_dir


def run_report_suite(
    t: Tables, p: RunParams, out: RunOutputs, target: str | None = None,
    include_optional: bool = False, parallelism: int = 4,
) -> DataFrame:
    """Compute and publish every due report; return (target, report, row_count).

    Per report: one snapshot write, then the CSV folder from the snapshot.
    Gauge samples of all gauge reports go to one Parquet folder.  The fleet
    totals are merged into the history before the monthly totals report reads
    it.  Independent reports are published ``parallelism`` at a time (Spark
    runs jobs submitted from several threads side by side), so small reports
    do not leave the cluster idle.  A rerun for the same day replaces that
    day's outputs.
    """
    spark = t.spark
    ctx = RunContext(t, p, out.history_path)
    due = due_reports(p, target, include_optional)
    try:
        if any(s.name == "customer_km_totals" for s in due):
            upsert_history(spark, out.history_path, key_metrics.fleet_totals_daily(t, p, ctx.staging))
        if any(s.name.startswith("customer_km_") for s in due):
            # Materialise the shared staging once, before the threads read it.
            ctx.staging.cloud, ctx.staging.cluster_costs, ctx.staging.capacity
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            published = list(pool.map(lambda spec: _publish(spark, spec, ctx, out), due))
        gauges = [
            report_gauges(spark, spec, spark.read.parquet(day_dir), p)
            for spec, day_dir in published if spec.gauge is not None
        ]
        if gauges:
            union = gauges[0]
            for g in gauges[1:]:
                union = union.unionByName(g)
            union.write.mode("overwrite").parquet(out.gauge_path)
    finally:
        ctx.release()
    counts = None
    for spec, day_dir in published:
        one = spark.read.parquet(day_dir).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.target).alias("target"), F.lit(spec.name).alias("report"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def fleet_gauges(t: Tables, p: RunParams) -> DataFrame:
    """All gauge samples of a run, as one DataFrame (not written)."""
    ctx = RunContext(t, p)
    t.keep_shared = False  # the result is lazy: nobody could release what it reads
    parts = [
        report_gauges(t.spark, spec, spec.build(ctx), p)
        for spec in due_reports(p) if spec.gauge is not None
    ]
    union = parts[0]
    for g in parts[1:]:
        union = union.unionByName(g)
    return union
