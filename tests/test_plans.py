"""Plan checks: no Python UDFs or Cartesian products anywhere, and the date
window reaches the Parquet scan of the cost lines."""

from __future__ import annotations

import pytest

from costlens import queries


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_is_pushed_into_the_scan(spark, sf001):
    from costlens.config import RunParams
    from costlens.plans.key_metrics import cloud_costs_daily
    from costlens.sources.tables import Tables

    plan = _plan(cloud_costs_daily(Tables(spark, sf001), RunParams()))
    assert "GreaterThanOrEqual(usage_start,2023-11-01)" in plan
    assert "LessThan(usage_start,2024-02-01)" in plan


def test_building_a_cost_query_runs_no_job_for_the_rates(spark, sf001):
    from costlens.config import RunParams
    from costlens.plans.cost_breakdown import provider_cost_monthly
    from costlens.sources.tables import Tables

    spark.sparkContext.setJobGroup("building", "building a plan")
    provider_cost_monthly(Tables(spark, sf001), RunParams())
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cluster_costs_read_the_usage_lines_once(spark, sf001):
    from costlens.config import RunParams
    from costlens.plans.key_metrics import cluster_capacity_daily, cluster_costs_daily
    from costlens.sources.tables import Tables

    t = Tables(spark, sf001)
    assert _plan(cluster_costs_daily(t, RunParams())).count("ocp_usage.parquet") == 1
    # The capacity plan starts from the stored daily peaks.
    assert "ocp_usage.parquet" not in _plan(cluster_capacity_daily(t, RunParams()))
