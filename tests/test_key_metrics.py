"""Key metrics computed by hand, from made-up usage."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

from costlens import queries
from costlens.config import RunParams
from costlens.plans import key_metrics
from costlens.sinks.history import read_history, upsert_history
from costlens.sources.tables import Tables
from tests.fixtures import customer, d, dec, write_tables
from tests.test_cases import _inv, _usage


def line(day, cost):
    return {"tenant": "acct1", "cloud": "AWS", "source_uuid": "s", "usage_start": d(day), "currency": "eur", "cost": dec(cost)}


def tables(spark, tmp_path):
    storage = dict(source="Storage", cores=None, core_hours=None)
    claim = lambda day, pvc, request, size: _usage(day, None, pvc=pvc, **storage, volume_request_storage_gigabyte_months=dec(request),
                                                  persistentvolumeclaim_capacity_gigabyte_months=dec(size))
    pods = [_usage("2024-01-10", "n1", cores="4", core_hours="96"), _usage("2024-01-10", "m1", cores="2", core_hours="96"),
            _usage("2024-01-11", "n1", cores="8", core_hours="192"), _usage("2023-12-05", "n1", cores="1", core_hours="24")]
    return write_tables(
        spark, str(tmp_path / "tables"), customers=[customer(1, "acct1")],
        cluster_inventory=[_inv("n1", "node", arch="amd64", role="worker"), _inv("m1", "node", arch="arm64", role="master")],
        ocp_usage=pods + [claim("2024-01-10", "a", "1", "2"), claim("2024-01-10", "b", "3", "4"), claim("2024-01-11", "a", "2", "2")],
        cloud_costs=[line("2024-01-10", "8"), line("2024-01-10", "0.8"), line("2023-12-05", "4"), line("2023-10-02", "1.6")])


def test_monthly_capacity_sums_flows_and_takes_the_peak_of_levels(spark, tmp_path):
    got = {(r.month, r.node_architecture): r for r in queries.customer_km_openshift_infra(spark, tables(spark, tmp_path)).collect()
           if r.total_node_count}
    assert set(got) == {("2023-12", "amd64"), ("2024-01", "amd64"), ("2024-01", "arm64")}
    workers, masters, december = got["2024-01", "amd64"], got["2024-01", "arm64"], got["2023-12", "amd64"]
    assert workers.id == hashlib.md5(b"acct1").hexdigest()
    # Two days: 4 and 8 cores, 96 and 192 core hours.
    assert (workers.total_worker_node_cpu_cores, workers.total_cluster_capacity_core_hours, workers.total_cluster_capacity_cores) == (8, 288, 8)
    assert (masters.total_control_plane_node_cpu_cores, masters.total_cluster_capacity_core_hours, masters.total_worker_node_count) == (2, 96, None)
    # Claims: 1 + 3 and 2 GB-months requested; a day's GB are its GB-months times 31.
    assert (workers.total_pvc_count, workers.total_volume_request_gb_mo, workers.total_volume_request_gb) == (2, 6, 124)
    assert (workers.total_pvc_capacity_gb_mo, workers.total_pvc_capacity_gb, masters.total_volume_request_gb_mo) == (8, 186, 4)
    assert (december.total_worker_node_cpu_cores, december.total_cluster_capacity_core_hours, december.total_pvc_count) == (1, 24, None)


def test_totals_cover_the_whole_history(spark, tmp_path):
    root, history = tables(spark, tmp_path), str(tmp_path / "history")
    t, now = Tables(spark, root), RunParams()
    for run in (now.replace(as_of=now.as_of - dt.timedelta(days=31)), now):
        upsert_history(spark, history, key_metrics.fleet_totals_daily(t, run))
    got = {r.month: r for r in key_metrics.monthly_totals(read_history(spark, history)).collect()}
    # Only the earlier run saw October.  8.8, 4 and 1.6 euros at 0.8 a dollar.
    assert {m: r.total_aws_unblended_cost for m, r in got.items()} == {"2023-10": 2, "2023-11": None, "2023-12": 5, "2024-01": 11}
    # Storage stands beside both architectures, and so does the cluster.
    january = got["2024-01"]
    assert (january.total_cluster_count, january.total_node_count, january.total_cluster_capacity_core_hours) == (2, 2, 96 + 96 + 192)
    assert (january.total_volume_request_gb_mo, january.total_pvc_count, january.total_worker_node_cpu_cores) == (4 + 4 + 2, 4, 8)


def test_calendar_is_filled_without_sorting_it(spark, tmp_path):
    t = Tables(spark, tables(spark, tmp_path))
    plan = key_metrics.cloud_costs_daily(t, RunParams())._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_monthly_totals_of_one_run(spark, tmp_path):
    got = {r.month: r.total_aws_unblended_cost for r in queries.customer_km_totals(spark, tables(spark, tmp_path)).collect()}
    assert got == {"2023-11": None, "2023-12": D("5.00"), "2024-01": D("11.00")}


def test_refresh_keeps_what_only_the_earlier_run_saw(spark, tmp_path):
    history = {r.date: r for r in queries.key_metrics_refresh(spark, tables(spark, tmp_path)).collect()}
    assert (min(history), max(history), len(history)) == (d("2023-10-01"), d("2024-01-30"), 122)
    costs = {day: r.total_aws_unblended_cost for day, r in history.items() if r.total_aws_unblended_cost is not None}
    assert costs == {d("2023-10-02"): 2, d("2023-12-05"): 5, d("2024-01-10"): 11}
