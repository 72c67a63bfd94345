"""Chargeback, outliers, versions and node ranges on made-up rows and against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from costlens import queries
from costlens.sinks.node_summaries import nodes_by_range, store_node_summaries
from costlens.sources.tables import Tables
from tests.compare import duck_rows
from tests.conftest import data_dir
from tests.fixtures import d, dec, manifest, write_tables
from tests.test_cases import _usage


def test_outliers_need_known_days_and_some_spread(spark, tmp_path):
    line = lambda tenant, day, cost: {"tenant": tenant, "cloud": "AWS", "source_uuid": "s", "usage_start": d("2024-01-01") + dt.timedelta(day),
                                      "currency": "usd", "cost": dec(str(cost))}
    usual = [10, 11, 12, 10, 11, 12, 11]
    rows = [line("a", i, c) for i, c in enumerate(usual + [100, 16])]             # 7 days, then an outlier and a day just within
    rows += [line("few", i, c) for i, c in enumerate(usual[:6] + [100])] + [line("flat", i, 5) for i in range(8)] + [line("flat", 9, 50)]
    rows += [line("gap", i, c) for i, c in enumerate(usual)] + [line("gap", 6 + 28, 100)]  # one day left in reach
    write_tables(spark, str(tmp_path), cloud_costs=rows)
    got = [tuple(r) for r in queries.cost_outliers_daily(spark, str(tmp_path)).collect()]
    assert got == [("a", d("2024-01-08"), 100.0, 11.0, 1.0)]


def test_versions_that_come_back_start_a_new_period(spark, tmp_path):
    up = lambda i, day, version, cluster="c": manifest(i, "p", f"2024-01-{day:02} 10:00:00", cluster_id=cluster, operator_version=version)
    rows = [up(9, 1, "1"), up(1, 1, "1"), up(2, 1, "2"), up(3, 2, "2"), up(4, 3, "1"), up(5, 3, None), up(6, 9, "1"), up(7, 2, "x", "other")]
    write_tables(spark, str(tmp_path), manifests=rows)
    got = sorted((r.cluster_id, r.first_manifest_id, r.operator_version, r.valid_from.day, r.valid_to and r.valid_to.day, r.uploads)
                 for r in queries.operator_version_history(spark, str(tmp_path)).collect())
    # Ties in time go by id: 1, 2, then 9 goes back to version 1 on the same day.
    assert got == [("c", 1, "1", 1, 1, 1), ("c", 2, "2", 1, 1, 1), ("c", 3, "2", 2, 3, 1), ("c", 4, "1", 3, None, 2),
                   ("c", 9, "1", 1, 2, 1), ("other", 7, "x", 2, None, 1)]


def test_ranges_of_months_count_a_node_once(spark, tmp_path):
    use = lambda day, node, cluster="c1": _usage(day, node, cluster=cluster)
    rows = [use("2023-11-01", "n1"), use("2023-11-02", "n1"), use("2023-11-02", None), use("2024-01-01", "n1"), use("2024-01-05", "n1", "c2"),
            use("2024-02-01", "n2")]
    write_tables(spark, str(tmp_path / "in"), ocp_usage=rows)
    got = {(r.first_month, r.last_month): r.nodes for r in queries.active_nodes_by_range(spark, str(tmp_path / "in")).collect()}
    assert got == {("2023-11", "2023-11"): 1, ("2023-11", "2024-01"): 2, ("2023-11", "2024-02"): 3, ("2024-01", "2024-01"): 2,
                   ("2024-01", "2024-02"): 3, ("2024-02", "2024-02"): 1}


def test_node_ranges_stay_near_the_exact_number_and_old_months_are_kept(spark, tmp_path):
    t, path = Tables(spark, data_dir("sf0.1")), str(tmp_path / "summaries")
    store_node_summaries(t.ocp_usage, path)
    store_node_summaries(t.ocp_usage.where("usage_start >= '2024-01-01'"), path, since=dt.date(2024, 1, 15))
    exact = duck_rows(data_dir("sf0.1"), """
        WITH m AS (SELECT DISTINCT tenant, strftime(usage_start, '%Y-%m') AS month, cluster_id, node FROM ocp_usage WHERE node IS NOT NULL)
        SELECT a.tenant, a.month, b.month, count(DISTINCT (m.cluster_id, m.node))
        FROM (SELECT DISTINCT tenant, month FROM m) a JOIN (SELECT DISTINCT tenant, month FROM m) b ON a.tenant = b.tenant AND a.month <= b.month
        JOIN m ON m.tenant = a.tenant AND m.month BETWEEN a.month AND b.month GROUP BY ALL""")
    got = {tuple(r)[:3]: r.nodes for r in nodes_by_range(spark, path).collect()}
    assert len(got) == len(exact) and all(abs(got[tuple(k)] - n) <= 0.05 * n for *k, n in exact)
