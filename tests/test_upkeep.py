"""Jobs that change stored tables: off-boarding and the refresh of changed days."""

from __future__ import annotations

from costlens import queries
from costlens.session import run_folder
from costlens.sinks.daily_costs import read_daily_costs, refresh_daily_costs
from costlens.sources.schemas import CLOUD_COSTS
from tests.compare import assert_same
from tests.fixtures import customer, d, dec, manifest, provider, source, user, write_tables
from tests.test_cases import _usage

RATES = "currency_type string, exchange_rate decimal(12,6)"


def test_offboarding_keeps_shared_tenants_and_dangling_rows(spark, tmp_path):
    gone = {"org": "11000004"}
    root = write_tables(
        spark, str(tmp_path), customers=[customer(1, "acct1", **gone), customer(2, "shared", **gone), customer(3, "shared"), customer(4, "acct4", org=None)],
        users=[user("a", "x", 1), user("b", "x", 3), user("b", "x", 3), user("c", None, None)],
        providers=[provider("p1", 1), provider("p3", 3), provider("p0", None)],
        sources=[source(1, "p1"), source(2, None, org="11000004"), source(3, None, org=None), source(4, "unknown")],
        manifests=[manifest(1, "p1", "2024-01-01"), manifest(2, None, "2024-01-01"), manifest(3, "p3", None)],
        ocp_usage=[_usage("2024-01-01", "n"), _usage("2024-01-01", "n", tenant="shared", source_uuid="p3"),
                   _usage("2024-01-01", "n", tenant="shared", source_uuid="p1"), _usage("2024-01-01", "n", tenant="acct4", source_uuid="p9")])
    got = {r.table_name: (r.removed_rows, r.kept_rows) for r in queries.customer_offboarding(spark, root).collect()}
    assert {name: n for name, n in got.items() if n != (0, 0)} == {
        "customers": (2, 2), "users": (1, 3), "providers": (1, 2), "sources": (2, 2), "manifests": (1, 2), "ocp_usage": (2, 2)}
    assert len(got) == 12


def lines(spark, *rows):
    return spark.createDataFrame([("t", "AWS", "s", d(day), currency, cost and dec(cost), None, None) for day, currency, cost in rows], CLOUD_COSTS)


def test_only_changed_days_are_recomputed(spark):
    work = run_folder(spark, "test-daily-costs")
    rates = spark.createDataFrame([("usd", dec("1")), ("eur", dec("0.5"))], RATES)
    refresh = lambda n, df: {r.usage_start.day: (r.is_new, r.old_cost, r.new_cost)
                             for r in refresh_daily_costs(df, rates, f"{work}/costs", f"{work}/{n}").collect()}
    first = [("2024-01-01", "usd", "1"), ("2024-01-02", "Eur", "2"), ("2024-01-03", "usd", "3"), ("2024-01-04", "XXX", "4"), ("2024-01-05", None, None)]
    assert refresh("a", lines(spark, *first)) == {1: (True, None, 1.0), 2: (True, None, 4.0), 3: (True, None, 3.0), 4: (True, None, None), 5: (True, None, None)}
    assert refresh("b", lines(spark, *first[::-1]).repartition(3)) == {}
    # A repeated line, a day without lines, one whose cost stays, and a new day.
    second = [first[0], first[1], first[1], ("2024-01-04", "YYY", "4"), first[4], ("2024-01-06", "usd", "6")]
    assert refresh("c", lines(spark, *second)) == {2: (False, 4.0, 8.0), 3: (False, 3.0, None), 4: (False, None, None), 6: (True, None, 6.0)}
    assert refresh("d", lines(spark, *second)) == {}
    assert_same(read_daily_costs(spark, f"{work}/costs").collect(),
                [("t", d("2024-01-01"), 1.0), ("t", d("2024-01-02"), 8.0), ("t", d("2024-01-04"), None), ("t", d("2024-01-05"), None), ("t", d("2024-01-06"), 6.0)])
    assert refresh("e", lines(spark, *second, first[2]))[3] == (True, None, 3.0)
