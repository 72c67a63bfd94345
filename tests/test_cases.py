"""Hand-computed cases for the semantic corner cases of the reports.

All rows here are made up for the tests.
"""

from __future__ import annotations

import decimal

import pytest

from costlens import queries
from tests.fixtures import customer, d, dec, manifest, provider, source, user, write_tables
from tests.fixtures import ts as ts_


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_email_without_at_makes_no_customer_external(spark, root):
    write_tables(spark, root,
                 customers=[customer(1, "acct1"), customer(2, "acct2")],
                 users=[user("u1", "nobody", 1), user("u2", "x@b.example", 2)])
    ext = rows(queries.external_customers(spark, root))
    assert [r["id"] for r in ext] == [2]


def test_customer_in_both_cohorts_counts_every_user_per_domain(spark, root):
    write_tables(spark, root,
                 customers=[customer(1, "acct1")],
                 users=[user("u1", "x@a.example", 1), user("u2", "y@b.example", 1),
                        user("u3", "z@house.example", 1)])
    by_account = rows(queries.count_filtered_users_by_account(spark, root))
    assert by_account == [{"count": 3, "account_id": "A", "domain": ["a.example", "b.example"], "org_id": "O1"}]
    by_domain = {r["domain"]: r["count"] for r in rows(queries.count_filtered_users_by_domain(spark, root))}
    assert by_domain == {"a.example": 3, "b.example": 3}
    assert [r["id"] for r in rows(queries.house_customers(spark, root))] == [1]


def test_null_org_is_not_external(spark, root):
    write_tables(spark, root, customers=[customer(1, "acct1", org=None)],
                 users=[user("u1", "x@a.example", 1)])
    assert rows(queries.list_filtered_accounts(spark, root)) == []


def test_tag_rates_and_markup_shapes(spark, root):
    base = dict(tenant="acct1", name="m", created_timestamp=None, updated_timestamp=None,
                distribution="cpu", currency="usd")
    from tests.fixtures import ts
    base["created_timestamp"] = ts("2024-01-01 00:00:00")
    models = [
        dict(base, uuid="m1", source_type="AWS", rates='[{"tag_rates": null}]', markup="{ }", provider_uuids=["p1"]),
        dict(base, uuid="m2", source_type="AWS", rates="[]", markup='{"value": 1}', provider_uuids=["p2"]),
        dict(base, uuid="m3", source_type="AWS", rates='{"tag_rates": 1}', markup="{}", provider_uuids=["p3"]),
    ]
    write_tables(spark, root,
                 customers=[customer(1, "acct1")], users=[user("u", "x@a.example", 1)],
                 providers=[provider("p1", 1), provider("p2", 1), provider("p3", 1)], cost_models=models)
    got = rows(queries.cust_cost_model_counts_report(spark, root))[0]
    assert got["count_total_cost_models_with_tag_rates"] == 1
    assert got["count_inactive_cost_models_with_tag_rates"] == 0
    assert got["count_total_cost_models_with_cloud_markup"] == 1
    assert got["count_total_cost_models_cpu_distribution"] is None


def test_cents_rounding_null_credit_and_currency_conversion(spark, root):
    def line(day, cloud, cur, cost, credit=None):
        return {"tenant": "acct1", "cloud": cloud, "source_uuid": "s", "usage_start": d(day), "currency": cur,
                "cost": dec(cost), "amortized_cost": None, "credit_amount": dec(credit) if credit else None}
    write_tables(spark, root, customers=[customer(1, "acct1")], cloud_costs=[
        line("2024-01-02", "AWS", "usd", "0.004"), line("2024-01-03", "AWS", "usd", "0.004"),
        line("2024-01-04", "AWS", "usd", "0.004"),
        line("2024-01-05", "GCP", "USD", "10"),
        line("2024-01-06", "Azure", "Eur", "8"), line("2024-01-06", "Azure", "XXX", "5"),
        line("2024-01-31", "AWS", "usd", "1"),
    ])
    daily = rows(queries.cloud_costs_daily(spark, root))
    keyed = {(r["schema"], r["date"]): r for r in daily}
    assert len(daily) == 92  # 91 calendar days and one row for a day after the run date
    assert keyed[("acct1", d("2024-01-02"))]["aws_unblended_cost"] == decimal.Decimal("0.00")
    gcp = keyed[("acct1", d("2024-01-05"))]
    assert gcp["gcp_unblended_cost"] == decimal.Decimal("10.00") and gcp["gcp_total"] is None
    assert keyed[("acct1", d("2024-01-06"))]["azure_pretax_cost"] == decimal.Decimal("10.00")
    assert keyed[(None, None)]["aws_unblended_cost"] == decimal.Decimal("1.00")
    monthly = {r["month"]: r for r in rows(queries.customer_km_cloud_costs(spark, root))}
    assert monthly["2024-01"]["aws_unblended_cost"] == decimal.Decimal("0.00")
    totals = rows(queries.fleet_totals_daily(spark, root))
    assert len(totals) == 91 and all(r["date"] is not None for r in totals)


def test_pseudonym_is_md5_of_the_name(spark, root):
    write_tables(spark, root, customers=[customer(1, "org1")])
    assert rows(queries.pseudonymize(spark, root)) == [{"id": "d448b95936703db7d0923122172fb13c"}]


def test_eligibility_is_case_sensitive_and_needs_provisioning(spark, root):
    write_tables(spark, root, customers=[
        customer(1, "org1"), customer(2, "Org2"), customer(3, "tmp3"), customer(4, "acct4", provisioned=False),
        customer(5, "acct5", tenant=None), customer(6, "org1"),
    ])
    assert rows(queries.eligible_tenants(spark, root)) == [{"tenant": "org1"}]


def _usage(day, node, source="Pod", cluster="c1", pvc=None, rate=None, cores="4", core_hours="96",
           period=1, **extra):
    row = {f: None for f in (
        "infrastructure_raw_cost", "cost_model_cpu_cost", "cost_model_memory_cost", "cost_model_volume_cost",
        "node_capacity_memory_gigabytes", "cluster_capacity_memory_gigabyte_hours",
        "volume_request_storage_gigabyte_months", "persistentvolumeclaim_capacity_gigabyte_months")}
    row.update({"tenant": "acct1", "report_period_id": period, "usage_start": d(day), "source_uuid": "p1",
                "cluster_id": cluster, "data_source": source, "namespace": "ns", "node": node,
                "persistentvolumeclaim": pvc, "cost_model_rate_type": rate, "raw_currency": "usd",
                "node_capacity_cpu_cores": dec(cores) if cores else None,
                "cluster_capacity_cpu_core_hours": dec(core_hours) if core_hours else None})
    row.update(extra)
    return row


def _inv(name, rtype, arch=None, role="worker", cluster="c1", uuid="u1"):
    return {"tenant": "acct1", "cluster_uuid": uuid, "cluster_id": cluster, "resource_type": rtype,
            "resource_name": name, "node_role": role, "architecture": arch}


def test_two_architecture_cluster_counts_twice_in_fleet_totals(spark, root):
    write_tables(spark, root, customers=[customer(1, "acct1")],
                 ocp_usage=[
                     _usage("2024-01-10", "n1"), _usage("2024-01-10", "n2"),
                     _usage("2024-01-10", None, source="Storage", pvc="claim1", cores=None, core_hours=None,
                            volume_request_storage_gigabyte_months=dec("1"),
                            persistentvolumeclaim_capacity_gigabyte_months=dec("2")),
                 ],
                 cluster_inventory=[_inv("n1", "node", arch="amd64"), _inv("n2", "node", arch="arm64")])
    day = [r for r in rows(queries.fleet_totals_daily(spark, root)) if r["date"] == d("2024-01-10")][0]
    assert day["total_cluster_count"] == 2 and day["total_pvc_count"] == 2
    staged = [r for r in rows(queries.cluster_capacity_daily(spark, root)) if r["date"] == d("2024-01-10")]
    assert sorted(r["architecture"] for r in staged) == ["amd64", "arm64"]
    assert all(r["volume_request_gb"] == decimal.Decimal("31.00") for r in staged)


def test_cpu_distribution_counts_rows_and_inactive_is_zero(spark, root):
    from tests.fixtures import ts
    model = dict(tenant="acct1", name="m", source_type="OCP", created_timestamp=ts("2024-01-01 00:00:00"),
                 updated_timestamp=None, rates="[]", markup="{}", distribution="cpu", currency="usd")
    write_tables(spark, root, customers=[customer(1, "acct1")], users=[user("u", "x@a.example", 1)],
                 providers=[provider("p1", 1, ptype="OCP"), provider("p2", 1, ptype="OCP")],
                 cost_models=[dict(model, uuid="m1", provider_uuids=["p1", "p2"]),
                              dict(model, uuid="m2", provider_uuids=[])])
    got = rows(queries.cust_cost_model_counts_report(spark, root))[0]
    assert (got["count_total_cost_models_cpu_distribution"], got["count_active_cost_models_cpu_distribution"],
            got["count_inactive_cost_models_cpu_distribution"]) == (2, 2, 0)


def test_each_cost_model_feature_counts_mapped_models_only(spark, root):
    model = dict(tenant="acct1", name="m", source_type="AWS", created_timestamp=ts_("2024-01-01 00:00:00"), rates="[]", markup="{}", currency="usd")
    tagged, plain = '[{"metric": {}, "tag_rates": [1]}]', '[{"metric": {}}]'
    write_tables(spark, root, customers=[customer(1, "acct1")], users=[user("u", "x@a.example", 1)],
                 providers=[provider("p1", 1), provider("p2", 1)],
                 cost_models=[dict(model, uuid="m1", rates=tagged, distribution="memory", markup='{"value": 3}', provider_uuids=["p1"]),
                              dict(model, uuid="m2", source_type="OCP", rates=plain, distribution="memory", markup='{"value": 3}', provider_uuids=["p2"]),
                              dict(model, uuid="m3", rates=tagged, distribution="cpu", markup='{"value": 3}', provider_uuids=[])])
    got = rows(queries.cust_cost_model_counts_report(spark, root))[0]
    counts = {name: tuple(got[f"count_{state}_cost_models_{name}"] for state in ("total", "active", "inactive"))
              for name in ("with_tag_rates", "cpu_distribution", "memory_distribution", "with_cloud_markup")}
    assert counts == {"with_tag_rates": (1, 1, 0), "cpu_distribution": (0, 0, 0), "memory_distribution": (1, 1, 0), "with_cloud_markup": (1, 1, 0)}


def test_later_days_add_rows_only_for_convertible_or_charged_lines(spark, root):
    from tests.fixtures import ts
    model = dict(tenant="acct1", uuid="m1", name="m", source_type="OCP", created_timestamp=ts("2024-01-01 00:00:00"),
                 updated_timestamp=None, rates="[]", markup="{}", distribution="cpu", currency="usd",
                 provider_uuids=["p1"])
    unknown = _usage("2024-01-31", "n1", raw_currency="XXX", infrastructure_raw_cost=dec("5"))
    charged = _usage("2024-01-31", "n1", rate="Infrastructure", raw_currency="XXX",
                     cost_model_cpu_cost=dec("1"), cost_model_memory_cost=dec("2"), cost_model_volume_cost=dec("3"))
    write_tables(spark, root, customers=[customer(1, "acct1")], cost_models=[model], ocp_usage=[unknown])
    assert [r for r in rows(queries.cluster_costs_daily(spark, root)) if r["schema"] is None] == []
    write_tables(spark, root, customers=[customer(1, "acct1")], cost_models=[model], ocp_usage=[unknown, charged])
    extra = [r for r in rows(queries.cluster_costs_daily(spark, root)) if r["schema"] is None]
    assert len(extra) == 1 and extra[0]["infra_total_cost_model"] == decimal.Decimal("6.00")
    assert extra[0]["total_infrastructure_raw_cost"] == decimal.Decimal("0.00")
    # A provider listed twice in a model is still charged once.
    write_tables(spark, root, customers=[customer(1, "acct1")], cost_models=[model | {"provider_uuids": ["p1", "p1"]}],
                 ocp_usage=[charged])
    extra = [r for r in rows(queries.cluster_costs_daily(spark, root)) if r["schema"] is None]
    assert extra[0]["infra_total_cost_model"] == decimal.Decimal("6.00")


def test_a_currency_stored_in_two_spellings_counts_once(spark, root):
    line = {"tenant": "acct1", "cloud": "AWS", "source_uuid": "s", "usage_start": d("2024-01-02"), "currency": "USD",
            "cost": dec("10"), "amortized_cost": None, "credit_amount": None}
    write_tables(spark, root, customers=[customer(1, "acct1")], cloud_costs=[line], exchange_rates=[
        {"currency_type": "usd", "exchange_rate": dec("1")}, {"currency_type": "USD", "exchange_rate": dec("1")}])
    day = [r for r in rows(queries.cloud_costs_daily(spark, root)) if r["date"] == d("2024-01-02")][0]
    assert day["aws_unblended_cost"] == decimal.Decimal("10.00")


def test_capacity_by_role_inventory_storage_and_later_days(spark, root):
    storage = dict(source="Storage", pvc="claim1", cores=None, core_hours=None,
                   volume_request_storage_gigabyte_months=dec("1"), persistentvolumeclaim_capacity_gigabyte_months=dec("2"))
    write_tables(spark, root, customers=[customer(1, "acct1")],
                 ocp_usage=[_usage("2024-01-10", "n1"), _usage("2024-01-10", "m1"), _usage("2024-01-10", "unlisted"),
                            _usage("2024-01-11", None, **storage), _usage("2024-01-31", "n1")],
                 cluster_inventory=[_inv("n1", "node", arch="amd64"), _inv("m1", "node", arch="amd64", role="master")])
    staged = rows(queries.cluster_capacity_daily(spark, root))
    storage_day = [r for r in staged if r["date"] == d("2024-01-11")]
    assert [(r["architecture"], r["volume_request_gb"]) for r in storage_day] == [(None, decimal.Decimal("31.00"))]
    assert any(r["date"] is None for r in staged)  # the day after the run date
    totals = {r["date"]: r for r in rows(queries.fleet_totals_daily(spark, root))}
    assert totals[d("2024-01-10")]["total_cluster_count"] == 1
    assert totals[d("2024-01-11")]["total_pvc_count"] == 1
    assert None not in totals


def test_a_username_under_two_customers_of_a_domain_counts_once(spark, root):
    write_tables(spark, root, customers=[customer(1, "acct1"), customer(2, "acct2", org="O2")],
                 users=[user("both", "x@a.example", 1), user("both", "x@a.example", 2), user("one", "y@a.example", 1),
                        user("two", "z@b.example", 2)])
    got = {r["domain"]: r["count"] for r in rows(queries.count_filtered_users_by_domain(spark, root))}
    assert got == {"a.example": 3, "b.example": 2}


def test_errors_that_are_not_json_keep_their_cluster(spark, root):
    write_tables(spark, root, customers=[customer(1, "acct1")], providers=[provider("p1", 1, ptype="OCP")],
                 manifests=[manifest(1, "p1", "2024-01-30 08:00:00", cluster_id="c1", operator_errors="not {json")])
    got = rows(queries.count_errored_clusters(spark, root))
    assert len(got) == 1 and "not {json" in map(str, got[0].values())


def test_cost_subtotals_add_up_to_the_cent(spark, root):
    line = lambda tenant, cloud, account, day, cost: dict(
        tenant=tenant, cloud=cloud, source_uuid=account, usage_start=d(day), currency="usd", cost=dec(cost))
    write_tables(spark, root, customers=[customer(1, "acct1"), customer(2, "acct2", tenant=2)],
                 exchange_rates=[dict(currency_type="usd", exchange_rate=dec("1"))],
                 cloud_costs=[line("acct1", "AWS", "x", "2024-01-05", "0.004"), line("acct1", "AWS", "y", "2024-01-05", "0.004"),
                              line("acct1", "GCP", "z", "2023-12-05", "2"), line("acct2", "AWS", "w", "2024-01-06", "1.006")])
    found = {(r.level, r.tenant, r.cloud, r.source_uuid, r.month): (r.accounts, str(r.cost)) for r in queries.cloud_cost_cube(spark, root).collect()}
    # Two account months of 0.4 cents are nothing each, and nothing together.
    assert found["tenant+cloud+month", "acct1", "AWS", None, "2024-01"] == (2, "0.00")
    assert found["month", None, None, None, "2024-01"] == (3, "1.01")
    assert found["cloud", None, "AWS", None, None] == (3, "1.01")
    assert found["tenant", "acct1", None, None, None] == (3, "2.00")
    assert found["all", None, None, None, None] == (4, "3.01")
    assert len(found) == 4 + 3 + 3 + 2 + 2 + 2 + 2 + 1
