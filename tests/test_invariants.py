"""Invariants that must hold whatever the data."""

from __future__ import annotations

import os

from costlens import queries
from costlens.sources.schemas import TABLES
from tests.compare import assert_same
from tests.fixtures import customer, d, dec


def _copy_with(spark, src: str, dst: str, extra: dict) -> str:
    for name, schema in TABLES.items():
        df = spark.read.schema(schema).parquet(f"{src}/{name}.parquet")
        if name in extra:
            df = df.unionByName(spark.createDataFrame(extra[name], schema))
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_adding_a_tenant_changes_no_other_tenant(spark, sf001, tmp_path):
    # A made-up tenant with one cost line per day of December.
    new = customer(999999, "acct999999", tenant=999999)
    lines = [
        ("acct999999", "AWS", "s", d(f"2023-12-{day:02d}"), "usd", dec("5"), dec("4"), None)
        for day in range(1, 32)
    ]
    cust_row = tuple(new[f.name] for f in TABLES["customers"].fields)
    grown = _copy_with(spark, sf001, str(tmp_path / "grown"),
                       {"customers": [cust_row], "cloud_costs": lines})
    before = queries.cloud_costs_daily(spark, sf001).collect()
    after = [r for r in queries.cloud_costs_daily(spark, grown).collect() if r["schema"] != "acct999999"]
    assert_same(after, before, abs_tol=0)
