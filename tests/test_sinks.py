"""Round trips of the file sinks and the totals history."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from costlens.plans.key_metrics import TOTAL_MEASURES
from costlens.sinks import files
from costlens.sinks.gauges import gauge_samples
from costlens.sinks.history import read_history, upsert_history

AS_OF = dt.datetime(2024, 1, 30, 12, tzinfo=dt.timezone.utc)


def test_csv_has_header_even_when_empty(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame([], "account_id string, domain array<string>, org_id string")
    files.export_csv(df, path)
    back = files.read_csv_text(spark, path)
    assert back.columns == ["account_id", "domain", "org_id"]
    assert back.count() == 0


def test_csv_arrays_as_json_and_empty_strings_survive(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame([("a", ["x.example", "y.example"], "")],
                               "account_id string, domain array<string>, org_id string")
    files.export_csv(df, path)
    back = files.read_csv_text(spark, path).collect()
    assert back[0]["domain"] == '["x.example","y.example"]'
    assert back[0]["org_id"] == ""


def test_csv_keeps_any_text(spark, tmp_path):
    texts = ["  lead", "trail  ", "two\nlines", "win\r\nlines", 'a "quoted" word', "back\\slash", 'end\\"', "a,b", "", None, " "]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, name string")
    files.export_csv(df, str(tmp_path / "out"))
    back = {int(r["id"]): r["name"] for r in files.read_csv_text(spark, str(tmp_path / "out")).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_csv_to_parquet_infers_types(spark, tmp_path):
    df = spark.createDataFrame([("AWS", True, 3), ("OCP", None, 2)], "type string, setup_complete boolean, count bigint")
    files.export_csv(df, str(tmp_path / "csv"))
    back = files.csv_to_parquet(spark, str(tmp_path / "csv"), str(tmp_path / "pq"))
    assert dict(back.dtypes) == {"type": "string", "setup_complete": "boolean", "count": "int"}
    assert sorted(back.collect(), key=lambda r: r["type"])[1]["setup_complete"] is None


def test_snapshot_rerun_replaces_only_that_day(spark, tmp_path):
    root = str(tmp_path / "snap")
    one = spark.createDataFrame([(1,)], "count bigint")
    files.export_snapshot(one, root, "r", AS_OF - dt.timedelta(days=1))
    files.export_snapshot(one, root, "r", AS_OF)
    files.export_snapshot(spark.createDataFrame([], "count bigint"), root, "r", AS_OF)
    assert os.path.isdir(os.path.join(root, "metric=r", "year=2024", "month=1", "day=30"))
    back = files.read_snapshots(spark, root)
    assert [(r["day"], r["count"]) for r in back.collect()] == [(29, 1)]


def _totals(spark, rows):
    data = []
    for day, value in rows:
        rec = {m: None for m in TOTAL_MEASURES}
        rec["date"] = day
        rec["total_aws_unblended_cost"] = None if value is None else decimal.Decimal(value)
        data.append(rec)
    schema = "date date, " + ", ".join(
        f"{m} {'bigint' if m.endswith('_count') else 'decimal(38,2)'}" for m in TOTAL_MEASURES
    )
    return spark.createDataFrame([tuple(r[c] for c in ["date", *TOTAL_MEASURES]) for r in data], schema)


def test_merge_computes_the_updates_once(spark, tmp_path):
    path, computed = str(tmp_path / "history"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    days = [(dt.date(2024, 1, 1), "1"), (dt.date(2024, 1, 2), "2")]
    upsert_history(spark, path, _totals(spark, days))
    update = _totals(spark, days)
    upsert_history(spark, path, update.mapInArrow(count, update.schema))
    assert computed.value == 2 and read_history(spark, path).count() == 2


def test_history_upsert_replaces_dates_wholesale_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "history")
    d1, d2, d3 = dt.date(2023, 11, 5), dt.date(2023, 12, 1), dt.date(2024, 1, 2)
    upsert_history(spark, path, _totals(spark, [(d1, "1"), (d2, "2")]))
    update = _totals(spark, [(d2, None), (d3, "3")])
    upsert_history(spark, path, update)
    first = sorted((r["date"], r["total_aws_unblended_cost"]) for r in read_history(spark, path).collect())
    upsert_history(spark, path, update)
    second = sorted((r["date"], r["total_aws_unblended_cost"]) for r in read_history(spark, path).collect())
    assert first == [(d1, decimal.Decimal("1.00")), (d2, None), (d3, decimal.Decimal("3.00"))]
    assert second == first
    assert not [p for p in os.listdir(tmp_path) if "staging" in p]


def test_gauges_drop_null_labels_and_sum_equal_label_sets(spark):
    df = spark.createDataFrame(
        [(1, "a", "o", "AWS"), (1, "a", "o", "AWS"), (5, None, "o", "AWS"), (2, "b", "", None)],
        "count bigint, account_id string, org_id string, source_type string",
    )
    out = gauge_samples(df, "m", ["account_id", "org_id", "source_type"], "production")
    got = sorted((dict(r["labels"])["account_id"], r["value"]) for r in out.collect())
    assert got == [("a", 2)]
    labels = dict(out.collect()[0]["labels"])
    assert labels["namespace"] == "production"


def test_gauge_label_text_for_booleans_and_arrays(spark):
    df = spark.createDataFrame([(3, True, ["x"])], "count bigint, setup_complete boolean, domain array<string>")
    out = gauge_samples(df, "m", ["setup_complete", "domain"], "production").collect()[0]
    assert dict(out["labels"]) == {"setup_complete": "true", "domain": '["x"]', "namespace": "production"}
    assert out["value"] == 3 and out["metric"] == "m"


def test_day_partitioned_fact_table_is_pruned_and_keeps_column_order(spark, sf001, tmp_path):
    from costlens import queries
    from costlens.sources.tables import scan_table

    root = str(tmp_path / "tables")
    for name in ("customers", "exchange_rates", "cloud_costs"):
        writer = spark.read.parquet(f"{sf001}/{name}.parquet").write.mode("overwrite")
        if name == "cloud_costs":
            writer = writer.partitionBy("usage_start")
        writer.parquet(os.path.join(root, f"{name}.parquet"))
    assert scan_table(spark, root, "cloud_costs").columns == scan_table(spark, sf001, "cloud_costs").columns
    window = queries.month_window(spark, root)
    plan = spark._jvm.PythonSQLUtils.explainString(window._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(usage_start" in plan
    assert window.count() == queries.month_window(spark, sf001).count()


def test_history_merge_that_died_while_swapping_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    from costlens.sinks import history

    path = str(tmp_path / "history")
    first, second, third = (dt.date(2024, 1, n) for n in (1, 2, 3))
    upsert_history(spark, path, _totals(spark, [(first, "1")]))
    swap = history._swap_in

    def die(*_):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(history, "_swap_in", die)
    with pytest.raises(RuntimeError):
        upsert_history(spark, path, _totals(spark, [(second, "2")]))
    monkeypatch.setattr(history, "_swap_in", swap)
    for _ in range(2):
        upsert_history(spark, path, _totals(spark, [(third, "3")]))
        assert sorted(r["date"] for r in read_history(spark, path).collect()) == [first, second, third]
