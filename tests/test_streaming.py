"""The streams agree with their batch counterparts whatever the batching,
and a stop and restart neither loses nor repeats input."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from costlens import queries
from costlens.sources.schemas import CLOUD_COSTS, MANIFESTS
from costlens.sources.tables import scan_table
from costlens.streaming import jobs
from tests.compare import assert_same
from tests.fixtures import d, dec


def _split(spark, df, folder, parts):
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    # Link every part file into the one folder the stream watches.
    out = os.path.join(folder, "landing")
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        sub = os.path.join(folder, f"part{i}")
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.link(os.path.join(sub, name), os.path.join(out, f"{i}-{name}"))
    return out


def test_manifest_progress_stream_in_batches_with_restart(spark, sf001, tmp_path):
    manifests = spark.read.schema(MANIFESTS).parquet(f"{sf001}/manifests.parquet")
    landing = _split(spark, manifests, str(tmp_path / "in"), 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(3):
        jobs.start_manifest_progress(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_manifest_progress(spark, out).collect()
    assert_same(got, queries.manifest_progress(spark, sf001).collect())


def test_daily_cost_stream_with_late_files_and_restart(spark, sf001, tmp_path):
    lines = spark.read.schema(CLOUD_COSTS).parquet(f"{sf001}/cloud_costs.parquet")
    landing = _split(spark, lines, str(tmp_path / "in"), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        jobs.start_daily_cloud_cost(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    rates = scan_table(spark, sf001, "exchange_rates")
    got = jobs.read_daily_cloud_cost(spark, out, rates).collect()
    assert_same(got, queries.convert_currency(spark, sf001).collect(), abs_tol=1e-6)


def _land(spark, folder, n, *lines):
    """One more file of made-up cost lines for the stream to find."""
    rows = [("t", "AWS", "s", d(day), "usd", dec(cost), None, None) for day, cost in lines]
    written = os.path.join(folder, f"written{n}")
    spark.createDataFrame(rows, CLOUD_COSTS).coalesce(1).write.parquet(written)
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    for name in os.listdir(written):
        if name.endswith(".parquet"):
            os.link(os.path.join(written, name), os.path.join(folder, "landing", f"{n}-{name}"))
    return os.path.join(folder, "landing")


def test_late_lines_move_and_withdraw_alerts(spark, tmp_path):
    rates = spark.createDataFrame([("usd", dec("1"))], "currency_type string, exchange_rate decimal(12,6)")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def after(n, *lines):
        landing = _land(spark, str(tmp_path), n, *lines)
        jobs.start_spend_alerts(spark, landing, out, ckpt, rates, merge_every=2).awaitTermination()
        return [(r.month, r.alert_date.day, r.cost_to_date, r.previous_cost) for r in jobs.read_spend_alerts(spark, out, rates).collect()]

    assert after(0, ("2024-01-05", "10"), ("2024-02-03", "10"), ("2024-02-04", "1")) == [("2024-02", 4, 11, 10)]
    assert after(1, ("2024-02-02", "3")) == [("2024-02", 3, 13, 10)]
    assert after(2, ("2024-01-31", "20")) == []
    assert after(3, ("2024-01-31", "-25"), ("2024-02-01", "-1")) == [("2024-02", 3, 12, 5)]
    changes = sorted((r.batch_id, r.action) for r in jobs.read_alert_changes(spark, out).collect())
    assert changes == [(0, "raised"), (1, "moved"), (2, "withdrawn"), (3, "raised")]


def test_merged_batches_count_once_even_if_the_merge_died(spark, sf001, tmp_path, monkeypatch):
    lines = spark.read.schema(CLOUD_COSTS).parquet(f"{sf001}/cloud_costs.parquet")
    landing, out, ckpt = _split(spark, lines, str(tmp_path / "in"), 9), str(tmp_path / "out"), str(tmp_path / "ckpt")
    run = lambda: jobs.start_daily_cloud_cost(spark, landing, out, ckpt, max_files_per_trigger=1, merge_every=3).awaitTermination()
    merge, died = jobs._Partials._merge, []

    def die(self, session, upto):
        if upto in died:
            return merge(self, session, upto)
        died.append(upto)
        if upto == 3:
            merge(self, session, upto)  # complete, but the batch is never committed
        else:
            session.range(3).write.parquet(f"{out}/merged_before={upto}")
            os.remove(f"{out}/merged_before={upto}/_SUCCESS")
        raise RuntimeError("driver lost")

    monkeypatch.setattr(jobs._Partials, "_merge", die)
    with pytest.raises(StreamingQueryException):
        run()
    with pytest.raises(StreamingQueryException):
        run()
    assert died == [3, 6]
    run()
    got = jobs.read_daily_cloud_cost(spark, out, scan_table(spark, sf001, "exchange_rates")).collect()
    assert_same(got, queries.convert_currency(spark, sf001).collect(), abs_tol=1e-6)


def test_folders_of_a_long_stream_stay_few(spark, tmp_path):
    for n in range(13):
        landing = _land(spark, str(tmp_path), n, ("2024-01-05", "1"))
    out = str(tmp_path / "out")
    jobs.start_daily_cloud_cost(spark, landing, out, str(tmp_path / "ckpt"), max_files_per_trigger=1, merge_every=2).awaitTermination()
    rates = spark.createDataFrame([("usd", dec("1"))], "currency_type string, exchange_rate decimal(12,6)")
    assert [r.cost_base for r in jobs.read_daily_cloud_cost(spark, out, rates).collect()] == [13]
    assert len(os.listdir(out)) <= 7
