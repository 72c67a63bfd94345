"""Alerts on silent providers, whatever the order in which uploads arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from costlens.sources.schemas import MANIFESTS
from costlens.streaming.silence import read_silence_alerts, start_silence_alerts

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 1)


def _land(spark, folder, n, uploads):
    """One more file of made-up uploads: provider and hours after the start."""
    rows = [(provider, None if hours is None else START + hours * HOUR) for provider, hours in uploads]
    known = spark.createDataFrame(rows, "provider_id string, completed_datetime timestamp")
    written = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MANIFESTS])
    written.coalesce(1).write.parquet(f"{folder}/written{n}")
    os.makedirs(f"{folder}/landing", exist_ok=True)
    for name in os.listdir(f"{folder}/written{n}"):
        if name.endswith(".parquet"):
            os.link(f"{folder}/written{n}/{name}", f"{folder}/landing/{n}-{name}")


def test_alerts_are_raised_withdrawn_and_raised_again(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")

    def after(n, *uploads):
        _land(spark, folder, n, uploads)
        start_silence_alerts(spark, f"{folder}/landing", out, f"{folder}/checkpoint").awaitTermination()
        return {(r.provider_id, (r.last_upload - START) // HOUR, (r.silent_from - START) // HOUR)
                for r in read_silence_alerts(spark, out).collect()}

    assert after(0, ("a", 0), ("b", 1), ("b", 1), (None, 500), ("c", None)) == set()
    assert after(1, ("b", 48)) == {("a", 0, 48)}                              # 48 hours to the moment
    assert after(2, ("a", 47), ("b", 2)) == set()                             # a late record withdraws it
    assert after(3, ("b", 90), ("late", -900)) == {("late", -900, -852)}      # silent already when it arrives
    assert after(4, ("b", 95)) == {("late", -900, -852), ("a", 47, 95)}
    assert after(5, ("late", -800), ("a", 10)) == {("late", -800, -752), ("a", 47, 95)}
    actions = sorted((r.provider_id, r.action) for r in spark.read.parquet(out).collect())
    assert actions == [("a", "raised"), ("a", "raised"), ("a", "withdrawn"), ("late", "raised"), ("late", "raised"), ("late", "withdrawn")]
