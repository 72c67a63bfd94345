"""Alerts on providers that stopped uploading, from a stream of upload records.

The stream's clock is the newest completed upload of any provider, so a replay
gives the alerts of the first run.  Each provider keeps its last upload in the
state store and a timer for the moment at which it has been silent too long.

A stream drops rows older than its watermark before they reach the state, and a
provider whose only uploads arrive late would never be noticed.  The watermark
therefore lags behind the clock by ``_LATEST``, far more than any upload is
late, and every timer is set earlier by as much.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from costlens.sources.schemas import MANIFESTS
from costlens.streaming.jobs import arriving

_LATEST = dt.timedelta(days=3650)


def _millis(span: dt.timedelta) -> int:
    return span // dt.timedelta(milliseconds=1)


def _follow(silence: dt.timedelta):
    """What one provider's new uploads, or its timer, change about its alert."""
    until_timer = _millis(silence) - _millis(_LATEST) - 1  # a timer fires once the watermark is past it

    def run(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, alerted = state.get if state.exists else (None, False)
        changes = []
        newest = max((int(batch["at"].max()) for batch in batches if len(batch)), default=None)
        if newest is not None and (last is None or newest > last):
            if alerted:
                changes.append(("withdrawn", last))
            last, alerted = newest, False
        if not alerted:
            timer = last + until_timer
            if state.hasTimedOut or timer < state.getCurrentWatermarkMs():
                changes.append(("raised", last))
                alerted = True
            else:
                state.setTimeoutTimestamp(timer)
        state.update((last, alerted))
        yield pd.DataFrame({"provider_id": [key[0]] * len(changes), "action": [action for action, _ in changes],
                            "last_ms": [at for _, at in changes]})

    return run


def start_silence_alerts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    silence: dt.timedelta = dt.timedelta(hours=48),
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream of upload records (``availableNow`` trigger).

    It appends a row for each alert ``raised``, once a provider has completed no
    upload for ``silence`` or longer, and for each one ``withdrawn`` by a later
    upload.  Records without a provider or completion time change nothing, and
    records sent again, in any order, don't either.
    """
    uploads = arriving(spark, MANIFESTS, source_dir, file_glob, max_files_per_trigger).where(
        "provider_id IS NOT NULL AND completed_datetime IS NOT NULL")
    changes = (
        uploads.select("provider_id", "completed_datetime", F.unix_millis("completed_datetime").alias("at"))
        .withWatermark("completed_datetime", f"{_LATEST.days} days")
        .groupBy("provider_id")
        .applyInPandasWithState(_follow(silence), "provider_id string, action string, last_ms long", "last long, alerted boolean",
                                "append", GroupStateTimeout.EventTimeTimeout)
    )
    return (
        changes.select("provider_id", "action", F.timestamp_millis("last_ms").alias("last_upload"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )


def read_silence_alerts(spark: SparkSession, out_dir: str, silence: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """The alerts that stand: silent providers, their last upload and when it was too long ago.

    A provider's last upload only moves forward, and "withdrawn" sorts after
    "raised", so the greatest change of a provider is its latest one.
    """
    changes = spark.read.schema("provider_id string, action string, last_upload timestamp").parquet(out_dir)
    latest = F.max(F.struct("last_upload", "action")).alias("latest")
    return changes.groupBy("provider_id").agg(latest).where("latest.action = 'raised'").select(
        "provider_id", "latest.last_upload", (F.col("latest.last_upload") + F.lit(silence)).alias("silent_from"))
