"""Which operator version each cluster ran, from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.sources.tables import Tables


def _runs(rows: DataFrame, group: list[str | Column]) -> DataFrame:
    """Neighbouring rows of a group, in the order of ``since``, with equal
    ``operator_version`` merged into one that keeps the first ``since``."""
    order = Window.partitionBy(*group).orderBy("since")
    starts = F.coalesce(F.col("operator_version") != F.lag("operator_version").over(order), F.lit(True))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*group, "run").agg(
        F.min(F.struct("since", "operator_version")).alias("first"), F.sum("uploads").alias("uploads")).select(
        "cluster_id", "first.since", "first.operator_version", "uploads")


def operator_version_history(t: Tables, p: RunParams) -> DataFrame:
    """One row per longest run of a cluster's uploads with the same version.

    Uploads are merged within each day first and the days' runs then, so a
    cluster with very many uploads is never sorted upload by upload in one task.
    """
    uploads = t.manifests.where("cluster_id IS NOT NULL AND operator_version IS NOT NULL AND creation_datetime IS NOT NULL").select(
        "cluster_id", "operator_version", F.struct("creation_datetime", "id").alias("since"), F.lit(1).cast("bigint").alias("uploads"))
    daily = _runs(uploads, ["cluster_id", F.to_date("since.creation_datetime").alias("day")])
    following = F.lead("since.creation_datetime").over(Window.partitionBy("cluster_id").orderBy("since"))
    return _runs(daily, ["cluster_id"]).select(
        "cluster_id", F.col("since.id").alias("first_manifest_id"), "operator_version",
        F.col("since.creation_datetime").alias("valid_from"), following.alias("valid_to"), "uploads")
