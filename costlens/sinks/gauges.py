"""Gauge samples: report rows as labelled integers for a metrics system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _label_text(df: DataFrame, name: str):
    """Label values are text: booleans read 'true'/'false', arrays JSON."""
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")


def gauge_samples(
    df: DataFrame,
    metric: str,
    labels: Sequence[str],
    namespace: str,
    value: str = "count",
) -> DataFrame:
    """(metric, labels map, value) per distinct label set of a report.

    A row with a NULL label value cannot be published and is dropped.  Rows
    with equal label sets are summed into one sample.  Every sample carries a
    ``namespace`` label.
    """
    texts = [_label_text(df, name).alias(f"_l{i}") for i, name in enumerate(labels)]
    rows = df.select(*texts, F.col(value).alias("_v"))
    for i in range(len(labels)):
        rows = rows.where(F.col(f"_l{i}").isNotNull())
    grouped = rows.groupBy(*[f"_l{i}" for i in range(len(labels))]).agg(
        F.sum("_v").cast("bigint").alias("value")
    )
    pairs = []
    for i, name in enumerate(labels):
        pairs += [F.lit(name), F.col(f"_l{i}")]
    pairs += [F.lit("namespace"), F.lit(namespace)]
    return grouped.select(
        F.lit(metric).alias("metric"),
        F.create_map(*pairs).alias("labels"),
        "value",
    )
