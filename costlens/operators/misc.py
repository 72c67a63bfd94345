"""Small row-level operators: pseudonyms and manifest progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pseudonymize(df: DataFrame, source: str, target: str = "id") -> DataFrame:
    """Replace ``source`` with the lower-case hex MD5 of its UTF-8 bytes.

    This is a pseudonym, not anonymisation: the digest is unsalted, so anyone
    who can guess a tenant name can recompute it.  The source column is
    dropped; ``target`` takes its place.
    """
    cols = [F.md5(F.col(source)).alias(target) if c == source else F.col(c) for c in df.columns]
    return df.select(*cols)


def progress_columns() -> list:
    """Files finished (non-NULL list elements), files in total and the latest
    finish time, computed from a manifest's per-file completion list."""
    files = F.col("file_completed_datetimes")
    done = F.filter(files, lambda t: t.isNotNull())
    return [
        F.size(done).cast("long").alias("num_processed_files"),
        F.size(files).cast("long").alias("num_total_files"),
        F.array_max(done).alias("updated_datetime"),
    ]


def manifest_progress(manifests: DataFrame) -> DataFrame:
    """Per manifest with at least one file: files finished, files in total and
    the latest finish time.

    Works on the per-manifest list column directly, so it needs no shuffle.
    """
    files = F.col("file_completed_datetimes")
    return manifests.where(F.size(files) > 0).select(
        F.col("id").alias("manifest_id"), *progress_columns()
    )
