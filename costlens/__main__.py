"""Command line: run the daily report job.

    spark-submit --py-files costlens.zip costlens/__main__.py \\
        --tables s3a://bucket/tables --out s3a://bucket/reports --as-of 2024-01-30T12:00:00Z

or, on one machine, ``python -m costlens --tables ... --out ...``.  Every due
report is written under ``--out`` (CSV folders, dated snapshots, gauge
samples, the totals history) and a summary of the reports and their row counts
is printed.  The session's ``spark.checkpoint.dir`` must name a folder shared
by the cluster; without it a local session uses a temporary folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from costlens.config import RunParams
from costlens.plans import suite
from costlens.session import RECOMMENDED_CONF, checkpoint_dir
from costlens.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="costlens", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder the reports are published to")
    parser.add_argument("--as-of", help="run instant, ISO 8601 (default: the configured one)")
    parser.add_argument("--target", help="publish only the reports of this audience")
    parser.add_argument("--parallelism", type=int, default=4, help="reports published at a time")
    args = parser.parse_args(argv)

    # Reports are published from several threads; FAIR scheduling shares the
    # executors between their jobs (takes effect for a new session only).
    builder = SparkSession.builder.appName("costlens-daily").config("spark.scheduler.mode", "FAIR")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.as_of:
        spark.conf.set("costlens.asOf", args.as_of)
    checkpoint_dir(spark)
    params = RunParams.from_conf(spark)
    summary = suite.run_report_suite(
        Tables(spark, args.tables), params, suite.RunOutputs(args.out.rstrip("/")),
        target=args.target, parallelism=args.parallelism,
    )
    summary.orderBy("target", "report").show(100, truncate=False)


if __name__ == "__main__":
    main()
