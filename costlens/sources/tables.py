"""Table access: declared-schema scans of shared and tenant-scoped tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
of part files, optionally partitioned).  Reads are lazy; Catalyst pushes
column pruning and date predicates into the Parquet scan.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.session import file_system, run_folder
from costlens.sources.schemas import TABLES


def use_utc(spark: SparkSession) -> None:
    """Reports cut timestamps to UTC dates; pin the session clock to UTC so a
    run gives the same answer whatever time zone the machines use."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, unchanged.

    A table may be stored partitioned by one of its columns (the fact tables
    by ``usage_start``, one folder per day): date filters then prune whole
    folders.  Spark lists partition columns last, so the declared column
    order is restored.
    """
    schema = TABLES[name]
    use_utc(spark)
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


def scan_tenant_tables(table: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows of a tenant-scoped table that belong to the given tenants.

    ``tenants`` has a column ``tenant``.  It is applied as a left-semi join,
    so a tenant listed twice never duplicates rows and the join can never
    multiply the (large) fact side; no de-duplication (and no shuffle) of the
    list is needed.  The list grows with the number of customers, not with the
    facts; Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles otherwise.
    """
    return table.join(tenants.select("tenant"), "tenant", "left_semi")


class Tables:
    """Lazy accessor for the input tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # When set, results built through :meth:`shared` are staged and persisted,
        # so a run that reads one cohort from many reports computes it once.
        self.keep_shared = False
        self._shared: dict = {}
        self._staged: list[str] = []
        self._lock = threading.RLock()
        use_utc(spark)

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    def shared(self, key, build) -> DataFrame:
        """The DataFrame ``build()`` returns, built once per key.

        A kept result is staged first: it is then complete before reports read
        it side by side, and lies in as few partitions as its size needs, where
        a persisted shuffle would pass all of its partitions on to every reader.
        """
        with self._lock:
            if key not in self._shared:
                df = build()
                self._shared[key] = self.staged(df, "shared").persist() if self.keep_shared else df
            return self._shared[key]

    def release_shared(self) -> None:
        with self._lock:
            for df in self._shared.values():
                if self.keep_shared:
                    df.unpersist()
            self._shared.clear()

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to the shared work folder and read back.

        Unlike cached blocks, the copy survives the loss of the executors that
        computed it, and its readers carry none of its lineage.
        """
        path = f"{run_folder(self.spark, 'staging')}/{name}"
        df.write.parquet(path)
        with self._lock:
            self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release_staged(self) -> None:
        """Delete the staged copies, once everything that reads them is written."""
        with self._lock:
            paths, self._staged = self._staged, []
        for path in paths:
            fs, jpath = file_system(self.spark, path)
            fs.delete(jpath.getParent(), True)

    # Shared tables -------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def providers(self) -> DataFrame:
        return self.table("providers")

    @cached_property
    def sources(self) -> DataFrame:
        return self.table("sources")

    @cached_property
    def manifests(self) -> DataFrame:
        return self.table("manifests")

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return self.table("exchange_rates")

    @cached_property
    def exchange_rate_history(self) -> DataFrame:
        return self.table("exchange_rate_history")

    # Tenant tables -------------------------------------------------------
    @cached_property
    def cloud_costs(self) -> DataFrame:
        return self.table("cloud_costs")

    @cached_property
    def ocp_usage(self) -> DataFrame:
        return self.table("ocp_usage")

    @cached_property
    def cost_models(self) -> DataFrame:
        return self.table("cost_models")

    @cached_property
    def report_periods(self) -> DataFrame:
        return self.table("report_periods")

    @cached_property
    def cluster_inventory(self) -> DataFrame:
        return self.table("cluster_inventory")

    @cached_property
    def customer_notes(self) -> DataFrame:
        return self.table("customer_notes")

    @cached_property
    def tag_summaries(self) -> DataFrame:
        return self.table("tag_summaries")


def lit_ts(value) -> "F.Column":
    """A timestamp literal for an aware datetime (compared as a UTC instant)."""
    return F.lit(value).cast("timestamp")
