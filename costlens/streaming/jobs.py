"""Structured Streaming jobs over arriving records.

Both jobs read Parquet files as they land in a folder, with the declared
schema, and keep their progress in a checkpoint folder, so a stopped job
resumes where it left off: a file is never read twice and never skipped.

* :func:`start_manifest_progress` turns each arriving manifest record into its
  file progress row.  The file sink is exactly-once (its commit log lives next
  to the data), and the read view keeps the most advanced row per manifest in
  case a manifest record is sent again.
* :func:`start_daily_cloud_cost` keeps per-(tenant, day, currency) partial
  sums.  Every micro-batch writes its partial sums under its own batch id with
  an overwrite, so a batch replayed after a failure replaces its own output
  instead of adding to it.  The read view merges the partials, converts each
  currency once and sums per tenant and day; a late line for an old day simply
  adds to that day.  No state store is needed and no day is ever closed.  Every
  so many batches, the partials of closed batches are merged into one folder.
* :func:`start_spend_alerts` keeps the same partial sums and writes, for every
  batch, which spending alerts its lines raised, moved or withdrew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.operators.currency import convert_currency
from costlens.operators.misc import progress_columns
from costlens.session import file_system
from costlens.sinks.history import exists
from costlens.sources.schemas import CLOUD_COSTS, MANIFESTS

_BATCH, _MERGED = "batch_id", "merged_before"
_COST = "decimal(38,9)"
_PARTIALS = f"tenant string, usage_start date, currency string, cost {_COST}"


def arriving(spark: SparkSession, schema, source_dir: str, file_glob: str | None,
             max_files_per_trigger: int | None) -> DataFrame:
    """Records of the Parquet files in a folder, as they land there."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


# ---------------------------------------------------------------------------
# Manifest progress
# ---------------------------------------------------------------------------
def start_manifest_progress(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with the ``availableNow`` trigger it processes every
    file present now (in as many batches as the file limit requires) and stops."""
    manifests = arriving(spark, MANIFESTS, source_dir, file_glob, max_files_per_trigger)
    rows = manifests.where(F.size("file_completed_datetimes") > 0).select(
        F.col("id").alias("manifest_id"), *progress_columns()
    )
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )


def read_manifest_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current progress per manifest: the most advanced row seen for it."""
    rows = spark.read.parquet(out_dir)
    best = F.max(F.struct("num_processed_files", "updated_datetime", "num_total_files"))
    return rows.groupBy("manifest_id").agg(best.alias("b")).select(
        "manifest_id",
        F.col("b.num_processed_files").alias("num_processed_files"),
        F.col("b.num_total_files").alias("num_total_files"),
        F.col("b.updated_datetime").alias("updated_datetime"),
    )


# ---------------------------------------------------------------------------
# Daily cloud cost
# ---------------------------------------------------------------------------
def _partial_folders(spark: SparkSession, out_dir: str, before: int | None = None) -> list[str]:
    """The folders that together hold each batch (below ``before``) once: the
    newest complete merge and the complete batches from there on."""
    fs, jpath = file_system(spark, out_dir)
    found = [s.getPath().toString() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    number = lambda kind: {int(path.rpartition("=")[2]): path for path in found if f"/{kind}=" in path and exists(spark, f"{path}/_SUCCESS")}
    merges = {n: path for n, path in number(_MERGED).items() if before is None or n <= before}
    start = max(merges, default=0)
    batches = [path for n, path in sorted(number(_BATCH).items()) if n >= start and (before is None or n < before)]
    return [merges[start], *batches] if merges else batches


def _read_partials(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    folders = _partial_folders(spark, out_dir, before)
    if not folders:
        return spark.createDataFrame([], _PARTIALS)
    return spark.read.schema(_PARTIALS).parquet(*folders)


def _sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("tenant", "usage_start", "currency").agg(F.sum("cost").cast(_COST).alias("cost"))


class _Partials:
    """Writes the partial sums of each batch, and merges those of closed ones.

    When a batch runs, all earlier ones are committed and never run again, so
    merging them is safe; a merge without its success mark is ignored and done
    anew.  Folders that a merge replaced are deleted at the next merge, which
    leaves readers that long to finish, and only if this stream run wrote them.
    """

    def __init__(self, out_dir: str, merge_every: int):
        self.out_dir, self.merge_every = out_dir.rstrip("/"), merge_every
        self.written: list[str] = []
        self.replaced: list[str] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._keep(_sums(batch), f"{self.out_dir}/{_BATCH}={batch_id}")
        if batch_id and batch_id % self.merge_every == 0:
            self._merge(batch.sparkSession, batch_id)

    def _keep(self, sums: DataFrame, path: str) -> None:
        sums.write.mode("overwrite").parquet(path)
        self.written.append(path)

    def _merge(self, spark: SparkSession, upto: int) -> None:
        merged = f"{self.out_dir}/{_MERGED}={upto}"
        if exists(spark, f"{merged}/_SUCCESS"):
            return
        closed = [path for path in self.written if int(path.rpartition("=")[2]) < upto]
        self._keep(_sums(_read_partials(spark, self.out_dir, upto)), merged)
        for path in self.replaced:
            fs, jpath = file_system(spark, path)
            fs.delete(jpath, True)
        self.written = [path for path in self.written if path not in closed]
        self.replaced = closed


def start_daily_cloud_cost(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, merge_every: int = 50,
) -> StreamingQuery:
    """Start the stream of cost lines (``availableNow`` trigger)."""
    return _start_costs(spark, _Partials(out_dir, merge_every).write, source_dir, checkpoint, file_glob, max_files_per_trigger)


def _start_costs(spark: SparkSession, write: Callable[[DataFrame, int], None], source_dir: str, checkpoint: str,
                 file_glob: str | None, max_files_per_trigger: int | None) -> StreamingQuery:
    lines = arriving(spark, CLOUD_COSTS, source_dir, file_glob, max_files_per_trigger)
    return (
        lines.select("tenant", "usage_start", "currency", "cost")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _in_base_currency(partials: DataFrame, rates: DataFrame) -> DataFrame:
    """(tenant, usage_start, cost_base): partial sums merged per currency,
    divided by the currency's rate, summed per tenant and day."""
    return convert_currency(partials, rates, ["tenant", "usage_start"], "currency", {"cost_base": F.col("cost")})


def read_daily_cloud_cost(spark: SparkSession, out_dir: str, rates: DataFrame) -> DataFrame:
    """Daily base-currency cost per tenant over all batches so far."""
    return _in_base_currency(_read_partials(spark, out_dir), rates).withColumn("cost_base", F.col("cost_base").cast("double"))


# ---------------------------------------------------------------------------
# Spending alerts
# ---------------------------------------------------------------------------
def spend_alerts(daily: DataFrame) -> DataFrame:
    """Per tenant and month, the first day through which its cost since the first
    of the month is greater than that of the whole month before.

    A month with no cost above zero before it gives no alert.
    """
    month = F.trunc("usage_start", "month")
    daily = daily.where("cost_base IS NOT NULL").withColumn("month", month)
    upto = Window.partitionBy("tenant", "month").orderBy("usage_start")
    running = daily.withColumn("cost_to_date", F.sum("cost_base").over(upto))
    before = daily.groupBy("tenant", F.add_months("month", 1).alias("month")).agg(F.sum("cost_base").alias("previous_cost"))
    passed = running.join(before.where("previous_cost > 0"), ["tenant", "month"]).where("cost_to_date > previous_cost")
    first = F.min(F.struct(F.col("usage_start").alias("alert_date"), "cost_to_date", "previous_cost")).alias("first")
    return passed.groupBy("tenant", "month").agg(first).select(
        "tenant", F.date_format("month", "yyyy-MM").alias("month"), "first.alert_date",
        F.col("first.cost_to_date").cast("double").alias("cost_to_date"), F.col("first.previous_cost").cast("double").alias("previous_cost"))


def start_spend_alerts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, rates: DataFrame,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, merge_every: int = 50,
) -> StreamingQuery:
    """Start the stream of cost lines that keeps spending alerts (``availableNow`` trigger).

    Each batch writes its changes under ``<out_dir>/changes``: alerts of the
    tenants it has lines of, before and after it.  Both come from the partial
    sums, so a batch that runs again writes the same.
    """
    partials = _Partials(f"{out_dir.rstrip('/')}/costs", merge_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        partials.write(batch, batch_id)
        touched = spark.read.schema(_PARTIALS).parquet(f"{partials.out_dir}/{_BATCH}={batch_id}").select("tenant").distinct()
        alerts = lambda upto: spend_alerts(_in_base_currency(
            _read_partials(spark, partials.out_dir, upto).join(touched, "tenant", "left_semi"), rates))
        old = alerts(batch_id).select("tenant", "month", F.col("alert_date").alias("old_date"))
        changes = alerts(batch_id + 1).join(old, ["tenant", "month"], "full").where("NOT alert_date <=> old_date")
        action = F.when(F.col("old_date").isNull(), "raised").when(F.col("alert_date").isNull(), "withdrawn").otherwise("moved")
        changes.select("tenant", "month", action.alias("action"), "alert_date", "old_date", "cost_to_date", "previous_cost").write.mode(
            "overwrite").parquet(f"{out_dir.rstrip('/')}/changes/{_BATCH}={batch_id}")

    return _start_costs(spark, write, source_dir, checkpoint, file_glob, max_files_per_trigger)


def read_spend_alerts(spark: SparkSession, out_dir: str, rates: DataFrame) -> DataFrame:
    """The alerts that stand after all batches so far."""
    return spend_alerts(_in_base_currency(_read_partials(spark, f"{out_dir.rstrip('/')}/costs"), rates))


def read_alert_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each batch (``batch_id``) raised, moved or withdrew."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/changes")
