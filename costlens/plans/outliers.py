"""Days on which a tenant's cloud cost was far out of line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.operators.currency import convert_currency
from costlens.sources.tables import Tables


def median(values: Column) -> Column:
    """Median of an array; of an even number of values, the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def cost_outliers_daily(t: Tables, p: RunParams, days: int = 28, least_days: int = 7, times: float = 5.0) -> DataFrame:
    """Tenant-days whose cost differs from the median of the ``days`` calendar
    days before by more than ``times`` the median deviation from it.

    Medians ignore the outliers that a mean would follow.  Days without a
    converted cost are unknown, not zero; a day with fewer than ``least_days``
    known ones before it is not judged.  Lines are summed per day first, so a
    window holds one tenant's days, of which ``days`` at most at a time.
    """
    daily = convert_currency(t.cloud_costs.where("cost IS NOT NULL"), t.exchange_rates, ["tenant", "usage_start"], "currency",
                             {"cost": F.col("cost")}).withColumn("cost", F.col("cost").cast("double"))
    before = Window.partitionBy("tenant").orderBy(F.unix_date("usage_start")).rangeBetween(-days, -1)
    judged = daily.withColumn("earlier", F.collect_list("cost").over(before)).where(F.size("earlier") >= least_days)
    judged = judged.withColumn("usual_cost", median(F.col("earlier")))
    judged = judged.withColumn("spread", median(F.transform("earlier", lambda x: F.abs(x - F.col("usual_cost")))))
    return judged.where((F.col("spread") > 0) & (F.abs(F.col("cost") - F.col("usual_cost")) > times * F.col("spread"))).select(
        "tenant", "usage_start", "cost", "usual_cost", "spread")
