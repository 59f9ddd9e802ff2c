"""Where costs are heading and why they changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costshare.operators.reports import latest_report_rollup
from costshare.schemas import COST, DAY, GROUP
from costshare.session import new_run_dir
from costshare.sources.tables import write_table

ITEM = ["subscriptionName", "meterId"]


def project_forecast(ledger: DataFrame, rules: DataFrame, last_day: Column, history: int = 90, ahead: int = 30) -> DataFrame:
    """Each project's cost of the ``ahead`` days up to ``last_day`` and what its trend gives for the next.

    The trend is the least-squares line through the daily costs of the last
    ``history`` days, days without cost counting as 0. It depends only on the sum
    of the costs and on their sum weighted by the day, which are built per
    group and then split by the shares, so no day is generated. A forecast is never
    below 0. Projects without any cost in the history are left out.
    """
    dated = ledger.where(F.col(DAY).isNotNull() & F.col(GROUP).isNotNull())
    ago = F.datediff(last_day, F.col(DAY))
    # Days counted from the middle of the history, so that their sum is 0.
    middle = (history - 1) / 2
    recent = dated.withColumn("ago", ago).where(F.col("ago").between(0, history - 1))
    sums = recent.groupBy(GROUP).agg(
        F.sum(COST).alias("total"), F.sum((middle - F.col("ago")) * F.col(COST)).alias("weighted"), F.sum(F.when(F.col("ago") < ahead, F.col(COST))).alias("last")
    )
    part = lambda name: F.sum(F.col(name) * F.col("allocation_pct") / F.lit(100.0)).alias(name)
    owed = rules.join(sums, rules["resource_group"] == sums[GROUP]).groupBy("projects").agg(part("total"), part("weighted"), part("last"))
    slope = F.col("weighted") / (history * (history**2 - 1) / 12)
    forecast = F.col("total") * ahead / history + slope * (ahead * (history + ahead) / 2)
    return owed.where(F.col("total").isNotNull()).select(
        "projects", F.coalesce("last", F.lit(0.0)).alias(f"last_{ahead}"), F.greatest(forecast, F.lit(0.0)).alias(f"forecast_{ahead}")
    )


def change_drivers(billing: DataFrame) -> DataFrame:
    """Month-to-month cost change per subscription and meter, split into usage and price.

    Counts the lines of the newest reports that have a quantity and a cost.
    Every month's sums are also sent to the next month as its previous
    ones, so either month may be absent.
    """
    priced = F.when(F.col(COST).isNotNull(), F.col("quantity"))
    rolled = latest_report_rollup(billing, [*[(c, F.col(c)) for c in ITEM], ("quantity", priced)]).where(F.col("quantity").isNotNull())
    summed = rolled.groupBy(F.trunc(DAY, "month").alias("month"), *ITEM).agg(
        F.sum(F.col("quantity") * F.col("lines")).alias("quantity"), F.sum("cost").alias("cost")
    )
    # Read three times below.
    months = write_table(summed, new_run_dir(billing.sparkSession, "meter-months"))
    before = months.select(F.add_months("month", 1).alias("month"), *ITEM, F.col("quantity").alias("prev_quantity"), F.col("cost").alias("prev_cost"))
    both = months.unionByName(before, allowMissingColumns=True)
    filled = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    pairs = both.groupBy("month", *ITEM).agg(*[filled(c) for c in ("prev_quantity", "quantity", "prev_cost", "cost")])
    shown = pairs.where((F.col("month") > months.agg(F.min("month")).scalar()) & (F.col("month") <= months.agg(F.max("month")).scalar()))
    used = (F.col("prev_quantity") != 0) & (F.col("quantity") != 0)
    change = F.col("cost") - F.col("prev_cost")
    usage = F.when(used, (F.col("quantity") - F.col("prev_quantity")) * F.col("prev_cost") / F.when(used, F.col("prev_quantity"))).otherwise(change)
    return shown.withColumn("usage_effect", usage).withColumn("price_effect", change - F.col("usage_effect"))
