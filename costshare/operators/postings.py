"""Money to post: whole cents that add up, and adjustments of months already billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costshare.operators.history import ledger_history
from costshare.schemas import COST, DAY, GROUP, TOTAL

# Amounts below 10^20 with twelve decimals; a larger one is an error.
EXACT = "decimal(32,12)"
FULL_SHARE_TOLERANCE = 1e-9


def whole_cents(totals: DataFrame, report: DataFrame) -> DataFrame:
    """Each billed group's allocations and what no project owes, in cents that add up to its total.

    ``totals`` has one row per group, ``report`` the allocation per project. Every
    amount is first rounded down; the cents still missing from the group's
    rounded total go to the amounts that lost most. Where a group's shares
    add up to 100 percent its balance is exactly 0 and takes no cent.
    """
    billed = totals.where(F.col(TOTAL).isNotNull()).select(F.col(GROUP).alias("resource_group"), F.col(TOTAL).cast(EXACT).alias("total"))
    owed = report.where(F.col("Allocation").isNotNull()).select("resource_group", "projects", "Allocation", "allocation_pct", F.col("Allocation").cast(EXACT).alias("exact"))
    allocated = owed.groupBy("resource_group").agg(F.sum("exact").alias("allocated"), F.sum("allocation_pct").alias("shares"))
    full = F.coalesce(F.abs(F.col("shares") - 100) <= FULL_SHARE_TOLERANCE, F.lit(False))
    balance = billed.join(allocated, "resource_group", "left").select(
        "resource_group", F.lit(None).cast("string").alias("projects"), F.lit(None).cast("double").alias("Allocation"),
        F.when(full, F.lit(0)).otherwise(F.col("total") - F.coalesce("allocated", F.lit(0))).cast(EXACT).alias("exact"),
        F.round("total", 2).alias("rounded"),
    )
    items = balance.unionByName(owed.drop("allocation_pct"), allowMissingColumns=True)
    down = items.withColumn("cents", F.floor(F.col("exact") * 100)).withColumn("lost", F.col("exact") * 100 - F.col("cents"))
    group = Window.partitionBy("resource_group")
    missing = F.max("rounded").over(group) * 100 - F.sum("cents").over(group)
    place = F.row_number().over(group.orderBy(F.desc("lost"), F.col("projects").asc_nulls_last()))
    cents = F.col("cents") + F.when(F.col("place") <= F.col("missing"), 1).otherwise(0)
    shared = down.withColumn("missing", missing).withColumn("place", place)
    return shared.select("resource_group", "projects", "Allocation", (cents / 100).cast("decimal(38,2)").alias("amount"))


def monthly_adjustments(versioned: DataFrame) -> DataFrame:
    """What the reports of each month changed in the cost of each service month.

    Every version of a day's cost posts its difference to the version before
    it, a null cost counting as 0. Later reports never alter earlier postings.
    """
    history = ledger_history(versioned).where(F.col(DAY).isNotNull())
    cost = F.coalesce(COST, F.lit(0.0))
    before = F.lag(cost, 1, 0.0).over(Window.partitionBy(DAY, GROUP).orderBy("valid_from"))
    posted = history.select(
        F.trunc("valid_from", "month").alias("posted_month"), F.trunc(DAY, "month").alias("service_month"), GROUP, (cost - before).alias("change")
    )
    return posted.groupBy("posted_month", "service_month", GROUP).agg(F.count(F.lit(1)).alias("versions"), F.sum("change").alias("amount"))
