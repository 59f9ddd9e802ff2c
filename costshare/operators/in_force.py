"""Allocation by the shares that were in force on each service day.

The rule files of a group cut its days into segments within which no share
changes. Costs are summed per segment first, so a share meets one sum per
segment and month instead of every day, and no day meets a version of another
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costshare.operators.history import rules_history
from costshare.schemas import COST, DAY, GROUP


def segment_costs(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Cost per group, month and segment; a segment is named by the rule version that starts it.

    Days and versions of a group are sorted together and each day takes the
    last version before it. A ledger has one row a day, so a group's share of
    that sort is bounded by its days. Days before the first version are left out.
    """
    versions = history.select(F.col("resource_group").alias("group"), F.col("valid_from").alias("day")).distinct()
    days = ledger.where(F.col(DAY).isNotNull()).select(F.col(GROUP).alias("group"), F.col(DAY).alias("day"), F.col(COST).alias("cost"), F.lit(1).alias("is_day"))
    together = days.unionByName(versions.withColumn("is_day", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("group").orderBy("day", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    placed = together.withColumn("segment", F.max(F.when(F.col("is_day") == 0, F.col("day"))).over(so_far))
    dated = placed.where((F.col("is_day") == 1) & F.col("segment").isNotNull())
    return dated.groupBy("group", "segment", F.trunc("day", "month").alias("month")).agg(F.sum("cost").alias("cost"))


def segment_shares(history: DataFrame) -> DataFrame:
    """The share of every project in every segment of its group; a project that a newer file leaves out keeps its share."""
    starts = history.groupBy("resource_group").agg(F.collect_set("valid_from").alias("starts"))
    covers = lambda start: (start >= F.col("valid_from")) & (F.col("valid_to").isNull() | (start < F.col("valid_to")))
    joined = history.join(starts, "resource_group")
    return joined.select("resource_group", "projects", "allocation_pct", F.explode(F.filter("starts", covers)).alias("segment"))


def allocate_by_rules_in_force(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Allocated cost per month, group and project; null where cost or share always was."""
    history = rules_history(rules).where(F.col("resource_group").isNotNull())
    costs = segment_costs(ledger, history)
    shares = segment_shares(history)
    joined = shares.join(costs, (shares["resource_group"] == costs["group"]) & (shares["segment"] == costs["segment"]))
    amount = F.col("cost") * F.col("allocation_pct") / F.lit(100.0)
    return joined.groupBy("month", "resource_group", "projects").agg(F.sum(amount).alias("Allocation"))
