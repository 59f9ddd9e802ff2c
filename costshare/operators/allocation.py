"""Splitting group totals across projects.

Every current rule gets its group's total (matched on exact text) and
``Allocation = TotalBilling * share / 100``. Rules of unbilled groups stay,
with null total and allocation; billed groups without a rule give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.operators.ledger import group_totals, ledger_from_billing, versioned_billing
from costshare.operators.rules import CURRENT_RULE_COLUMNS, current_rules, resolve_rules
from costshare.schemas import COST, DAY, GROUP, SOURCE_FILE, TOTAL, VERSION

ALLOCATION_COLUMNS = CURRENT_RULE_COLUMNS + [TOTAL, "Allocation"]


def rules_left_join(rules: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach ``TotalBilling`` to each rule; every matching totals row pairs.

    The totals side is one row per group in the jobs, so the join neither
    multiplies rows nor concentrates a hot group in one task. Spark's
    adaptive execution turns it into a broadcast join when the measured
    totals are small enough.
    """
    t = totals.select(F.col(GROUP).alias("__group"), F.col(TOTAL))
    joined = rules.join(t, rules["resource_group"] == t["__group"], "left")
    return joined.drop("__group")


def allocation_amount(total: str = TOTAL, share: str = "allocation_pct"):
    """``total * share / 100``, unrounded, in that order."""
    return F.col(total) * F.col(share) / F.lit(100.0)


def allocate(rules: DataFrame, totals: DataFrame) -> DataFrame:
    """Current rules with their group total and allocated amount."""
    joined = rules_left_join(rules, totals)
    return joined.withColumn("Allocation", allocation_amount()).select(*ALLOCATION_COLUMNS)


def cost_allocation(billing: DataFrame, rules: DataFrame) -> DataFrame:
    """Billing lines and raw rules to the allocation report."""
    totals = group_totals(ledger_from_billing(billing))
    return allocate(current_rules(rules), totals)


def allocation_change(billing: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """The allocation report as of a date beside the current one, in one pass.

    Each ledger key and each (resource group, project) keeps two winners in
    the same aggregate: the newest of all rows, and the newest of the rows
    versioned on or before ``as_of`` (``max`` skips the nulls of the
    conditional). Group totals are summed for both, so billing and rules are
    each scanned and shuffled once. Every key of the earlier report also
    exists now, so no outer join is needed.
    """
    day = F.lit(as_of)
    lines = versioned_billing(billing).filter(F.col(GROUP).isNotNull())
    best = F.struct(VERSION, SOURCE_FILE, COST)
    keys = lines.groupBy(DAY, GROUP).agg(
        F.max(best).alias("now"), F.max(F.when(F.col(VERSION) <= day, best)).alias("then")
    )
    totals = keys.groupBy(GROUP).agg(
        F.sum(f"now.{COST}").cast("double").alias("total_now"),
        F.sum(f"then.{COST}").cast("double").alias("total_then"),
    )
    resolved = resolve_rules(rules, keep_source=True)
    rule = F.struct(VERSION, "allocation_pct", SOURCE_FILE, "subscription_name", "resource_name", "value_stream")
    current = resolved.groupBy("resource_group", "projects").agg(
        F.max(rule).alias("now"), F.max(F.when(F.col(VERSION) <= day, rule)).alias("then")
    )
    t = totals.select(F.col(GROUP).alias("__group"), "total_now", "total_then")
    joined = current.join(t, current["resource_group"] == t["__group"], "left")
    old_share = F.col("then.allocation_pct")
    new_share = F.col("now.allocation_pct")
    old_alloc = F.when(F.col("then").isNotNull(), F.col("total_then") * old_share / F.lit(100.0))
    new_alloc = F.col("total_now") * new_share / F.lit(100.0)
    zero = F.lit(0.0)
    return joined.select(
        "resource_group",
        "projects",
        old_share.alias("old_share"),
        old_alloc.alias("old_allocation"),
        new_share.alias("new_share"),
        new_alloc.alias("new_allocation"),
        (F.coalesce(new_alloc, zero) - F.coalesce(old_alloc, zero)).alias("delta"),
    )
