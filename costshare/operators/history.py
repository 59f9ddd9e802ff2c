"""Version histories of the ledger and of the rules.

Every version of a key is kept with the interval in which it was current:
from its own version date to the next greater version of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costshare.operators.latest import latest_per_key
from costshare.operators.rules import resolve_rules
from costshare.schemas import COST, DAY, GROUP, SOURCE_FILE, VERSION


def ledger_versions(versioned: DataFrame) -> DataFrame:
    """One row per (day, group, version): the greatest file, then cost, wins."""
    rows = versioned.filter(F.col(GROUP).isNotNull() & F.col(VERSION).isNotNull())
    return latest_per_key(rows, [DAY, GROUP, VERSION], [SOURCE_FILE, COST], [DAY, GROUP, VERSION, SOURCE_FILE, COST])


def ledger_history(versioned: DataFrame) -> DataFrame:
    """Type 2 history of the ledger with ``valid_from`` / ``valid_to``."""
    per_version = ledger_versions(versioned)
    w = Window.partitionBy(DAY, GROUP).orderBy(F.col(VERSION))
    return per_version.select(
        DAY,
        GROUP,
        F.col(VERSION).alias("valid_from"),
        F.lead(VERSION).over(w).alias("valid_to"),
        COST,
    ).withColumn("is_current", F.col("valid_to").isNull())


def restatement_drift(versioned: DataFrame) -> DataFrame:
    """Cost of each key's first and newest report version, for restated keys."""
    per_version = ledger_versions(versioned)
    # One row per version here, so min_by / max_by pick exactly the first and
    # newest version's cost (nulls included), with fixed-width buffers.
    summary = per_version.groupBy(DAY, GROUP).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(VERSION).alias("first_version"),
        F.min_by(COST, VERSION).alias("first_cost"),
        F.max(VERSION).alias("last_version"),
        F.max_by(COST, VERSION).alias("last_cost"),
    )
    return summary.filter(F.col("versions") >= 2).select(
        DAY,
        GROUP,
        "versions",
        "first_version",
        "first_cost",
        "last_version",
        "last_cost",
        (F.col("last_cost") - F.col("first_cost")).alias("change"),
    )


def rules_history(rules: DataFrame) -> DataFrame:
    """Type 2 history of every (resource group, project) share."""
    resolved = resolve_rules(rules).filter(F.col(VERSION).isNotNull())
    per_version = resolved.groupBy("resource_group", "projects", VERSION).agg(
        F.max("allocation_pct").alias("allocation_pct")
    )
    w = Window.partitionBy("resource_group", "projects").orderBy(F.col(VERSION))
    return per_version.select(
        "resource_group",
        "projects",
        F.col(VERSION).alias("valid_from"),
        F.lead(VERSION).over(w).alias("valid_to"),
        "allocation_pct",
    )


def totals_after_each_batch(versioned: DataFrame, batch: str = "batch_date") -> DataFrame:
    """Each touched group's ledger total as it stood after every batch.

    Batches are applied in ``batch`` order. Instead of rebuilding the ledger
    once per batch, each key's winning row is tracked as batches arrive; a
    change of winner moves the group total by the difference. Sums are kept
    as exact decimals, very large costs in a second decimal without fraction,
    so the running totals carry no rounding drift; NaN and infinite costs are
    counted and decide the total while they are current. The work grows with
    the rows, not with batches times keys.
    """
    rows = versioned.filter(F.col(GROUP).isNotNull() & F.col(batch).isNotNull())
    exact = "decimal(38,18)"
    # Best row per (key, batch): a partial aggregate, safe for hot keys.
    per_batch = rows.groupBy(DAY, GROUP, batch).agg(
        F.max(F.struct(VERSION, SOURCE_FILE, COST)).alias("best")
    )
    key_w = Window.partitionBy(DAY, GROUP).orderBy(batch)
    running = per_batch.withColumn(
        "winner", F.max("best").over(key_w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("previous", F.lag("winner").over(key_w))
    new_cost = F.col(f"winner.{COST}")
    old_cost = F.col(f"previous.{COST}")
    def parts(cost: Column) -> dict[str, Column]:
        fits, finite = F.abs(cost) < 1e20, F.abs(cost) < float("inf")
        fine, coarse = cost.try_cast(exact), cost.try_cast("decimal(38,0)")
        flag = lambda test: F.coalesce(test, F.lit(False)).cast("int")
        return {
            "fine": F.coalesce(F.when(fits, fine), F.lit(0).cast(exact)),
            "coarse": F.coalesce(F.when(finite & ~fits, coarse), F.lit(0).cast("decimal(38,0)")),
            "beyond": F.coalesce(F.when(finite & coarse.isNull(), cost), F.lit(0.0)),
            "nan": flag(F.isnan(cost)),
            "up": flag(cost == float("inf")),
            "down": flag(cost == float("-inf")),
            "priced": flag(cost.isNotNull()),
        }

    new, old = parts(new_cost), parts(old_cost)
    deltas = running.select(GROUP, batch, *[(new[p] - old[p]).alias(p) for p in new])
    per_group = deltas.groupBy(GROUP, batch).agg(*[F.sum(p).alias(p) for p in new])
    group_w = Window.partitionBy(GROUP).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_group.select(GROUP, batch, *[F.sum(p).over(group_w).alias(p) for p in new])
    total = (
        F.when((F.col("nan") > 0) | ((F.col("up") > 0) & (F.col("down") > 0)), F.lit(float("nan")))
        .when(F.col("up") > 0, F.lit(float("inf")))
        .when(F.col("down") > 0, F.lit(float("-inf")))
        .otherwise(F.col("fine").cast("double") + F.col("coarse").cast("double") + F.col("beyond"))
    )
    return cumulative.select(
        F.col(batch),
        GROUP,
        F.when(F.col("priced") > 0, total).alias("TotalBilling"),
    )
