"""The billing ledger and group totals.

Billing lines are restated by later reports. The ledger keeps, per
(service day, resource group), the row of the newest report version; ties go
to the greatest file name, then the greatest cost, nulls last each time. A
group's total is the sum of its ledger costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.functions.versions import billing_version
from costshare.operators.latest import latest_per_key
from costshare.schemas import COST, DAY, GROUP, SOURCE_FILE, TOTAL, VERSION

LEDGER_KEYS = [DAY, GROUP]
LEDGER_ORDER = [VERSION, SOURCE_FILE, COST]
LEDGER_COLUMNS = [DAY, GROUP, COST, VERSION]


def project_columns(billing: DataFrame) -> DataFrame:
    """The three billing columns allocation needs, rows unchanged."""
    return billing.select(DAY, GROUP, COST)


def filter_by_group(billing: DataFrame, group: str) -> DataFrame:
    """Rows of one resource group, compared as exact text; null never matches."""
    return billing.filter(F.col(GROUP) == F.lit(group))


def versioned_billing(billing: DataFrame) -> DataFrame:
    """Allocation columns plus the file name and the version it encodes."""
    return billing.select(
        DAY, GROUP, COST, SOURCE_FILE, billing_version(SOURCE_FILE).alias(VERSION)
    )


def billing_ledger(versioned: DataFrame) -> DataFrame:
    """Latest-wins ledger of versioned billing rows with a non-null group."""
    grouped = versioned.filter(F.col(GROUP).isNotNull())
    return latest_per_key(grouped, LEDGER_KEYS, LEDGER_ORDER, LEDGER_COLUMNS + [SOURCE_FILE]).select(
        *LEDGER_COLUMNS
    )


def ledger_from_billing(billing: DataFrame) -> DataFrame:
    """``billing_ledger`` straight from raw billing lines."""
    return billing_ledger(versioned_billing(billing))


def group_totals(rows: DataFrame, group: str = GROUP, cost: str = COST) -> DataFrame:
    """Sum of cost per group; nulls are skipped and an all-null group is null.

    A decimal cost column is summed exactly and only the total becomes a double.
    """
    return rows.groupBy(group).agg(F.sum(cost).cast("double").alias(TOTAL))


def distinct_groups(billing: DataFrame) -> DataFrame:
    """The distinct group names, null included when present."""
    return billing.select(GROUP).distinct()


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per key of a ledger that received appended snapshots."""
    return latest_per_key(ledger, LEDGER_KEYS, [VERSION, COST], LEDGER_COLUMNS)


def refresh_totals(stored_totals: DataFrame, stored_ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute totals of the groups in ``batch`` from their merged history.

    ``batch`` holds ledger rows (day, group, cost, version). Only the touched
    groups' stored ledger rows are read back (a semi join, which prunes a
    group-partitioned table); each touched group's total comes from its
    merged ledger, and every other stored total is kept once.
    """
    rows = batch.filter(F.col(GROUP).isNotNull()).select(*LEDGER_COLUMNS)
    touched = rows.select(GROUP).distinct()
    history = stored_ledger.select(*LEDGER_COLUMNS).join(touched, GROUP, "left_semi")
    merged = latest_per_key(history.unionByName(rows), LEDGER_KEYS, [VERSION, COST], LEDGER_COLUMNS)
    fresh = group_totals(merged)
    kept = stored_totals.select(GROUP, TOTAL).join(touched, GROUP, "left_anti").distinct()
    return fresh.unionByName(kept)
