"""The allocation report and the jobs built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from costshare.functions.versions import billing_version, rule_version
from costshare.operators import allocation as alloc
from costshare.operators.ledger import group_totals, ledger_from_billing
from costshare.operators.reports import month_totals
from costshare.operators.rules import current_rules
from costshare.plans.common_sql import (
    ALLOCATION_CTE,
    BILLING_VERSION_SQL,
    LEDGER_CTE,
    RULE_VERSION_SQL,
    RULES_CTE,
)
from costshare.schemas import GROUP, SOURCE_FILE, TOTAL
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

BILLING_INPUT = ["servicePeriodEndDate", "resourceGroupName", "costInBillingCurrency", "source_file"]
RULE_INPUT = [
    "subscription_name",
    "resource_group",
    "resource_name",
    "value_stream",
    "projects",
    "allocation_pct",
    "source_file",
]


def billing_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_lines").select(*BILLING_INPUT)


def rules_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "allocation_rules").select(*RULE_INPUT)


def allocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation report over all billing lines and rules, not stored."""
    return alloc.cost_allocation(billing_input(spark, tables_dir), rules_input(spark, tables_dir))


def cost_allocation(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Compute the allocation report and store it, replacing any earlier one.

    Each current (resource group, project) rule with its group's all-time
    cost total and its allocated amount. ``report_path`` defaults to a new
    folder under the session's shared folder.
    """
    path = report_path or new_run_dir(spark, "allocation-report")
    return write_table(allocation_report(spark, tables_dir), path, mode="overwrite")


COST_ALLOCATION_SQL = "WITH " + ALLOCATION_CTE + " SELECT * FROM report"

# Date of the earlier allocation report that allocation_change compares with.
COMPARISON_DATE = dt.date(2025, 4, 1)


def allocation_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = COMPARISON_DATE) -> DataFrame:
    """The allocation report from files versioned on or before ``as_of`` only."""
    day = F.lit(as_of)
    b = billing_input(spark, tables_dir)
    r = rules_input(spark, tables_dir)
    b = b.filter(billing_version(SOURCE_FILE) <= day)
    r = r.filter(rule_version(SOURCE_FILE) <= day)
    return alloc.cost_allocation(b, r)


# The same report over only the rows versioned on or before the comparison
# date: each source table is replaced by a filtered subquery of the same name.
_AS_OF_SQL = f"DATE '{COMPARISON_DATE.isoformat()}'"
_BILLING_AS_OF = f"(SELECT * FROM billing_lines WHERE {BILLING_VERSION_SQL} <= {_AS_OF_SQL}) AS billing_lines"
_RULES_AS_OF = f"(SELECT * FROM allocation_rules WHERE {RULE_VERSION_SQL} <= {_AS_OF_SQL}) AS allocation_rules"
ALLOCATION_AS_OF_SQL = (
    "WITH "
    + ALLOCATION_CTE.replace("FROM billing_lines", f"FROM {_BILLING_AS_OF}").replace(
        "FROM allocation_rules", f"FROM {_RULES_AS_OF}"
    )
    + " SELECT * FROM report"
)


def allocation_change(spark: SparkSession, tables_dir: str, as_of: dt.date = COMPARISON_DATE) -> DataFrame:
    """Allocation as of ``as_of`` beside the current allocation, per group and project."""
    return alloc.allocation_change(billing_input(spark, tables_dir), rules_input(spark, tables_dir), as_of)


def project_cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total each project owes across all resource groups."""
    report = allocation_report(spark, tables_dir)
    return report.groupBy("projects").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("Allocation").alias("allocated")
    )


PROJECT_COST_TOTALS_SQL = "WITH " + ALLOCATION_CTE + r"""
SELECT projects, count(*) AS groups, sum(Allocation) AS allocated FROM report GROUP BY projects
"""


def project_cost_by_value_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated cost per value stream and project."""
    report = allocation_report(spark, tables_dir)
    return report.groupBy("value_stream", "projects").agg(
        F.sum("Allocation").alias("allocated"), F.count(F.lit(1)).alias("rules")
    )


PROJECT_COST_BY_VALUE_STREAM_SQL = "WITH " + ALLOCATION_CTE + r"""
SELECT value_stream, projects, sum(Allocation) AS allocated, count(*) AS rules FROM report GROUP BY 1, 2
"""


def monthly_project_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's cost per service month split across its current rules."""
    months = month_totals(ledger_from_billing(billing_input(spark, tables_dir)))
    current = current_rules(rules_input(spark, tables_dir))
    joined = current.join(months, current["resource_group"] == months[GROUP], "inner")
    return joined.select(
        "month",
        "resource_group",
        "projects",
        (F.col("month_total") * F.col("allocation_pct") / F.lit(100.0)).alias("Allocation"),
    )


MONTHLY_PROJECT_COST_SQL = "WITH " + LEDGER_CTE + "," + RULES_CTE + r""",
months AS (
  SELECT resourceGroupName, date_trunc('month', servicePeriodEndDate)::DATE AS month,
         sum(costInBillingCurrency) AS month_total
  FROM ledger WHERE servicePeriodEndDate IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, r.resource_group, r.projects, m.month_total * r.allocation_pct / 100.0::DOUBLE AS Allocation
FROM current_rules r JOIN months m ON r.resource_group = m.resourceGroupName
"""


def cost_conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billed and ruled group: total, allocated sum and the difference."""
    totals = group_totals(ledger_from_billing(billing_input(spark, tables_dir))).filter(F.col(TOTAL).isNotNull())
    current = current_rules(rules_input(spark, tables_dir))
    joined = current.join(totals, current["resource_group"] == totals[GROUP], "inner")
    per_group = joined.groupBy("resource_group").agg(
        F.max(TOTAL).alias(TOTAL),
        F.sum(alloc.allocation_amount()).alias("allocated"),
    )
    return per_group.withColumn("unallocated", F.col(TOTAL) - F.col("allocated"))


COST_CONSERVATION_CHECK_SQL = "WITH " + ALLOCATION_CTE + r"""
SELECT resource_group, any_value(TotalBilling) AS TotalBilling, sum(Allocation) AS allocated,
       any_value(TotalBilling) - sum(Allocation) AS unallocated
FROM report WHERE TotalBilling IS NOT NULL GROUP BY resource_group
"""


def stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "totals_snapshot").select(GROUP, TOTAL)


def rules_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current rule with each matching stored total, or a null total."""
    current = current_rules(rules_input(spark, tables_dir))
    joined = alloc.rules_left_join(current, stored_totals(spark, tables_dir))
    return joined.select("resource_group", "projects", "allocation_pct", TOTAL)


RULES_LEFT_JOIN_SQL = "WITH " + RULES_CTE + r"""
SELECT r.resource_group, r.projects, r.allocation_pct, t.TotalBilling
FROM current_rules r LEFT JOIN totals_snapshot t ON r.resource_group = t.resourceGroupName
"""


def allocate_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals allocated to the current rules by percentage."""
    current = current_rules(rules_input(spark, tables_dir))
    return alloc.allocate(current, stored_totals(spark, tables_dir).distinct())


ALLOCATE_COSTS_SQL = "WITH " + RULES_CTE + r""",
stored AS (SELECT DISTINCT resourceGroupName, TotalBilling FROM totals_snapshot)
SELECT r.*, t.TotalBilling, t.TotalBilling * r.allocation_pct / 100.0::DOUBLE AS Allocation
FROM current_rules r LEFT JOIN stored t ON r.resource_group = t.resourceGroupName
"""


def unallocated_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed groups that no rule covers, with the cost left unallocated."""
    totals = group_totals(ledger_from_billing(billing_input(spark, tables_dir)))
    ruled = rules_input(spark, tables_dir).filter(F.col("projects").isNotNull()).select(
        F.col("resource_group").alias(GROUP)
    )
    return totals.join(ruled, GROUP, "left_anti")


UNALLOCATED_COST_SQL = "WITH " + LEDGER_CTE + r"""
SELECT * FROM totals t WHERE NOT EXISTS (
  SELECT 1 FROM allocation_rules r WHERE r.projects IS NOT NULL AND r.resource_group = t.resourceGroupName)
"""


def unbilled_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rules whose group has no billing line at all."""
    current = current_rules(rules_input(spark, tables_dir))
    billed = billing_input(spark, tables_dir).select(F.col(GROUP).alias("resource_group")).filter(
        F.col("resource_group").isNotNull()
    ).distinct()
    return current.join(billed, "resource_group", "left_anti").select(
        "resource_group", "projects", "allocation_pct", "latestDate"
    )


UNBILLED_RULES_SQL = "WITH " + RULES_CTE + r"""
SELECT resource_group, projects, allocation_pct, latestDate FROM current_rules r WHERE NOT EXISTS (
  SELECT 1 FROM billing_lines b WHERE b.resourceGroupName = r.resource_group)
"""


def monthly_value_stream_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargeback per service month, value stream and project.

    Each group's monthly ledger cost is split by its current rules, then
    summed per (month, value stream, project); a null value stream is its own
    row.
    """
    months = month_totals(ledger_from_billing(billing_input(spark, tables_dir)))
    current = current_rules(rules_input(spark, tables_dir))
    joined = current.join(months, current["resource_group"] == months[GROUP], "inner")
    amount = F.col("month_total") * F.col("allocation_pct") / F.lit(100.0)
    return joined.groupBy("month", "value_stream", "projects").agg(
        F.sum(amount).alias("Allocation"), F.count(F.lit(1)).alias("groups")
    )


MONTHLY_VALUE_STREAM_COST_SQL = "WITH " + LEDGER_CTE + "," + RULES_CTE + r""",
months AS (
  SELECT resourceGroupName, date_trunc('month', servicePeriodEndDate)::DATE AS month,
         sum(costInBillingCurrency) AS month_total
  FROM ledger WHERE servicePeriodEndDate IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, r.value_stream, r.projects,
       sum(m.month_total * r.allocation_pct / 100.0::DOUBLE) AS Allocation, count(*) AS groups
FROM current_rules r JOIN months m ON r.resource_group = m.resourceGroupName
GROUP BY 1, 2, 3
"""


def rule_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing that came before any rule of its group existed.

    For each resource group with at least one dated rule row (non-null
    projects), the date of its first rule file, the number of ledger days
    before that date and their cost (null if all null). Groups whose ledger
    starts on or after their first rule give no row.
    """
    ledger = ledger_from_billing(billing_input(spark, tables_dir)).filter(F.col("servicePeriodEndDate").isNotNull())
    first_rule = (
        rules_input(spark, tables_dir)
        .filter(F.col("projects").isNotNull())
        .select(F.col("resource_group").alias(GROUP), rule_version(SOURCE_FILE).alias("first_rule_date"))
        .filter(F.col("first_rule_date").isNotNull())
        .groupBy(GROUP)
        .agg(F.min("first_rule_date").alias("first_rule_date"))
    )
    early = ledger.join(first_rule, GROUP).filter(F.col("servicePeriodEndDate") < F.col("first_rule_date"))
    return early.groupBy(GROUP, "first_rule_date").agg(
        F.count(F.lit(1)).alias("days_before_rule"),
        F.sum("costInBillingCurrency").cast("double").alias("cost_before_rule"),
    )


RULE_COVERAGE_GAPS_SQL = "WITH " + LEDGER_CTE + r""",
first_rule AS (
  SELECT resource_group AS resourceGroupName,
         min(TRY_CAST(try_strptime(regexp_extract(source_file, '(\d{8})-Project-Allocation\.csv', 1), '%Y%m%d') AS DATE)) AS first_rule_date
  FROM allocation_rules WHERE projects IS NOT NULL GROUP BY 1
)
SELECT l.resourceGroupName, f.first_rule_date, count(*) AS days_before_rule,
       sum(l.costInBillingCurrency) AS cost_before_rule
FROM ledger l JOIN first_rule f USING (resourceGroupName)
WHERE l.servicePeriodEndDate IS NOT NULL AND f.first_rule_date IS NOT NULL
  AND l.servicePeriodEndDate < f.first_rule_date
GROUP BY 1, 2
"""
