"""Jobs around what projects are charged: shares in force, whole cents,
adjustments, forecasts, drivers of change, and where cost drops out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costshare.operators import in_force, outlook, postings, trace
from costshare.operators.allocation import allocate
from costshare.operators.ledger import group_totals, ledger_from_billing, versioned_billing
from costshare.operators.rules import current_rules
from costshare.plans.allocation import allocation_report, billing_input, rules_input
from costshare.plans.billing import LATEST_REPORT_LINES_CTE
from costshare.plans.common_sql import ALLOCATION_CTE, LEDGER_CTE, RULES_CTE, VERSIONED_BILLING_CTE
from costshare.schemas import DAY, GROUP
from costshare.sources.tables import read_table


def allocation_by_rules_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost per group and project, each day split by the shares that held on it.

    Unlike ``monthly_project_cost``, new rule files leave earlier months as they were.
    """
    return in_force.allocate_by_rules_in_force(ledger_from_billing(billing_input(spark, tables_dir)), rules_input(spark, tables_dir))


ALLOCATION_BY_RULES_IN_FORCE_SQL = "WITH " + LEDGER_CTE + "," + RULES_CTE + r""",
shares AS (
  SELECT resource_group, project, v, max(share) AS share FROM resolved WHERE v IS NOT NULL GROUP BY 1, 2, 3
),
spans AS (
  SELECT *, lead(v) OVER (PARTITION BY resource_group, project ORDER BY v) AS until FROM shares
)
SELECT date_trunc('month', l.servicePeriodEndDate)::DATE AS month, s.resource_group, s.project AS projects,
       sum(l.costInBillingCurrency * s.share / 100.0::DOUBLE) AS Allocation
FROM ledger l JOIN spans s ON l.resourceGroupName = s.resource_group AND l.servicePeriodEndDate >= s.v
     AND (s.until IS NULL OR l.servicePeriodEndDate < s.until)
GROUP BY 1, 2, 3
"""


def chargeback_in_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-cent postings per billed group that add up to its bill, what nobody owes included."""
    totals = group_totals(ledger_from_billing(billing_input(spark, tables_dir)))
    return postings.whole_cents(totals, allocate(current_rules(rules_input(spark, tables_dir)), totals))


def billing_cost_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service month, how many lines and how much cost reach a rule, and where the rest drops out."""
    return trace.trace_costs(read_table(spark, tables_dir, "billing_lines"), rules_input(spark, tables_dir))


BILLING_COST_TRACE_SQL = "WITH " + VERSIONED_BILLING_CTE + r""",
lines AS (SELECT *, count(*) AS n FROM versioned GROUP BY ALL),
copies AS (
  SELECT v AS version, costInBillingCurrency AS cost, servicePeriodEndDate AS day, resourceGroupName AS grp, source_file,
         unnest(range(1, n + 1)) AS copy
  FROM lines
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY copy > 1, day, grp
              ORDER BY version DESC NULLS LAST, source_file DESC NULLS LAST, cost DESC NULLS LAST) AS place,
         max(version) OVER (PARTITION BY copy > 1, day, grp) AS newest
  FROM copies
)
SELECT date_trunc('month', day)::DATE AS month,
       CASE WHEN copy > 1 THEN 'repeat' WHEN grp IS NULL THEN 'no_group'
            WHEN version IS DISTINCT FROM newest THEN 'superseded' WHEN place > 1 THEN 'passed_over'
            WHEN grp IN (SELECT resource_group FROM allocation_rules WHERE projects IS NOT NULL AND resource_group IS NOT NULL) THEN 'ruled'
            ELSE 'no_rule' END AS fate,
       count(*) AS lines, sum(cost) AS cost
FROM ranked GROUP BY 1, 2
"""


def project_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each project owed in the last 30 days and will owe in the next 30 by its 90-day trend."""
    billing = billing_input(spark, tables_dir)
    last_day = billing.where(F.col(GROUP).isNotNull()).agg(F.max(DAY)).scalar()
    return outlook.project_forecast(ledger_from_billing(billing), current_rules(rules_input(spark, tables_dir)), last_day)


PROJECT_COST_FORECAST_SQL = "WITH " + LEDGER_CTE + "," + RULES_CTE + r""",
owed AS (
  SELECT r.projects, date_diff('day', (SELECT max(servicePeriodEndDate) FROM ledger), l.servicePeriodEndDate) + 90 AS x,
         sum(l.costInBillingCurrency * r.allocation_pct / 100.0::DOUBLE) AS cost
  FROM ledger l JOIN current_rules r ON r.resource_group = l.resourceGroupName
  WHERE l.servicePeriodEndDate IS NOT NULL GROUP BY 1, 2
),
history AS (
  SELECT p.projects, d.x::DOUBLE AS x, coalesce(o.cost, 0) AS cost
  FROM (SELECT DISTINCT projects FROM owed WHERE x > 0 AND cost IS NOT NULL) p CROSS JOIN range(1, 91) d(x)
  LEFT JOIN owed o ON o.projects = p.projects AND o.x = d.x
),
lines AS (
  SELECT projects, regr_slope(cost, x) AS slope, regr_intercept(cost, x) AS base, sum(cost) FILTER (x > 60) AS last_30 FROM history GROUP BY 1
)
SELECT projects, last_30, greatest(30 * base + 3165 * slope, 0) AS forecast_30 FROM lines
"""


def cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscription's monthly cost change per meter, split into usage and price effects."""
    return outlook.change_drivers(read_table(spark, tables_dir, "billing_lines"))


COST_CHANGE_DRIVERS_SQL = "WITH " + LATEST_REPORT_LINES_CTE + r""",
months AS (
  SELECT date_trunc('month', servicePeriodEndDate)::DATE AS month, subscriptionName, meterId,
         sum(quantity)::BIGINT AS quantity, sum(costInBillingCurrency) AS cost
  FROM kept WHERE quantity IS NOT NULL AND costInBillingCurrency IS NOT NULL GROUP BY 1, 2, 3
),
pairs AS (
  SELECT month, subscriptionName, meterId, sum(pq)::BIGINT AS prev_quantity, sum(q)::BIGINT AS quantity, sum(pc) AS prev_cost, sum(c) AS cost FROM (
    SELECT month, subscriptionName, meterId, 0 AS pq, quantity AS q, 0::DOUBLE AS pc, cost AS c FROM months
    UNION ALL SELECT (month + INTERVAL 1 MONTH)::DATE, subscriptionName, meterId, quantity, 0, cost, 0 FROM months) GROUP BY 1, 2, 3
),
effects AS (
  SELECT *, CASE WHEN prev_quantity <> 0 AND quantity <> 0 THEN (quantity - prev_quantity) * prev_cost / prev_quantity ELSE cost - prev_cost END AS usage_effect
  FROM pairs WHERE month > (SELECT min(month) FROM months) AND month <= (SELECT max(month) FROM months)
)
SELECT *, cost - prev_cost - usage_effect AS price_effect FROM effects
"""


def monthly_cost_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A journal of restatements by the month that reported them."""
    return postings.monthly_adjustments(versioned_billing(billing_input(spark, tables_dir)))


MONTHLY_COST_ADJUSTMENTS_SQL = "WITH " + VERSIONED_BILLING_CTE + r""",
versions AS (
  SELECT servicePeriodEndDate AS day, resourceGroupName, v, coalesce(costInBillingCurrency, 0) AS cost FROM (
    SELECT *, row_number() OVER (PARTITION BY servicePeriodEndDate, resourceGroupName, v
        ORDER BY source_file DESC NULLS LAST, costInBillingCurrency DESC NULLS LAST) AS rn
    FROM versioned WHERE resourceGroupName IS NOT NULL AND servicePeriodEndDate IS NOT NULL AND v IS NOT NULL) WHERE rn = 1
),
changes AS (
  SELECT *, cost - lag(cost, 1, 0) OVER (PARTITION BY day, resourceGroupName ORDER BY v) AS change FROM versions
)
SELECT date_trunc('month', v)::DATE AS posted_month, date_trunc('month', day)::DATE AS service_month, resourceGroupName,
       count(*) AS versions, sum(change) AS amount
FROM changes GROUP BY 1, 2, 3
"""


def outdated_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares that a group's newest rule file no longer names but that still receive cost."""
    newest = F.max("latestDate").over(Window.partitionBy("resource_group"))
    report = allocation_report(spark, tables_dir).withColumn("newest_version", newest)
    old = (F.col("latestDate") < F.col("newest_version")) | (F.col("latestDate").isNull() & F.col("newest_version").isNotNull())
    return report.where(old).select("resource_group", "projects", "allocation_pct", "latestDate", "newest_version", "Allocation")


OUTDATED_RULES_SQL = "WITH " + ALLOCATION_CTE + r"""
SELECT resource_group, projects, allocation_pct, latestDate, newest_version, Allocation FROM (
  SELECT *, max(latestDate) OVER (PARTITION BY resource_group) AS newest_version FROM report)
WHERE newest_version IS NOT NULL AND latestDate IS DISTINCT FROM newest_version
"""
