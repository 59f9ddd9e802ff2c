"""Data-quality jobs: quarantined billing rows, flagged rules, copies, ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costshare.operators import quality as Q
from costshare.operators.ledger import billing_ledger, versioned_billing
from costshare.operators.rows import exact_copies
from costshare.plans.common_sql import VERSIONED_BILLING_CTE
from costshare.schemas import COST, DAY, GROUP, SOURCE_FILE
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table


def billing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate billing rows before allocation.

    Rows that cannot be versioned or grouped go, each with one reason, to a
    quarantine table, which is returned; only the valid rows reach the ledger
    stored beside it.
    """
    root = new_run_dir(spark, "billing-checked")
    valid, quarantined = Q.split_billing(read_table(spark, tables_dir, "billing_lines"))
    write_table(billing_ledger(valid), f"{root}/ledger")
    return write_table(quarantined, f"{root}/quarantine")


BILLING_QUARANTINE_SQL = "WITH " + VERSIONED_BILLING_CTE + r"""
SELECT source_file, servicePeriodEndDate, resourceGroupName, costInBillingCurrency,
       CASE WHEN v IS NULL THEN 'no_version'
            WHEN resourceGroupName IS NULL THEN 'null_group'
            ELSE 'null_day' END AS reason
FROM versioned
WHERE v IS NULL OR resourceGroupName IS NULL OR servicePeriodEndDate IS NULL
"""


def rules_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rule rows that are malformed or ambiguous, listing every problem."""
    flagged = Q.rule_problems(read_table(spark, tables_dir, "allocation_rules"))
    return write_table(flagged, new_run_dir(spark, "rule-rejects"))


RULES_VALIDATION_SQL = r"""
WITH checked AS (
  SELECT resource_group, projects, allocation_pct, source_file,
         list_transform(string_split(projects, ';'), lambda p: trim(p, ' ')) AS pieces,
         list_filter([
           CASE WHEN TRY_CAST(try_strptime(regexp_extract(source_file, '(\d{8})-Project-Allocation\.csv', 1), '%Y%m%d') AS DATE) IS NULL THEN 'no_version' END,
           CASE WHEN projects IS NULL THEN 'null_projects' END,
           CASE WHEN allocation_pct IS NULL OR NOT (allocation_pct = 'Equal' OR TRY_CAST(allocation_pct AS DOUBLE) IS NOT NULL) THEN 'bad_share' END,
           CASE WHEN projects IS NOT NULL AND list_contains(list_transform(string_split(projects, ';'), lambda p: trim(p, ' ')), '') THEN 'empty_project' END,
           CASE WHEN projects IS NOT NULL AND len(list_distinct(list_transform(string_split(projects, ';'), lambda p: trim(p, ' ')))) < len(string_split(projects, ';')) THEN 'repeated_project' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM allocation_rules
)
SELECT resource_group, projects, allocation_pct, source_file, list_sort(problems) AS problems
FROM checked WHERE len(problems) > 0
"""


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing lines delivered more than once, identical in every column."""
    billing = read_table(spark, tables_dir, "billing_lines")
    return exact_copies(billing, [SOURCE_FILE, DAY, GROUP, "meterId", "ResourceId", COST])


EXACT_DUPLICATE_LINES_SQL = r"""
WITH counted AS (SELECT b AS line, count(*) AS copies FROM billing_lines b GROUP BY b)
SELECT line.source_file, line.servicePeriodEndDate, line.resourceGroupName, line.meterId, line.ResourceId,
       line.costInBillingCurrency, copies
FROM counted WHERE copies >= 2
"""


def late_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, how many rows arrived more than 14 days after their day."""
    return Q.late_restatements(versioned_billing(read_table(spark, tables_dir, "billing_lines")))


LATE_RESTATEMENTS_SQL = "WITH " + VERSIONED_BILLING_CTE + r""",
rows AS (
  SELECT resourceGroupName, date_diff('day', servicePeriodEndDate, v) AS lag FROM versioned
  WHERE resourceGroupName IS NOT NULL AND servicePeriodEndDate IS NOT NULL AND v IS NOT NULL
)
SELECT resourceGroupName, count(*) FILTER (WHERE lag > 14) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) AS rows
FROM rows GROUP BY 1 HAVING count(*) FILTER (WHERE lag > 14) > 0
"""


def version_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose newest report holds several rows of different cost."""
    return Q.version_ties(versioned_billing(read_table(spark, tables_dir, "billing_lines")))


VERSION_TIES_SQL = "WITH " + VERSIONED_BILLING_CTE + r""",
rows AS (SELECT * FROM versioned WHERE resourceGroupName IS NOT NULL AND v IS NOT NULL),
newest AS (SELECT servicePeriodEndDate, resourceGroupName, max(v) AS v FROM rows GROUP BY 1, 2)
SELECT r.servicePeriodEndDate, r.resourceGroupName, r.v AS latestDate, count(*) AS rows,
       count(DISTINCT r.costInBillingCurrency) AS distinct_costs,
       min(r.costInBillingCurrency) AS min_cost, max(r.costInBillingCurrency) AS max_cost
FROM rows r JOIN newest n
  ON r.servicePeriodEndDate IS NOT DISTINCT FROM n.servicePeriodEndDate
 AND r.resourceGroupName = n.resourceGroupName AND r.v = n.v
GROUP BY 1, 2, 3 HAVING count(DISTINCT r.costInBillingCurrency) >= 2
"""


def group_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule groups that miss their billing group only by case or outer spaces."""
    return Q.group_name_mismatch(
        read_table(spark, tables_dir, "billing_lines"), read_table(spark, tables_dir, "allocation_rules")
    )


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource groups billed in more than one currency.

    Totals add amounts without converting currencies, so a group whose lines
    carry several billing currencies has a total that mixes units.
    """
    from pyspark.sql import functions as F

    lines = read_table(spark, tables_dir, "billing_lines").filter(F.col(GROUP).isNotNull())
    per_group = lines.groupBy(GROUP).agg(
        F.array_sort(F.collect_set("billingCurrency")).alias("currencies"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_group.filter(F.size("currencies") > 1)


CURRENCY_MIX_SQL = r"""
SELECT resourceGroupName, list_sort(list_distinct(list(billingCurrency))) AS currencies, count(*) AS lines
FROM billing_lines WHERE resourceGroupName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT billingCurrency) > 1
"""
