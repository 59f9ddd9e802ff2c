"""DuckDB reference SQL shared by the jobs' own reference queries.

Each constant is a list of common table expressions named for what it
computes; the reference queries of the plan modules build on them. They read
the tables as views under their own names.
"""

# Version of a billing line and of a rule row: the date in the file name.
BILLING_VERSION_SQL = r"TRY_CAST(try_strptime(regexp_extract(source_file, '-Billing-Report-(\d{8})\.csv', 1), '%Y%m%d') AS DATE)"
RULE_VERSION_SQL = r"TRY_CAST(try_strptime(regexp_extract(source_file, '(\d{8})-Project-Allocation\.csv', 1), '%Y%m%d') AS DATE)"

# Billing lines with their version: the report date in the file name.
VERSIONED_BILLING_CTE = r"""
versioned AS (
  SELECT *,
         """ + BILLING_VERSION_SQL + r""" AS v,
         TRY_CAST(try_strptime(regexp_extract(source_file, '^(\d{8})', 1), '%Y%m%d') AS DATE) AS ingest
  FROM billing_lines
)"""

# The latest-wins ledger and the group totals over it.
LEDGER_CTE = VERSIONED_BILLING_CTE + r""",
ledger AS (
  SELECT servicePeriodEndDate, resourceGroupName, costInBillingCurrency, v AS latestDate FROM (
    SELECT *, row_number() OVER (
        PARTITION BY servicePeriodEndDate, resourceGroupName
        ORDER BY v DESC NULLS LAST, source_file DESC NULLS LAST, costInBillingCurrency DESC NULLS LAST) AS rn
    FROM versioned WHERE resourceGroupName IS NOT NULL) WHERE rn = 1
),
totals AS (
  SELECT resourceGroupName, sum(costInBillingCurrency) AS TotalBilling FROM ledger GROUP BY resourceGroupName
)"""

# Rule rows resolved to one row per project, and the current rule per project.
RULES_CTE = r"""
rule_pieces AS (
  SELECT subscription_name, resource_group, resource_name, value_stream, source_file, allocation_pct,
         projects AS project_list,
         unnest(string_split(projects, ';')) AS piece,
         CASE WHEN allocation_pct = 'Equal' THEN 100.0::DOUBLE / len(string_split(projects, ';'))
              ELSE TRY_CAST(allocation_pct AS DOUBLE) END AS share,
         """ + RULE_VERSION_SQL + r""" AS v
  FROM allocation_rules WHERE projects IS NOT NULL
),
resolved AS (
  SELECT * EXCLUDE (piece), trim(piece, ' ') AS project FROM rule_pieces
),
current_rules AS (
  SELECT subscription_name, resource_group, resource_name, value_stream, project AS projects,
         share AS allocation_pct, v AS latestDate FROM (
    SELECT *, row_number() OVER (
        PARTITION BY resource_group, project
        ORDER BY v DESC NULLS LAST, share DESC NULLS LAST, source_file DESC NULLS LAST,
                 subscription_name DESC NULLS LAST, resource_name DESC NULLS LAST,
                 value_stream DESC NULLS LAST) AS rn
    FROM resolved) WHERE rn = 1
)"""

# The allocation report: current rules with their group total and amount.
ALLOCATION_CTE = LEDGER_CTE + "," + RULES_CTE + r""",
report AS (
  SELECT r.subscription_name, r.resource_group, r.resource_name, r.value_stream, r.projects,
         r.allocation_pct, r.latestDate, t.TotalBilling,
         t.TotalBilling * r.allocation_pct / 100.0::DOUBLE AS Allocation
  FROM current_rules r LEFT JOIN totals t ON r.resource_group = t.resourceGroupName
)"""
