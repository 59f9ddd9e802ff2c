"""Jobs over allocation rules: project lists, shares, current rules, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.operators import rules as R
from costshare.operators.history import rules_history
from costshare.plans.common_sql import RULES_CTE
from costshare.sources.tables import read_table


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "allocation_rules")


def explode_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed project of every rule row."""
    return R.explode_projects(rules(spark, tables_dir))


EXPLODE_PROJECTS_SQL = r"""
SELECT resource_group, projects AS project_list,
       CAST(generate_subscripts(string_split(projects, ';'), 1) AS INTEGER) AS position,
       trim(unnest(string_split(projects, ';')), ' ') AS projects
FROM allocation_rules WHERE projects IS NOT NULL
"""


def resolve_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule row's number of list pieces and numeric share."""
    return R.resolve_share(rules(spark, tables_dir))


RESOLVE_SHARE_SQL = r"""
SELECT resource_group, projects, allocation_pct,
       CAST(len(string_split(projects, ';')) AS INTEGER) AS pieces,
       CASE WHEN allocation_pct = 'Equal' THEN 100.0::DOUBLE / len(string_split(projects, ';'))
            ELSE TRY_CAST(allocation_pct AS DOUBLE) END AS share
FROM allocation_rules WHERE projects IS NOT NULL
"""


def resolve_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule rows resolved to one row per project with share and version."""
    return R.resolve_rules(rules(spark, tables_dir))


RESOLVE_RULES_SQL = "WITH " + RULES_CTE + r"""
SELECT subscription_name, resource_group, resource_name, value_stream, project AS projects,
       share AS allocation_pct, v AS latestDate
FROM resolved
"""


def current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rule per resource group and project."""
    return R.current_rules(rules(spark, tables_dir))


CURRENT_RULES_SQL = "WITH " + RULES_CTE + " SELECT * FROM current_rules"


def rules_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every share's version history with validity intervals."""
    return rules_history(rules(spark, tables_dir))


RULES_HISTORY_SCD2_SQL = "WITH " + RULES_CTE + r""",
per_version AS (
  SELECT resource_group, project, v, max(share) AS share FROM resolved WHERE v IS NOT NULL GROUP BY 1, 2, 3
)
SELECT resource_group, project AS projects, v AS valid_from,
       lead(v) OVER (PARTITION BY resource_group, project ORDER BY v) AS valid_to,
       share AS allocation_pct
FROM per_version
"""


def share_sum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose current shares do not add up to 100 percent."""
    current = R.current_rules(rules(spark, tables_dir))
    per_group = current.groupBy("resource_group").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("allocation_pct").alias("share_sum"),
        F.count(F.when(F.col("allocation_pct").isNull(), True)).alias("null_shares"),
    )
    off = F.abs(F.col("share_sum") - F.lit(100.0)) > F.lit(1e-9)
    return per_group.filter((F.col("null_shares") > 0) | F.coalesce(off, F.lit(False)))


SHARE_SUM_CHECK_SQL = "WITH " + RULES_CTE + r""",
per_group AS (
  SELECT resource_group, count(*) AS projects, sum(allocation_pct) AS share_sum,
         count(*) FILTER (WHERE allocation_pct IS NULL) AS null_shares
  FROM current_rules GROUP BY resource_group
)
SELECT * FROM per_group WHERE null_shares > 0 OR abs(share_sum - 100.0) > 1e-9
"""
