"""Checks on the raw feeds: rows that cannot be used, and ambiguous data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.functions.shares import decimal_number, project_pieces
from costshare.functions.versions import billing_version, rule_version
from costshare.operators.latest import latest_per_key
from costshare.schemas import COST, DAY, EQUAL_SHARE, GROUP, SOURCE_FILE, VERSION

QUARANTINE_COLUMNS = [SOURCE_FILE, DAY, GROUP, COST, "reason"]


def quarantine_reason(version=None):
    """First failing check of a billing row, or null when the row is usable."""
    v = billing_version(SOURCE_FILE) if version is None else version
    return (
        F.when(v.isNull(), F.lit("no_version"))
        .when(F.col(GROUP).isNull(), F.lit("null_group"))
        .when(F.col(DAY).isNull(), F.lit("null_day"))
    )


def split_billing(billing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows with their version, quarantined rows with one reason)."""
    checked = billing.withColumn(VERSION, billing_version(SOURCE_FILE)).withColumn(
        "reason", quarantine_reason(F.col(VERSION))
    )
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    quarantined = checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantined


def rule_problems(rules: DataFrame) -> DataFrame:
    """Rule rows with every problem found in each, as a sorted array."""
    pieces = F.transform(project_pieces("projects"), lambda p: F.trim(p))
    pct = F.col("allocation_pct")
    is_number = decimal_number(pct).isNotNull()
    listed = F.col("projects").isNotNull()
    problems = F.array_compact(
        F.array(
            F.when(rule_version(SOURCE_FILE).isNull(), F.lit("no_version")),
            F.when(~listed, F.lit("null_projects")),
            F.when(pct.isNull() | ~((pct == F.lit(EQUAL_SHARE)) | is_number), F.lit("bad_share")),
            F.when(listed & F.exists(pieces, lambda p: p == F.lit("")), F.lit("empty_project")),
            F.when(listed & (F.size(F.array_distinct(pieces)) < F.size(pieces)), F.lit("repeated_project")),
        )
    )
    flagged = rules.select(
        "resource_group", "projects", "allocation_pct", SOURCE_FILE, F.array_sort(problems).alias("problems")
    )
    return flagged.filter(F.size("problems") > 0)


def version_ties(versioned: DataFrame) -> DataFrame:
    """Keys whose newest version holds several rows with different costs."""
    rows = versioned.filter(F.col(GROUP).isNotNull() & F.col(VERSION).isNotNull())
    per_version = rows.groupBy(DAY, GROUP, VERSION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(COST).alias("distinct_costs"),
        F.min(COST).alias("min_cost"),
        F.max(COST).alias("max_cost"),
    )
    newest = latest_per_key(
        per_version, [DAY, GROUP], [VERSION],
        [DAY, GROUP, VERSION, "rows", "distinct_costs", "min_cost", "max_cost"],
    )
    return newest.filter(F.col("distinct_costs") >= 2)


def late_restatements(versioned: DataFrame, days: int = 14) -> DataFrame:
    """Per group, rows whose report came more than ``days`` after the service day."""
    rows = versioned.filter(
        F.col(GROUP).isNotNull() & F.col(DAY).isNotNull() & F.col(VERSION).isNotNull()
    ).withColumn("lag", F.datediff(F.col(VERSION), F.col(DAY)))
    per_group = rows.groupBy(GROUP).agg(
        F.count(F.when(F.col("lag") > days, True)).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_group.filter(F.col("late_rows") > 0)


def _normal_form(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def group_name_mismatch(billing: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule groups that miss a billing group only by case or outer white space."""
    rule_names = rules.select(F.col("resource_group")).filter(F.col("resource_group").isNotNull()).distinct()
    bill_names = billing.select(F.col(GROUP)).filter(F.col(GROUP).isNotNull()).distinct()
    unmatched = rule_names.join(bill_names, rule_names["resource_group"] == bill_names[GROUP], "left_anti")
    left = unmatched.withColumn("__nf", _normal_form(F.col("resource_group")))
    right = bill_names.withColumn("__nf", _normal_form(F.col(GROUP)))
    pairs = left.join(right, "__nf").filter(F.col("resource_group") != F.col(GROUP))
    return pairs.select("resource_group", GROUP)
