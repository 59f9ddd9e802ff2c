"""Allocation rules: project lists, shares and the current rule set.

A raw rule row becomes one row per listed project. The project is the list
piece with its outer space characters removed (tabs are kept). The current
rule of a (resource group, project) is the one from the newest rule file;
ties go to the larger share, then the greater file name, nulls last each time.
A project left out of a newer file keeps its older rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.functions.shares import project_pieces, resolved_share
from costshare.functions.versions import rule_version
from costshare.operators.latest import latest_per_key
from costshare.schemas import SOURCE_FILE, VERSION

RULE_KEYS = ["resource_group", "projects"]
RULE_ORDER = [VERSION, "allocation_pct", SOURCE_FILE]
CARRIED = ["subscription_name", "resource_name", "value_stream"]
CURRENT_RULE_COLUMNS = [
    "subscription_name",
    "resource_group",
    "resource_name",
    "value_stream",
    "projects",
    "allocation_pct",
    VERSION,
]


def explode_projects(rules: DataFrame) -> DataFrame:
    """One row per list piece: group, the whole list, 1-based position, project."""
    listed = rules.filter(F.col("projects").isNotNull())
    exploded = listed.select(
        "resource_group",
        F.col("projects").alias("project_list"),
        F.posexplode(project_pieces("projects")).alias("pos", "piece"),
    )
    return exploded.select(
        "resource_group",
        "project_list",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.trim("piece").alias("projects"),
    )


def resolve_share(rules: DataFrame) -> DataFrame:
    """Each listed rule row with its number of pieces and its numeric share."""
    pieces = project_pieces("projects")
    return rules.filter(F.col("projects").isNotNull()).select(
        "resource_group",
        "projects",
        "allocation_pct",
        F.size(pieces).cast("int").alias("pieces"),
        resolved_share("allocation_pct", pieces).alias("share"),
    )


def resolve_rules(rules: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per project with its share and the rule file's version.

    Nothing is deduplicated. ``keep_source`` keeps ``source_file`` for the
    tie-break of ``current_rules``.
    """
    pieces = project_pieces("projects")
    listed = rules.filter(F.col("projects").isNotNull()).select(
        "subscription_name",
        "resource_group",
        "resource_name",
        "value_stream",
        F.explode(pieces).alias("piece"),
        resolved_share("allocation_pct", pieces).alias("allocation_pct"),
        rule_version(SOURCE_FILE).alias(VERSION),
        SOURCE_FILE,
    )
    out = listed.select(
        "subscription_name",
        "resource_group",
        "resource_name",
        "value_stream",
        F.trim("piece").alias("projects"),
        "allocation_pct",
        VERSION,
        SOURCE_FILE,
    )
    return out if keep_source else out.drop(SOURCE_FILE)


def current_from_resolved(resolved: DataFrame) -> DataFrame:
    """Newest resolved rule per (resource group, project)."""
    return latest_per_key(
        resolved, RULE_KEYS, RULE_ORDER, CURRENT_RULE_COLUMNS + [SOURCE_FILE]
    ).select(*CURRENT_RULE_COLUMNS)


def current_rules(rules: DataFrame) -> DataFrame:
    """The current rule per (resource group, project) from raw rule rows."""
    return current_from_resolved(resolve_rules(rules, keep_source=True))
