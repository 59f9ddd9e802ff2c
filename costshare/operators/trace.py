"""What becomes of every billing line on its way to a project.

Each line has one fate: a ``repeat`` of an identical line, ``no_group``,
``superseded`` by a newer report, ``passed_over`` for another line of the same
newest report version, or kept in the ledger, where its group has a rule (``ruled``)
or none (``no_rule``). The line counts add up to the lines given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costshare.functions.versions import billing_version
from costshare.operators.rows import row_fingerprint
from costshare.schemas import COST, DAY, GROUP, SOURCE_FILE, VERSION

KEPT = "kept"


def _fate(name: str, lines, cost):
    return F.struct(F.lit(name).alias("fate"), lines.cast("long").alias("lines"), cost.cast("double").alias("cost"))


def trace_costs(billing: DataFrame, rules: DataFrame) -> DataFrame:
    """Lines and cost per service month and fate; a cost is null where all its lines' costs are.

    Lines are counted per distinct line and per report version before anything
    is compared, so a day and group with very many lines is spread over tasks.
    """
    lines = billing.select(DAY, GROUP, COST, SOURCE_FILE, billing_version(SOURCE_FILE).alias(VERSION), row_fingerprint(billing).alias("line"))
    distinct = lines.groupBy("line", DAY, GROUP, VERSION, SOURCE_FILE, COST).agg(F.count(F.lit(1)).alias("copies"))
    more = F.col("copies") - 1
    reports = distinct.groupBy(DAY, GROUP, VERSION).agg(
        F.count(F.lit(1)).alias("n"), F.sum(COST).alias("cost"), F.count(COST).alias("priced"),
        F.max(F.struct(SOURCE_FILE, COST)).alias("best"),
        F.sum(more).alias("repeats"), F.sum(F.when(more > 0, F.col(COST) * more)).alias("repeated_cost"),
    )
    # One row per report version from here on.
    newest = F.max(F.struct(VERSION)).over(Window.partitionBy(DAY, GROUP))[VERSION]
    best = F.col("best")[COST]
    others_priced = F.col("priced") > F.when(best.isNotNull(), 1).otherwise(0)
    passed_cost = F.when(others_priced, F.col("cost") - F.coalesce(best, F.lit(0.0)))
    fates = (
        F.when(F.col(GROUP).isNull(), F.array(_fate("no_group", F.col("n"), F.col("cost"))))
        .when(~F.col(VERSION).eqNullSafe(F.col("newest")), F.array(_fate("superseded", F.col("n"), F.col("cost"))))
        .otherwise(F.array(_fate(KEPT, F.lit(1), best), _fate("passed_over", F.col("n") - 1, passed_cost)))
    )
    every = F.concat(fates, F.array(_fate("repeat", F.col("repeats"), F.col("repeated_cost"))))
    traced = reports.withColumn("newest", newest).select(GROUP, F.trunc(DAY, "month").alias("month"), F.inline(every)).where("lines > 0")
    summed = traced.groupBy(GROUP, "month", "fate").agg(F.sum("lines").alias("lines"), F.sum("cost").alias("cost"))
    ruled = rules.where(F.col("projects").isNotNull()).select(F.col("resource_group").alias("ruled")).where(F.col("ruled").isNotNull()).distinct()
    known = summed.join(ruled, F.col(GROUP) == F.col("ruled"), "left")
    fate = F.when(F.col("fate") != KEPT, F.col("fate")).when(F.col("ruled").isNull(), "no_rule").otherwise("ruled")
    return known.groupBy("month", fate.alias("fate")).agg(F.sum("lines").alias("lines"), F.sum("cost").alias("cost"))
