"""Comparison of a stored ledger with the billing files it came from, and its repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.operators.ledger import LEDGER_COLUMNS, LEDGER_KEYS, versioned_billing
from costshare.schemas import COST, GROUP, SOURCE_FILE, VERSION

RESTORED = ["missing", "outdated", "altered"]


def compare_ledgers(stored: DataFrame, billing: DataFrame) -> DataFrame:
    """Every service day and group of either side, with both rows and a status.

    ``missing``: only in the files; ``outdated``: the files have a newer version;
    ``altered``: the same version with another cost; ``ahead``: the stored version is newer;
    ``unlanded``: only stored; null: equal. A missing version is older than any
    date, and null days and costs equal each other. Both sides meet in one
    aggregate, so nothing is joined and a busy key is reduced before it is moved.
    """
    old = stored.select(*LEDGER_KEYS, F.struct(VERSION, COST).alias("stored"))
    new = versioned_billing(billing).where(F.col(GROUP).isNotNull()).select(*LEDGER_KEYS, F.struct(VERSION, SOURCE_FILE, COST).alias("landed"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*LEDGER_KEYS).agg(F.max("stored").alias("stored"), F.max("landed").alias("landed"))
    version = lambda side: F.struct(F.col(side)[VERSION])
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("landed").isNull(), "unlanded")
        .when(version("landed") > version("stored"), "outdated")
        .when(version("landed") < version("stored"), "ahead")
        .when(~F.col("landed")[COST].eqNullSafe(F.col("stored")[COST]), "altered")
    )
    side = lambda name: [F.col(name)[COST].alias(f"{name}_cost"), F.col(name)[VERSION].alias(f"{name}_version")]
    return both.select(*LEDGER_KEYS, status.alias("status"), *side("stored"), *side("landed"))


def repaired_ledger(compared: DataFrame) -> DataFrame:
    """The ledger with every difference taken from the files that they can restore."""
    landed = F.coalesce(F.col("status").isin(RESTORED), F.lit(False))
    pick = lambda column, name: F.when(landed, F.col(f"landed_{name}")).otherwise(F.col(f"stored_{name}")).alias(column)
    return compared.select(*LEDGER_KEYS, pick(COST, "cost"), pick(VERSION, "version")).select(*LEDGER_COLUMNS)
