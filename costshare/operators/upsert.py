"""Column-wise upserts and the joins behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.schemas import GROUP, TOTAL


def upsert_coalesce(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``; each column takes the update unless it is null.

    Outputs the keys, then the base's other columns; columns only in
    ``updates`` are dropped. Null keys never match, repeated keys multiply,
    and a null update cannot clear a stored value.
    """
    keys = list(keys)
    b = base.alias("base")
    u = updates.alias("upd")
    cond = [F.col(f"base.{k}") == F.col(f"upd.{k}") for k in keys]
    joined = b.join(u, cond, "full_outer")
    others = [c for c in base.columns if c not in keys]
    upd_cols = set(updates.columns)

    def merged(c: str):
        if c in upd_cols:
            return F.coalesce(F.col(f"upd.{c}"), F.col(f"base.{c}")).alias(c)
        return F.col(f"base.{c}").alias(c)

    return joined.select(
        *[F.coalesce(F.col(f"base.{k}"), F.col(f"upd.{k}")).alias(k) for k in keys],
        *[merged(c) for c in others],
    )


def totals_full_join(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and fresh totals side by side, matched on the group name."""
    s = stored.select(F.col(GROUP).alias("__s_group"), F.col(TOTAL).alias("stored_total"))
    f = fresh.select(F.col(GROUP).alias("__f_group"), F.col(TOTAL).alias("new_total"))
    joined = s.join(f, F.col("__s_group") == F.col("__f_group"), "full_outer")
    return joined.select(
        F.coalesce("__s_group", "__f_group").alias(GROUP), "stored_total", "new_total"
    )
