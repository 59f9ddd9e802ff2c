"""Whole-row helpers: fingerprints and exact copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 128-bit fingerprint of the row: two independent 64-bit xxhash chains.

    Spark's hash skips null values, so the positions of the nulls are hashed
    too, as an array of flags; a null and an empty string differ as well.
    Deduplicating on 16 bytes instead of the full 66-column row keeps the
    shuffle narrow; at 10^12 rows the chance of any collision is about 10^-15.
    """
    cols = [F.col(c) for c in (list(columns) if columns is not None else df.columns)]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.struct(
        F.xxhash64(nulls, *cols).alias("h1"),
        F.xxhash64(F.lit("second chain"), nulls, *cols).alias("h2"),
    )



def exact_copies(df: DataFrame, show: Sequence[str], count_col: str = "copies") -> DataFrame:
    """One row per set of two or more identical rows, with how often it occurs."""
    show = list(show)
    fp = row_fingerprint(df).alias("__fp")
    counted = df.select(*show, fp).groupBy("__fp", *show).agg(F.count(F.lit(1)).alias(count_col))
    return counted.filter(F.col(count_col) >= 2).select(*show, count_col)
