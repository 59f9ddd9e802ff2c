"""Latest-wins selection: keep the newest row per key.

``latest_per_key`` is the workhorse. It is an aggregate, not a window: each
key keeps ``max(struct(order..., rest...))``. Struct ordering compares field by
field with null below any value, so the maximum is exactly "first by each
ordering column descending, nulls last". Spark plans it as a partial aggregate
on the map side followed by a final one after the shuffle, so a key that holds
a third of all rows sends at most one row per map task across the network.
Rows equal in every ordering column are broken by the remaining columns, which
makes the result independent of arrival order and idempotent under replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costshare.session import new_run_dir
from costshare.sources.tables import write_table

_WINNER = "__winner"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` descending, nulls last.

    ``columns`` are the output columns (default: all of ``df``). Columns that
    are neither keys nor ordering columns break remaining ties, in the order
    given. Null key values form their own key, as in ``GROUP BY``.
    """
    keys = list(keys)
    order = list(order)
    out = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in out if c not in keys and c not in order]
    ranked = order + rest
    winner = F.max(F.struct(*[F.col(c) for c in ranked])).alias(_WINNER)
    reduced = df.groupBy(*keys).agg(winner)
    return reduced.select(
        *[F.col(k) for k in keys],
        *[F.col(f"{_WINNER}.{c}").alias(c) for c in ranked],
    ).select(*out)


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, ... by ``order`` descending, nulls last.

    Rows equal in every ordering column get consecutive distinct numbers.
    A window would sort all rows of a key in one task, so a key holding a
    third of the data would hold a third of the work. Instead the rows are
    range-partitioned on (keys, order, a row id), which splits a hot key, and
    identical rows too, across many tasks; each task numbers its rows in
    order, and a small table of (task, key) segment sizes supplies each
    segment's offset within its key.
    """
    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = (
        [F.col(k).asc_nulls_first() for k in keys]
        + [F.col(c).desc_nulls_last() for c in order]
        + [F.col("__row").asc()]
    )
    tagged = df.withColumn("__row", F.monotonically_increasing_id())
    spread = tagged.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    positioned = spread.withColumn("__part", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id()
    )
    # Stored once: both sides of the join below must see the same task numbers,
    # and a sampled range shuffle that runs twice may deal rows differently.
    positioned = write_table(positioned, new_run_dir(df.sparkSession, "ranked-rows"))
    segments = positioned.groupBy("__part", *keys).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__size")
    )
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
    seg = segments.select(
        F.col("__part").alias("__s_part"),
        *[F.col(k).alias(f"__s_{k}") for k in keys],
        "__first",
        "__offset",
    )
    cond = [F.col("__part") == F.col("__s_part")] + [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in keys]
    joined = positioned.join(seg, cond, "inner")
    rank = (F.col("__pos") - F.col("__first") + F.col("__offset") + F.lit(1)).cast("int")
    return joined.select(*df.columns, rank.alias(rank_col))


def union_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stack stored and incoming rows, matching columns by name."""
    return stored.unionByName(incoming)


def upsert_latest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge ``incoming`` into ``stored``: the newest whole row per key wins.

    Nothing is deleted: keys only in ``stored`` survive. A newer row wins
    even where its values are null. Merging the same rows again is a no-op.
    """
    return latest_per_key(union_versions(stored, incoming), keys, order, stored.columns)
