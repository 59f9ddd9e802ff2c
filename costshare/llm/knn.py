"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by their nearest pivot. From each group's size, radius and
pivot follow bounds on the inner products a query can reach there: the query
with its pivot, plus or minus its length times the radius. A query goes only to
groups whose upper bound reaches the k-th best lower bound, and each group is
searched locally with one matrix product per block of vectors and queries.

Vectors are scaled and rounded down to integers first, so scores are exact.
Vectors that are null, or hold null or non-finite components, take no part;
neither do vectors whose length differs from most. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

PIVOTS = 48
BLOCK_VECTORS = 1024
BLOCK_QUERIES = 1024
SCALE = 256


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """id and v: the usable vectors as integers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(F.forall(vector, finite) & (F.size(vector) > 0))
    return usable.select(F.col(key).cast("long").alias("id"), whole.alias("v"))


def _choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """A fixed number of distinct vectors, those with the smallest hashes."""
    spread = vectors.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(pivots)
    return np.array([row["v"] for row in spread.collect()])


def _assign(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its group (the nearest pivot) and its distance to it."""
    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["v"])
                squares = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
                group = squares.argmin(1)
                yield frame.assign(group=group.astype(np.int32), distance=np.sqrt(squares.min(1).clip(0)))

    return vectors.mapInPandas(nearest, "id long, v array<double>, group int, distance double")


def nearest_by_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE, pivots: int = PIVOTS
) -> DataFrame:
    """The ``k`` best partners of every vector that ``is_query`` (on column id) selects.

    Returns query_id, rank, id and score. A repeated id with the same vector
    counts once per row.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors, key, vector, scale)
    width = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, id long, score long"
    if width is None:
        return spark.createDataFrame([], empty)
    usable = usable.where(F.size("v") == width["n"])
    points = _choose_pivots(usable, pivots)
    grouped = write_table(_assign(usable, points), new_run_dir(spark, "vector-groups"))
    # One row per pivot.
    summary = {r["group"]: r for r in grouped.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    groups = np.array(sorted(summary))
    sizes = np.array([summary[g]["n"] for g in groups])
    radii = np.array([summary[g]["radius"] for g in groups]) * (1 + 1e-9) + 1e-6
    blocks = -(-sizes // BLOCK_VECTORS)
    block_count = dict(zip(groups.tolist(), blocks.tolist()))
    centres = points[groups]

    queries = grouped.where(is_query).select("id", "v")
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            x = np.stack(frame["v"])
            middle, reach = x @ centres.T, np.linalg.norm(x, axis=1)[:, None] * radii
            low = middle - reach
            order = np.argsort(-low, axis=1)
            # The query itself is no partner, so k + 1 vectors must lie above the bound.
            enough = (np.cumsum(sizes[order], axis=1) >= k + 1).argmax(1)
            bound = np.take_along_axis(low, np.take_along_axis(order, enough[:, None], 1), 1)
            if sizes.sum() < k + 1:
                bound[:] = -np.inf
            row, group = np.nonzero(middle + reach >= bound)
            row, group = np.repeat(row, blocks[group]), np.concatenate([np.full(blocks[g], g) for g in group])
            first = np.r_[0, np.flatnonzero((row[1:] != row[:-1]) | (group[1:] != group[:-1])) + 1]
            block = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)]))
            yield pd.DataFrame({"id": frame["id"].to_numpy()[row], "v": frame["v"].to_numpy()[row], "group": groups[group].astype(np.int32), "block": block.astype(np.int32)})

    routed = queries.mapInPandas(route, "id long, v array<double>, group int, block int").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")
    )
    counts = F.create_map(*[F.lit(x) for pair in block_count.items() for x in pair])
    dealt = grouped.select(
        "id", "v", "group", F.pmod(F.xxhash64("id"), counts[F.col("group")]).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"),
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        held = held.sort_values("id")
        ids, own = held["id"].to_numpy(), asked["id"].to_numpy()
        scores = np.stack(asked["v"]) @ np.stack(held["v"]).T
        scores[own[:, None] == ids] = -np.inf
        # Equal scores keep the order of ids in a stable sort.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, best, 1)
        real = np.isfinite(top)
        return pd.DataFrame({"query_id": np.repeat(own, best.shape[1])[real.ravel()], "id": ids[best][real], "score": top[real].astype(np.int64)})

    keys = ["group", "block", "part"]
    found = routed.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    better = F.struct((-F.col("score")).alias("s"), F.col("id"))
    # Each block offers k rows a query; merging them needs the query's rows only.
    return (
        found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(better)), 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "one"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("id"), (-F.col("one.s")).alias("score"))
    )


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_by_inner_product(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
