"""Connected components of a graph whose edges never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costshare.session import new_run_dir
from costshare.sources.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id of its component for every id in ``edges`` (columns a and b).

    Each pass takes the smallest label among neighbours and then the label of
    that label, so long chains shrink by halves. Every pass is stored in the
    shared folder, which ends its lineage. Returns id and component.
    """
    spark = edges.sparkSession
    keep = lambda df: write_table(df, new_run_dir(spark, "components"))
    both = keep(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        offers = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offer"))
        nearer = labels.join(offers, "id").select("id", F.least("component", "offer").alias("to"), F.col("component").alias("old"))
        jumps = labels.select(F.col("id").alias("to"), F.col("component").alias("jump"))
        moved = keep(nearer.join(jumps, "to").select("id", F.least("to", "jump").alias("component"), "old"))
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels
