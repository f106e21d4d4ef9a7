"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the component's smallest node.

    Large-star and small-star steps alternate until the links are stars.  Each step only
    aggregates minima and joins them back, so a node with very many links is split over
    tasks; every step's result is a written table.  Links with a null end are ignored.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.select(F.explode(F.array(F.struct("a", "b"),
                                              F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
                                      ).alias("e")).select("e.*")
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        large = materialize(both.where("b > a").join(least, "a").where("b <> m")
                            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")))
        to_least = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialize(large.join(least, "a").select(F.explode(to_least).alias("e")).select("e.*")
                            .where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
