"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import fresh_folder


def _kept(edges: DataFrame) -> DataFrame:
    """``edges`` written to the shared folder, so that a lost executor repeats one round at most."""
    folder = fresh_folder(edges.sparkSession, "links")
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that occurs in ``links``
    (columns ``a`` and ``b``, of any type that can be ordered).

    Links move to ever smaller neighbours until each component is a star around its smallest
    id: in every round first those of a node's larger neighbours, then those of its smaller
    ones. Chains shrink exponentially, and the links of a node are never gathered. Null ends
    and links of an id to itself are ignored.

    Stored links compress so well that Spark takes millions of them for a small table and would
    collect them in its driver; the joins ask for a merge instead."""
    edges = _kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both_ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both_ways.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = _kept(smaller.where("a > b").distinct())
        chained = edges.join(edges.select(F.col("a").alias("b")).hint("merge"), "b", "left_semi")
        forked = edges.groupBy("a").count().where("count > 1")
        if chained.isEmpty() and forked.isEmpty():
            roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
