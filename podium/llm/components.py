"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm._tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that
    occurs in ``links`` (columns ``a`` and ``b``).

    Alternating star contraction: first the larger neighbours of every node are
    linked to its smallest neighbour, then the smaller ones. Each round is a few
    joins of link rows, a node's links are never gathered, and chains shrink
    exponentially. Rounds end when each component is a star around its smallest
    id. Null ends and links of an id to itself are ignored."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = written(edges, "links")
    while True:
        # Large star: what is larger than a node moves to the node's smallest neighbour.
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        contracted = written(joined.where("a > b").distinct(), "links")
        # A star forest: nobody's smallest neighbour has a smaller one, and each has one.
        loose = contracted.join(contracted.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        single = contracted.groupBy("a").count().where("count > 1").isEmpty() if loose else False
        edges = contracted
        if single:
            break
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
