"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) to one row per linked node: ``node`` and
    ``component``, the smallest node reachable from it.

    Alternates two steps until every component is a star around its smallest
    node: each node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones. The number of rounds grows with the logarithm
    of the longest path; a node with very many neighbours costs one row for
    each, never a task. No row leaves Spark but one count a round.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # To larger neighbours.
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.where("a != b").distinct()
        # To smaller neighbours.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        # A star is complete once its nodes have one link each and none leads to them.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
        ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        if ends.where("out > 1 or out = 1 and into = 1").isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
