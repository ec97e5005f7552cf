"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``links(a, b)``; a component is named by its smallest node.

    Each round contracts every node into its first neighbour (or itself) in
    some order and keeps the links between what is left.  The first order is
    that of the nodes, which resolves stars around small ids at once; the
    others are random, so a constant share of the nodes goes in each round,
    whatever the graph looks like.  Nothing is collected but a count of links.
    """
    links = written(links.where("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = (lambda c: F.struct(c.alias("node"))) if not rounds else (
            lambda c, salt=len(rounds): F.struct(F.xxhash64(c, F.lit(salt)), c.alias("node")))
        both = links.union(links.select("b", "a")).toDF("node", "other")
        into = written(both.groupBy("node").agg(F.min(order(F.col("other"))).alias("first"))
                       .select("node", F.least("first", order(F.col("node")))["node"].alias("into")), "contraction")
        rounds.append(into)
        links = written(links.join(into.toDF("a", "a2"), "a").join(into.toDF("b", "b2"), "b").where("a2 <> b2")
                        .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().join(found.toDF("into", "last"), "into", "left")
                 .select("node", F.coalesce("last", "into").alias("into")))
    found = written(found, "contraction")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
