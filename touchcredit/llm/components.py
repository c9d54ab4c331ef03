"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.tables import settle


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One contraction step: tie neighbours of each node to the smallest node among them.

    ``edges`` are (a, b) with b < a.  With ``both_ways`` the larger neighbours of every node move
    to the smallest one ("large star"), else each node's smaller neighbours do ("small star").
    Minima come from an aggregation that combines before the shuffle, and hub nodes are only
    joined, which Spark can split; no node's neighbours are gathered in one place.
    """
    if both_ways:
        pairs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every node of the links (a, b); the component is its smallest node.

    Links may repeat, point either way or join a node with itself.  A null end is ignored.  Each
    round writes its links to the checkpoint folder; the number of rounds grows with the logarithm
    of the number of nodes.
    """
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        edges = settle(_star(_star(edges, True), False))
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
