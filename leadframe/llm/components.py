"""Connected components of an edge table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadframe.llm.storage import saved


def _linked_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """For each edge (node, other) the edge from ``other`` to the least neighbour of ``node``."""
    return edges.join(least, "node").where("other <> least").select(
        F.greatest("other", "least").alias("node"), F.least("other", "least").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node each node is connected with, itself included.

    ``edges`` has the columns a and b, in any direction; null ends are ignored and nodes
    without an edge don't appear. Large-star and small-star steps alternate until every
    edge leads straight to the smallest node. Each step pre-aggregates per node, so a
    node with very many neighbours makes no large group.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    now, before = saved(ends.distinct(), "component-edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component")).union(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state

        # Large star: every larger neighbour of a node moves to the node's least neighbour.
        both = now.union(now.select("other", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = saved(_linked_to_least(both.where("other > node"), saved(least, "component-least")).distinct(), "component-edges")

        # Small star: a node and its smaller neighbours move to the least of them.
        least = saved(large.groupBy("node").agg(F.min("other").alias("least")), "component-least")
        small = _linked_to_least(large, least).union(least.select("node", F.col("least").alias("other")))
        now = saved(small.distinct(), "component-edges")
