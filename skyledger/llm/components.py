"""Distributed connected components. The graph is never collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each edge endpoint as ``node`` with its ``component`` (smallest reachable node), ignoring self-loops.

    ``edges`` has two columns and is read several times, so it should be materialised. Each iteration makes every
    node's smallest neighbour its parent, shortcuts the node to its grandparent, and rewires all other edges to the
    parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and iteration stops when every
    component is a star. A node's edges are partially aggregated before each shuffle or split by the join, so no single
    task receives all the edges of a high-degree node.
    """
    edges = edges.toDF("a", "b")
    while True:
        edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        neighbours = edges.selectExpr(
            "stack(2, high, low, low, low) AS (node, neighbour)"
        )
        nodes = materialise(
            neighbours.groupBy("node").agg(
                F.min("neighbour").alias("parent"), F.max("neighbour").alias("rival")
            )
        )
        if nodes.filter("parent != rival").isEmpty():
            return nodes.selectExpr("node", "parent AS component")
        edges = materialise(
            edges.join(nodes.selectExpr("node AS high", "parent AS above_high"), "high")
            .join(nodes.selectExpr("node AS low", "parent AS above_low"), "low")
            .selectExpr("IF(low = above_high, high, above_high) AS a", "above_low AS b")
        )
