"""Distributed connected components for graphs of any size, using aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.operators.lookup import join_lookup
from prevalens.sources.scratch import Measured, checkpoint_with_metrics


def connected_components(pairs: DataFrame) -> Measured:
    """Map each connected ``node`` to its ``component``, identified by the smallest reachable node.

    ``pairs`` is an edge list with columns ``a`` and ``b``. The smallest node of each component is omitted
    from the output. Each iteration links every node to its smallest neighbour, halves path lengths by
    pointer jumping, and reassigns the node's other edges to those neighbours. The edge count never
    grows, no task collects a node's adjacency list, and every iteration is checkpointed.
    """
    edges = _orient_edges(pairs.withColumn("moved", F.lit(True)))
    while edges.metrics["moved"]:
        min_parents = checkpoint_with_metrics(
            edges.table.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("lowest").alias("above")
        )
        edges = _orient_edges(
            join_lookup(
                join_lookup(edges.table, min_parents, ["node"]),
                grandparents,
                ["parent"],
            ).selectExpr(
                "if(parent = lowest, node, lowest) AS a",
                "coalesce(above, parent) AS b",
                "parent != lowest OR above IS NOT NULL AS moved",
            )
        )
    return edges.select("node", F.col("parent").alias("component"))


def _orient_edges(pairs: DataFrame) -> Measured:
    """Orient each edge from its larger node to its smaller one, dropping duplicates and self-loops."""
    edges = pairs.where("a != b").groupBy(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    return checkpoint_with_metrics(
        edges.agg(F.bool_or("moved").alias("moved")), moved=F.count_if("moved")
    )
