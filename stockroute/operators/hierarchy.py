"""Traverse parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    when,
)

from stockroute.storage import materialize


def resolve_lineages(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``lineage``: the node itself followed by its ancestors, nearest first.

    A null or unknown parent ends a lineage, and cycles are traversed only once. This uses pointer jumping: each
    iteration appends the next node's current lineage, doubling the path length, so a tree of depth ``d`` takes about
    ``log2(d)`` joins.
    """
    paths = nodes.select(
        node_col, array(node_col).alias("lineage"), col(parent_col).alias("next_node")
    )
    while not paths.where(col("next_node").isNotNull()).isEmpty():
        lineage = array_union("lineage", coalesce("rest", array()))
        paths = materialize(
            paths.join(
                paths.toDF("next_node", "rest", "beyond"), "next_node", "left"
            ).select(
                node_col,
                lineage.alias("lineage"),
                when(~array_contains(lineage, col("beyond")), col("beyond")).alias(
                    "next_node"
                ),
            )
        )
    return paths.drop("next_node")
