"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stockroute.storage import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of every ``node`` that has an edge to another node.

    ``edges`` has the columns ``a`` and ``b``. Each label is a node of its component. In each iteration, every node is
    contracted into the node with the lowest hash among itself and its neighbours. The graph shrinks by a roughly
    constant factor regardless of topology, so even a long chain takes a logarithmic number of iterations.
    """
    edges = materialize(_normalize_edges(edges))
    label_history = []
    while not edges.isEmpty():
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"),
            _min_hash_endpoint(seed=len(label_history)).alias("leader"),
        )
        labels = materialize(
            endpoints.groupBy("node").agg(F.min("leader")["node"].alias("label"))
        )
        label_history.append(labels)
        edges = replace_materialized(
            edges, _normalize_edges(relabel(relabel(edges, "a", labels), "b", labels))
        )

    labels = label_history.pop() if label_history else edges.toDF("node", "label")
    for previous_labels in reversed(label_history):
        labels = relabel(previous_labels, "label", labels)
    return labels.select("node", "label")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = df.join(
        labels.select("node", "label").toDF(column, "new_label"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_hash_endpoint(seed: int) -> Column:
    """Return the edge endpoint with the lower hash, as a ``(hash, node)`` struct."""
    return least(
        *[
            struct(
                xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
            )
            for endpoint in "ab"
        ]
    )
