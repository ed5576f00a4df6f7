"""Connected components of a graph with 64-bit node ids, using randomised contraction.

Each iteration merges every node into its minimum-hash neighbour, which shrinks the graph by a
constant fraction regardless of its diameter. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). Skew from high-degree nodes is handled by partial aggregation, and
adaptive query execution splits the skewed joins.
"""

import numpy as np
from pyspark.sql import DataFrame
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

from tillflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with its `component`, a representative node id."""
    merge_history = []
    edges = materialize(edges.select("a", "b"))
    while not edges.isEmpty():
        merges = materialize(_find_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        for endpoint in ("a", "b"):
            edges = edges.join(merges.toDF(endpoint, "merged"), endpoint).withColumn(
                endpoint, col("merged")
            )
            edges = edges.drop("merged")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            edges.filter(col("a") != col("b")).select(*endpoints).distinct()
        )

    if not merge_history:
        return edges.toDF("node", "component")
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        joined = merges.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def find_spanning_edges(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges `(a, b)` to fewer than `n_nodes` edges with the same connectivity.

    Runs locally within a task. Node ids must be less than `n_nodes`.
    """
    nodes = np.arange(n_nodes)
    roots = nodes.copy()
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return nodes[roots != nodes], roots[roots != nodes]


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours."""
    hashed = (
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = edges.select(explode(array("a", "b")), least(*hashed)).toDF(
        "node", "best"
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))
