"""Connected components by randomised contraction.

In each iteration, every node merges into the member of its neighbourhood with the lowest hash, which
shrinks the graph by a constant factor regardless of its diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Each iteration is materialized to shared scratch
storage, so losing an executor requires recomputing at most part of one iteration.
"""

from __future__ import annotations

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

from obsmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with its `component`, the id of an arbitrary member.

    Self-loops are ignored.
    """
    merge_history = []
    edges = edges.filter("a != b")
    while True:
        merges = materialize(
            _compute_merges(edges, seed=len(merge_history)), "component-merges"
        )
        merge_history.append(merges)
        edges = materialize(_contract_edges(edges, merges), "component-edges")
        if edges.isEmpty():
            break

    # Propagate labels in reverse to limit skew: each join key matches the few nodes of one merge, not a whole component.
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        joined = merges.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed_a, hashed_b = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hashed_a, hashed_b).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["id"].alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled_edges = edges.join(merges.toDF("a", "from"), "a").join(
        merges.toDF("b", "to"), "b"
    )
    cross_edges = relabelled_edges.filter(col("from") != col("to"))
    return cross_edges.select(
        least("from", "to").alias("a"), greatest("from", "to").alias("b")
    ).distinct()
