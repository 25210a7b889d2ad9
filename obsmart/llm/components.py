"""Connected components for similarity graphs, which form stars and near-cliques rather than chains.

Each task contracts its edges into stars centred on their minimum node ID. Every node is then relinked
to its centre's parent, and this repeats until no node belongs to more than one star. Each iteration is
materialized to shared scratch storage, so losing an executor recomputes at most part of one iteration.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode

from obsmart.llm.tasks import Batches, BatchResults, map_batches
from obsmart.operators.relational import salted_join
from obsmart.sources.scratch import materialize

# About two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges `(a, b)` to the minimum node ID in its `component`.

    The minimum node of each component is omitted from the result.
    """
    while True:
        # Contracting before the shuffle as well limits skew: a high-degree node keeps one edge per task.
        stars = materialize(
            _contract_partitions(_contract_partitions(edges).repartition("a")).toDF(
                "node", "component"
            ),
            "stars",
        )
        if _find_shared_nodes(stars).isEmpty():
            return stars
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        joined = salted_join(stars, parents, "component", spread_by="node", how="left")
        edges = joined.select(
            col("node").alias("a"), coalesce("above", "component").alias("b")
        )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply vectorized union-find to the edges `(a, b)` and return an updated copy of `roots`.

    `roots[i]` is the smallest index known to be connected to `i`.
    """
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_partitions(edges: DataFrame) -> DataFrame:
    # Sort so that the output is deterministic across task retries.
    return map_batches(
        edges.sortWithinPartitions("a", "b"), _build_star_edges, "a long, b long"
    )


def _build_star_edges(batches: Batches) -> BatchResults:
    last_edge: list[pa.RecordBatch] = []
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        # Carry over the previous chunk's last edge to connect a node whose edges span both chunks.
        edges = pa.concat_batches([*last_edge, *chunk])
        last_edge = [chunk[-1][-1:]]
        nodes, endpoint_indices = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        roots = nodes[
            merge_roots(np.arange(len(nodes)), *np.split(endpoint_indices, 2))
        ]
        yield nodes[nodes != roots], roots[nodes != roots]


def _find_shared_nodes(stars: DataFrame) -> DataFrame:
    node_roles = stars.select(
        posexplode(array("node", "component")).alias("is_centre", "id")
    )
    star_counts = node_roles.groupBy("id").agg(
        (F.sum(1 - col("is_centre")) + F.max("is_centre")).alias("stars")
    )
    return star_counts.filter("stars > 1")
