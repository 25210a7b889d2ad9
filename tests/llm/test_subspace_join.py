import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from obsmart.llm import queries
from obsmart.llm.cells import KDTree
from obsmart.llm.subspace_join import (
    JoinSettings,
    _SubspaceLayout,
    find_embedding_duplicates,
)
from tests.llm.corpus import (
    make_embeddings_df,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import assert_matches_sql, to_multiset


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate clusters with cosine similarity near 0.9, a dense cluster, exact duplicates and outliers, with varied norms."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((12, dimensions))
    loose_clusters = np.repeat(centroids, 25, axis=0) + 0.33 * rng.standard_normal(
        (300, dimensions)
    )
    dense_cluster = centroids[0] + 0.01 * rng.standard_normal((120, dimensions))
    outliers = rng.standard_normal((100, dimensions))
    vectors = np.vstack([loose_clusters, dense_cluster, outliers]) * rng.uniform(
        0.1, 9, (520, 1)
    )
    return rng.permutation(
        np.vstack([vectors, np.repeat(vectors[:2], 40, axis=0)])
    ).astype(np.float32)


def brute_force_duplicates(vectors: np.ndarray) -> Counter:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


@pytest.mark.parametrize(
    "dimensions, settings",
    [(64, JoinSettings()), (21, JoinSettings(block_dimensions=4, tile_vectors=16))],
)
def test_edges_and_components_match_brute_force(spark, dimensions, settings):
    vectors = make_clustered_vectors(dimensions)
    assert to_multiset(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors)), settings
        )
    ) == brute_force_duplicates(vectors)


def test_skewed_cells_are_tiled_without_dropping_or_duplicating_edges(
    spark, no_broadcasts
):
    vectors = make_clustered_vectors(16)
    settings = JoinSettings(tile_vectors=20, sample_vectors=3)
    assert to_multiset(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors)), settings
        )
    ) == brute_force_duplicates(vectors)


def test_high_dimensional_vectors_use_smaller_tiles_and_match_brute_force(spark):
    assert [
        _SubspaceLayout(JoinSettings(), num_blocks).tile_vectors
        for num_blocks in (1, 8, 128)
    ] == [16_384, 16_384, 1024]
    vectors = make_clustered_vectors(200)
    settings = JoinSettings(tile_components=200 * 64)
    assert to_multiset(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors)), settings
        )
    ) == brute_force_duplicates(vectors)


def test_kd_tree_range_query_returns_all_neighbour_cells_and_few_others():
    points = np.random.default_rng(0).integers(-100, 100, (2000, 3)).astype(np.float32)
    tree = KDTree.fit(points, 7)
    point_cell_pairs = set(zip(*tree.near(points, 100)))
    assigned_cells = tree.home(points)
    assert all(
        (a, assigned_cells[b]) in point_cell_pairs
        for a, b in np.argwhere(((points[:, None] - points) ** 2).sum(axis=2) <= 100)
    )
    assert len(point_cell_pairs) < 5 * len(points)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1e300, 0.0]),
        (11, [1e-300]),
        (11, [1e-300]),
    ]
    # The cosine similarity of vector 12 to vectors 10 and 11 is exactly the threshold.
    rows += [(12, [4.0, 3.0, 0.0]), (13, [-1.0, 0.0]), (13, [1.0, 0.0])]
    input_df = with_extra_columns(
        make_embeddings_df(spark, rows, pa.float64()), "node", "content", "n_links"
    )
    expected = [(n, 0, n, True) for n in (*range(8), 13)] + [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
    ]
    assert to_multiset(
        find_embedding_duplicates(input_df, JoinSettings(threshold=0.8))
    ) == Counter(expected)


def test_embedding_dedup_matches_sql(spark, tmp_path):
    rows = [
        *enumerate(make_clustered_vectors(32)),
        (-1, None),
        (-2, [0.0] * 32),
        (-3, [math.nan] * 32),
    ]
    pq.write_table(
        make_embeddings_df(spark, rows).toArrow(), tmp_path / "embeddings.parquet"
    )
    assert_matches_sql(
        queries.embedding_dedup(spark, str(tmp_path)),
        queries.EMBEDDING_COMPONENTS_SQL,
        tmp_path,
    )


def test_empty_table(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []
