import math
from collections import Counter

import numpy as np

from obsmart.llm import ball_tree, queries
from obsmart.llm.top_k import quantize_embeddings, top_inner_products
from tests.llm.corpus import make_embeddings_df, with_extra_columns
from tests.support import assert_matches_sql, to_multiset


def brute_force_top_k(vectors: dict, query_ids, k: int = 10) -> Counter:
    quantized = {
        vec_id: [math.floor(1024 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = Counter()
    for query_id in query_ids:
        scores = [
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        top_hits = [
            (vec_id, -score if -(2**63) <= -score < 2**63 else None)
            for score, vec_id in sorted(scores)[:k]
        ]
        results.update((query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1))
    return results


def test_matches_brute_force_across_multiple_shards_blocks_and_rounds(spark):
    rng = np.random.default_rng(0)
    # A third of the vectors are identical, and the rest use few distinct values, so they also tie often.
    vectors = np.vstack([rng.integers(-3, 4, (400, 6)) / 2, np.ones((200, 6))])
    vectors = dict(enumerate(rng.permutation(vectors).tolist()))
    quantized_df = quantize_embeddings(make_embeddings_df(spark, vectors.items()))
    top_k_df = top_inner_products(
        quantized_df.filter("vec_id % 20 = 0"),
        quantized_df,
        shard_components=240,
        leaf_vectors=4,
    )
    assert to_multiset(top_k_df) == brute_force_top_k(vectors, range(0, 600, 20))


def test_bounds_and_shared_score_threshold_prune_most_leaves(monkeypatch):
    vectors = np.random.default_rng(0).integers(-1000, 1000, (4096, 3)).astype(float)
    tree = ball_tree.build_tree(np.arange(4096), vectors, 16)
    query = np.array([[3.0, -2.0, 1.0]])
    leaf_visits = []
    original_offer = ball_tree._TopKAccumulator.offer
    monkeypatch.setattr(
        ball_tree._TopKAccumulator,
        "offer",
        lambda *args: leaf_visits.append(original_offer(*args)),
    )

    _, _, scores = ball_tree.search_top_k(
        tree, np.array([-1]), query, np.array([ball_tree.NO_SCORE]), 10
    )
    assert scores.tolist() == sorted(vectors @ query[0], reverse=True)[:10]
    baseline_visits = len(leaf_visits)
    ball_tree.search_top_k(tree, np.array([-1]), query, scores[:1], 10)
    assert len(leaf_visits) - baseline_visits < baseline_visits < 4096 / 16 / 8


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [0.0, 0.0],
        2: [],
        3: [-0.0001],
        4: [0.5, -0.25],
        5: [2_000_001.0, 0.001],
        6: [1_999_999.0, 0.003],
    }
    valid_vectors |= {11: [1e30]}
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    input_df = with_extra_columns(
        make_embeddings_df(
            spark, [*valid_vectors.items(), (4, valid_vectors[4]), *invalid_rows]
        ),
        "vector",
        "score",
        "rank",
    )
    assert to_multiset(
        top_inner_products(quantize_embeddings(input_df), quantize_embeddings(input_df))
    ) == brute_force_top_k(valid_vectors, valid_vectors)


def test_large_norm_vectors_are_ranked_exactly_and_only_overflowing_scores_are_null(
    spark,
):
    vectors = np.random.default_rng(0).uniform(-1, 1, (150, 3)).tolist()
    vectors += [
        [1e7, 0.0, 0.0],
        [1e30, 1e30, 0.5],
        [1e30, 1e30, 1.0],
        [1e30, -1e30, 2.0],
        [-3e38, 1.0, 0.0],
    ]
    vectors = dict(
        enumerate([*vectors, [1e30, 1e30, 2.0], [1.0, 0.0, 0.0], [1.0, -1.0, 1.0]])
    )
    quantized_df = quantize_embeddings(make_embeddings_df(spark, vectors.items()))
    actual = to_multiset(
        top_inner_products(quantized_df, quantized_df, shard_components=600)
    )
    assert actual == brute_force_top_k(vectors, vectors)
    assert (156, 5, 150, 10**7 * 1024**2) in actual and (151, 1, 155, None) in actual
    assert to_multiset(
        top_inner_products(quantized_df.filter("vec_id > 149"), quantized_df, 200)
    ) == brute_force_top_k(vectors, range(150, 158), 200)


def test_empty_inputs(spark):
    empty_df = quantize_embeddings(make_embeddings_df(spark, []))
    single_row_df = quantize_embeddings(make_embeddings_df(spark, [(1, [1.0])]))
    assert (
        top_inner_products(empty_df, empty_df).collect()
        == top_inner_products(single_row_df, empty_df).collect()
        == []
    )


def test_sample_embeddings_match_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    assert_matches_sql(
        queries.top_k_search(spark, str(data_dir)),
        queries.TOP_INNER_PRODUCTS_SQL,
        data_dir,
    )
