"""Exact top-k search by integer inner product, using one ball tree per shard of candidate vectors.

Candidates are hash-partitioned by id into shards, and queries into blocks, so both have bounded size
regardless of the vector distribution. Each tree is built once and cogrouped with every query block.
Shards are searched in rounds of increasing size. Each query's current kth-best score is passed to the
next round as a threshold, so later shards prune from the root and return only hits that can still
enter the top k.

The trees compute 64-bit scores. Pairs involving a "wide" vector, whose norm is too large for that, are
scored separately with arbitrary-precision integers, using the same shards and blocks.
"""

from __future__ import annotations

import io
import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from obsmart.llm import ball_tree
from obsmart.llm.tasks import prepare_session
from obsmart.llm.vectors import as_matrix, is_finite, deduplicate_embeddings
from obsmart.sources.scratch import materialize

_WAVE_GROWTH = 8
_MIN_SHARDS = 8
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_WIDE_HITS_SCHEMA = _HITS_SCHEMA.append(pa.field("overflow", pa.binary()))
# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_NARROW_SQUARED_NORM = 9e18
# Sort key for scores that fit in 64 bits. It sorts between the negative and positive overflow keys.
_NO_OVERFLOW = b"\x80\x00"
# Upper bound on the relative rounding error of a double-precision inner product.
_ROUNDING_TOLERANCE = 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: float = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, where `vector` is `embedding` multiplied by `scale` and rounded down.

    Components are integers stored as doubles; a component that overflows a double raises an error.
    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Larger doubles are already integers, and `floor` would clamp them to 64 bits.
        rounded = when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double"))
        return rounded.when(F.abs(scaled) < math.inf, scaled).otherwise(
            raise_error("a scaled component is infinite")
        )

    valid_embeddings = deduplicate_embeddings(embeddings).filter(is_finite("embedding"))
    return valid_embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_components: int = 1 << 22,
    leaf_vectors: int = 64,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `quantize_embeddings`. Self-matches (same id) are excluded, ties are broken
    by the smaller id, and a query with fewer than `k` candidates returns all of them. Zero and empty
    vectors score 0, and shorter vectors are zero-padded. If either input is empty, so is the result.
    A pair whose inner product overflows 64 bits is ranked by its exact value but has a null `score`.

    Each candidate shard and each query block holds about `shard_components` values.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_wide = (
        aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        >= _MAX_NARROW_SQUARED_NORM
    )
    queries = materialize(queries.withColumn("is_wide", is_wide), "queries")
    candidates = materialize(candidates.withColumn("is_wide", is_wide), "candidates")
    all_vectors = queries.withColumn("is_query", lit(True)).union(
        candidates.withColumn("is_query", lit(False))
    )
    stats = all_vectors.agg(
        count_if("is_query"), count_if("is_wide"), count("*"), F.max(size("vector"))
    )
    num_queries, num_wide, num_rows, dimensions = stats.first()
    dimensions = max(dimensions or 0, 1)
    num_shards = max(
        math.ceil((num_rows - num_queries) * dimensions / shard_components), _MIN_SHARDS
    )
    num_blocks = max(math.ceil(num_queries * (dimensions + k) / shard_components), 1)

    sharded_candidates = candidates.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    trees = materialize(
        _build_trees(
            sharded_candidates.filter("not is_wide"), dimensions, leaf_vectors
        ),
        "ball-trees",
    )
    trees = trees.withColumn(
        "block", explode(sequence(lit(0).cast("bigint"), lit(num_blocks - 1)))
    )
    queries = queries.withColumnRenamed("vec_id", "query_id")
    queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(num_blocks)))

    def search_shards(
        query_df: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        query_df = query_df.filter("not is_wide")
        query_df = query_df.withColumn(
            "shard", explode(sequence(lit(first_shard).cast("bigint"), lit(last_shard)))
        )
        indexes = trees.filter(col("shard").between(first_shard, last_shard))
        cogrouped = query_df.groupBy("shard", "block").cogroup(
            indexes.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda block, index: _search_shard(block, index, k),
            "query_id long, vec_id long, score long",
        )

    top_hits = _rank_hits(
        search_shards(queries.withColumn("floor", lit(None).cast("bigint")), 0, 0), k
    )
    num_searched = 1
    while num_searched < num_shards:
        top_hits = materialize(top_hits, "best-so-far")
        thresholds = top_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        first_shard, num_searched = num_searched, min(
            num_searched * _WAVE_GROWTH, num_shards
        )
        top_hits = _rank_hits(
            search_shards(
                queries.join(thresholds, "query_id", "left"),
                first_shard,
                num_searched - 1,
            ).union(top_hits.drop("rank")),
            k,
        )
    if not num_wide:
        return top_hits
    top_hits = top_hits.drop("rank").withColumn("overflow", lit(_NO_OVERFLOW))
    return _rank_hits(
        top_hits.union(_find_wide_hits(queries, sharded_candidates, k, dimensions)),
        k,
        desc("overflow"),
    )


def _rank_hits(hits: DataFrame, k: int, *leading_sort_keys: Column) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            *leading_sort_keys, desc("score"), "vec_id"
        )
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _build_trees(
    sharded_candidates: DataFrame, dimensions: int, leaf_vectors: int
) -> DataFrame:
    def build_shard_tree(shard: pa.Table) -> pa.Table:
        vectors = as_matrix(shard["vector"].combine_chunks(), dimensions)
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **ball_tree.build_tree(
                shard["vec_id"].to_numpy(), vectors, leaf_vectors
            )._asdict(),
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [buffer.getvalue()]})

    prepare_session(sharded_candidates.sparkSession)
    return sharded_candidates.groupBy("shard").applyInArrow(
        build_shard_tree, "shard long, tree binary"
    )


def _search_shard(block: pa.Table, index: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(index):
        return _HITS_SCHEMA.empty_table()
    tree = ball_tree.BallTree(**np.load(io.BytesIO(index["tree"][0].as_py())))
    queries = as_matrix(block["vector"].combine_chunks(), tree.vectors.shape[1])
    thresholds = block["floor"].fill_null(ball_tree.NO_SCORE).to_numpy()
    return pa.table(
        list(
            ball_tree.search_top_k(
                tree, block["query_id"].to_numpy(), queries, thresholds, k
            )
        ),
        schema=_HITS_SCHEMA,
    )


def _find_wide_hits(
    queries: DataFrame, sharded_candidates: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Return the top hits per block and shard among pairs whose query or candidate has `is_wide` set."""

    def search_all_pairs(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        blocks = query_df.select("block").distinct()
        shards = candidate_df.select("shard").distinct()
        query_df = query_df.crossJoin(broadcast(shards)).select(
            "shard", "block", "query_id", "vector"
        )
        candidate_df = candidate_df.crossJoin(broadcast(blocks)).select(
            "shard", "block", "vec_id", "vector"
        )
        # Both sides share lineage, so rename the columns to avoid ambiguous references.
        candidate_df = candidate_df.toDF("own_shard", "own_block", "vec_id", "vector")
        cogrouped = query_df.groupBy("shard", "block").cogroup(
            candidate_df.groupBy("own_shard", "own_block")
        )
        schema = "query_id long, vec_id long, score long, overflow binary"
        return cogrouped.applyInArrow(
            lambda block, shard: _search_wide(block, shard, k, dimensions), schema
        )

    return search_all_pairs(queries.filter("is_wide"), sharded_candidates).union(
        search_all_pairs(
            queries.filter("not is_wide"), sharded_candidates.filter("is_wide")
        )
    )


def _search_wide(block: pa.Table, shard: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Prune candidates using floating-point score bounds, then select the top `k` with exact integer arithmetic."""
    ids = shard["vec_id"].to_pylist()
    vectors = as_matrix(shard["vector"].combine_chunks(), dimensions)
    queries = as_matrix(block["vector"].combine_chunks(), dimensions)
    hits = []
    # Keep `k + 1` candidates because one of them may be the query itself.
    magnitudes = np.abs(vectors)
    num_to_keep = min(k + 1, len(ids))
    for query_id, query in zip(block["query_id"].to_pylist(), queries):
        with np.errstate(over="ignore", invalid="ignore"):
            approx_scores, error = (
                vectors @ query,
                (magnitudes @ np.abs(query)) * _ROUNDING_TOLERANCE,
            )
            is_bounded = np.isfinite(approx_scores) & np.isfinite(error)
            lower, upper = np.where(
                is_bounded, approx_scores - error, -np.inf
            ), np.where(is_bounded, approx_scores + error, np.inf)
        candidate_rows = np.flatnonzero(
            upper >= np.partition(lower, -num_to_keep)[-num_to_keep]
        )
        int_query = list(map(int, query.tolist()))
        scores = {
            ids[row]: sum(map(operator.mul, int_query, map(int, vectors[row].tolist())))
            for row in candidate_rows
        }
        top_hits = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]
        hits += [
            (query_id, vec_id, *_encode_score(-negated_score))
            for negated_score, vec_id in top_hits
        ]
    return (
        pa.table(list(zip(*hits)), schema=_WIDE_HITS_SCHEMA)
        if hits
        else _WIDE_HITS_SCHEMA.empty_table()
    )


def _encode_score(product: int) -> tuple[int | None, bytes]:
    """Encode an inner product as `(score, overflow)`.

    If it overflows 64 bits, `score` is None and `overflow` is an order-preserving binary sort key:
    the signed byte length followed by the big-endian value.
    """
    if -(1 << 63) <= product < 1 << 63:
        return product, _NO_OVERFLOW
    num_bytes = product.bit_length() // 8 + 1
    length_prefix = int.from_bytes(_NO_OVERFLOW) + (
        num_bytes if product > 0 else -num_bytes
    )
    return None, length_prefix.to_bytes(len(_NO_OVERFLOW)) + product.to_bytes(
        num_bytes, signed=True
    )
