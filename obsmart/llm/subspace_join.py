"""Exact cosine similarity self-join using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. After they
are rotated and split into low-dimensional blocks, at least one block must be within its share of that
distance. A range join per block therefore finds every matching pair, and each candidate is then
verified on the full vectors in double precision.

Each block's range join is partitioned by k-d tree cell. A vector is assigned to one home cell and
replicated as a probe to higher-numbered cells within the search radius. Skewed cells are split into
size-bounded tiles. Rotated coordinates are quantized to small integers, so block distances are exact
and a pair is counted only by the first block that finds it. Tiles return counts and a spanning forest
instead of pairs. Identical vectors are deduplicated before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from obsmart.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from obsmart.llm.cells import KDTree
from obsmart.llm.components import merge_roots, connected_components
from obsmart.llm.tasks import Batches, BatchResults, map_batches, map_groups
from obsmart.llm.vectors import as_matrix, is_finite, deduplicate_embeddings
from obsmart.operators.relational import join_dimension
from obsmart.sources.scratch import materialize

# Rotated unit vectors are scaled to this norm and rounded. This keeps their squared distances below
# 2^24, where float32 represents integers exactly.
_QUANTIZATION_SCALE = 1500
_LEAF_VECTORS = 256
_PROBE_BATCH_SIZE = 4096
_COMPONENTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join. Only `threshold` affects the result.

    The k-d trees are fitted on at most `sample_vectors` vectors. A tile holds up to roughly
    `tile_vectors` home vectors and four times as many probes. For high-dimensional vectors, tiles
    shrink until their home vectors total at most `tile_components` elements, so task memory does not
    grow with dimensionality.
    """

    threshold: float = 0.9
    block_dimensions: int = 8
    tile_vectors: int = 16_384
    sample_vectors: int = 32_768
    tile_components: int = 1 << 20


@dataclass(frozen=True)
class _SubspaceLayout:
    settings: JoinSettings
    blocks: int

    @property
    def dimensions(self) -> int:
        return self.blocks * self.settings.block_dimensions

    @property
    def tile_vectors(self) -> int:
        return max(
            min(
                self.settings.tile_vectors,
                self.settings.tile_components // self.dimensions,
            ),
            1,
        )

    @property
    def block_budget(self) -> int:
        """Return the per-block squared distance threshold, including a margin for quantization error."""
        max_distance = (
            _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.settings.threshold)
            + math.sqrt(self.dimensions)
            + 1
        )
        return math.ceil(max_distance**2 / self.blocks)

    def blocked(self, rotated: pa.Array) -> np.ndarray:
        """Unpack binary coordinates into an array of shape (blocks, vectors, block dimensions)."""
        values = np.frombuffer(b"".join(rotated.to_numpy(zero_copy_only=False)), "<i2")
        return (
            values.reshape(-1, self.blocks, self.settings.block_dimensions)
            .swapaxes(0, 1)
            .astype(np.float32, "C")
        )


def find_embedding_duplicates(
    embeddings_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per `vec_id` with its match count (`n_links`), `component_id` and `kept` flag.

    Two vectors match if their cosine similarity is at or above the threshold. `component_id` is the
    smallest ID in the connected component, and `kept` is true for the vector with that ID. Vectors that
    are null, empty or all zeros, or that contain a null or non-finite element, never match. Shorter
    vectors are zero-padded.

    Rows are deduplicated by ID, keeping the smallest vector if they differ. Rows with a null ID are
    dropped and other columns are ignored. Empty input returns an empty result.
    """
    if not -1 <= settings.threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    content_hash = struct(
        *(xxhash64(lit(seed), "embedding").alias(f"hash_{seed}") for seed in range(2))
    )
    vectors_df = materialize(
        deduplicate_embeddings(embeddings_df).withColumn(
            "content", when(is_valid, content_hash)
        ),
        "vectors",
    )
    hashes_df = vectors_df.filter("content is not null").groupBy("content")
    hashes_df = hashes_df.agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        F.max(size("embedding")).alias("dimensions"),
    )
    hashes_df = materialize(hashes_df, "distinct-vectors")
    num_vectors, dimensions = hashes_df.agg(count("*"), F.max("dimensions")).first()

    layout = _SubspaceLayout(
        settings, math.ceil((dimensions or 1) / settings.block_dimensions)
    )
    distinct_df = vectors_df.join(hashes_df, col("vec_id") == col("node")).select(
        "node", "copies", "embedding"
    )
    matches_df = materialize(
        _similarity_join(distinct_df, num_vectors, layout), "vector-links"
    )
    match_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        matches_df.filter("node != root").select("node", "root").toDF("a", "b")
    )
    hash_stats_df = hashes_df.join(match_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    hash_stats_df = hash_stats_df.select(
        "content",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("component", "node").alias("component_id"),
    )

    duplicates_df = materialize(hash_stats_df.filter("n_links > 0"), "linked-vectors")
    joined_df = join_dimension(
        vectors_df.select("vec_id", "content"),
        duplicates_df,
        "content",
        spread_by="vec_id",
        how="left",
    )
    component_id = coalesce("component_id", "vec_id")
    n_links = coalesce("n_links", lit(0)).alias("n_links")
    is_canonical = (component_id == col("vec_id")).alias("kept")
    return joined_df.select(
        "vec_id", n_links, component_id.alias("component_id"), is_canonical
    )


def _similarity_join(
    vectors_df: DataFrame, num_vectors: int, layout: _SubspaceLayout
) -> DataFrame:
    """Return one row per tile and matched `node`, with its match count and union-find root in that tile.

    `links` is the match count, including exact duplicates of the matched vectors. `root` is a smaller
    node or the node itself.
    """
    settings = layout.settings
    rotated_schema = f"node long, copies long, embedding {vectors_df.schema['embedding'].dataType.simpleString()}, rotated binary"
    rotated_df = materialize(
        map_batches(vectors_df, partial(_rotate_vectors, layout), rotated_schema),
        "rotated-vectors",
    )

    is_sampled = (
        pmod(xxhash64("node"), lit(num_vectors // settings.sample_vectors + 1)) == 0
    )
    sample = (
        rotated_df.filter(is_sampled)
        .select("rotated")
        .limit(settings.sample_vectors)
        .toArrow()["rotated"]
    )
    depth = max(_ceil_log2(min(num_vectors / layout.tile_vectors, len(sample) / 8)), 2)
    trees = [
        KDTree.fit(points, depth) for points in layout.blocked(sample.combine_chunks())
    ]

    def explode_cells(df: DataFrame, schema: str) -> DataFrame:
        output_schema = f"{schema}, places array<struct<cell long, lives boolean>>"
        df = map_batches(df, partial(_assign_cells, layout, trees), output_schema)
        return df.select("*", inline("places")).drop("places")

    shard_counts_df = explode_cells(
        rotated_df.select("rotated"), "rotated binary"
    ).groupBy("cell")
    shard_counts_df = shard_counts_df.agg(
        ceil(count_if("lives") / layout.tile_vectors).alias("home_shards"),
        ceil(count("*") / (4 * layout.tile_vectors)).alias("probe_shards"),
    )
    assigned_df = join_dimension(
        explode_cells(rotated_df, rotated_schema),
        materialize(shard_counts_df.filter("home_shards > 0"), "cells"),
        "cell",
        "node",
    )
    tiles_df = (
        _build_tiles(assigned_df, rotated_df.columns)
        .withColumn("block", col("cell") % layout.blocks)
        .drop("cell")
    )
    return map_groups(
        tiles_df,
        "tile",
        partial(_join_tile, layout),
        "node long, links long, root long",
    )


def _ceil_log2(value: float) -> int:
    return math.ceil(math.log2(max(value, 1)))


def _scale_vectors(
    embeddings: pa.ListArray, layout: _SubspaceLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaling each exactly by a power of two so squaring cannot overflow."""
    matrix = as_matrix(embeddings, layout.dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _rotate_vectors(layout: _SubspaceLayout, batches: Batches) -> BatchResults:
    # A random rotation distributes the distance between any two vectors evenly across the blocks.
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((layout.dimensions, layout.dimensions))
    )[0]
    for batch in batches:
        matrix, norms = _scale_vectors(batch["embedding"], layout)
        rotated = np.rint(
            matrix @ rotation * (_QUANTIZATION_SCALE / norms[:, None])
        ).astype("<i2")
        yield *batch.columns, [row.tobytes() for row in rotated]


def _assign_cells(
    layout: _SubspaceLayout, cells: list[KDTree], batches: Batches
) -> BatchResults:
    """Append each vector's home cells and the neighboring cells it probes, across all blocks."""
    batch_size = max((1 << 19) >> cells[0].depth, 1)
    for batch in (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        block_assignments = []
        for block, points in enumerate(layout.blocked(batch["rotated"])):
            row_idx, cell = cells[block].near(points, layout.block_budget)
            home_cell = cells[block].home(points)[row_idx]
            block_assignments.append(
                [
                    values[cell >= home_cell]
                    for values in (
                        row_idx,
                        cell * layout.blocks + block,
                        cell == home_cell,
                    )
                ]
            )
        row_idx, cell, in_home_cell = map(np.concatenate, zip(*block_assignments))
        order = np.argsort(row_idx, kind="stable")
        assignments = pa.StructArray.from_arrays(
            [cell[order], in_home_cell[order]], ["cell", "lives"]
        )
        yield *batch.columns, to_list_array(
            assignments, lengths_to_offsets(np.bincount(row_idx))
        )


def _build_tiles(df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Replicate rows into one tile per (home shard, probe shard) pair of each cell.

    A cell's probes are its own home vectors plus the vectors replicated from neighboring cells.
    """
    home_shards = col("home_shards")
    probe_shards = col("probe_shards")
    node_hash = xxhash64("node")
    probe_tiles = sequence(
        pmod(node_hash, probe_shards), home_shards * probe_shards - 1, probe_shards
    )
    home_tiles = sequence(
        pmod(node_hash, home_shards) * probe_shards,
        (pmod(node_hash, home_shards) + 1) * probe_shards - 1,
    )
    tile_indices = when(col("lives"), array_union(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    tile_idx = col("number")
    return df.withColumn("number", explode(tile_indices)).select(
        *passthrough_cols,
        "cell",
        xxhash64("cell", tile_idx).alias("tile"),
        "lives",
        (
            col("lives")
            & (floor(tile_idx / probe_shards) == pmod(node_hash, home_shards))
        ).alias("is_home"),
        (tile_idx % probe_shards == pmod(node_hash, probe_shards)).alias("is_probe"),
    )


def _join_tile(layout: _SubspaceLayout, tile: pa.RecordBatch) -> list[tuple]:
    node_ids, copies, in_home_cell, is_home, is_probe = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "lives", "is_home", "is_probe")
    )
    block_idx = tile["block"][0].as_py()
    blocks = layout.blocked(tile["rotated"])
    matrix, norms = _scale_vectors(tile["embedding"], layout)
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b in _range_join(
        blocks[block_idx], np.flatnonzero(is_home), np.flatnonzero(is_probe), layout
    ):
        is_canonical_pair = ~in_home_cell[b] | (node_ids[a] < node_ids[b])
        a, b = a[is_canonical_pair], b[is_canonical_pair]
        is_match = (
            np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b])
            >= layout.settings.threshold
        )
        a, b = a[is_match], b[is_match]
        for prior_block in blocks[:block_idx]:
            is_out_of_range = ((prior_block[a] - prior_block[b]) ** 2).sum(
                axis=1
            ) > layout.block_budget
            a, b = a[is_out_of_range], b[is_out_of_range]
        if len(a):
            np.add.at(
                match_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
            )
            roots = merge_roots(roots, a, b)
    matched_idx = np.flatnonzero(match_counts)
    return list(
        zip(
            node_ids[matched_idx].tolist(),
            match_counts[matched_idx].tolist(),
            node_ids[roots[matched_idx]].tolist(),
        )
    )


def _range_join(
    points: np.ndarray,
    home_idx: np.ndarray,
    probe_idx: np.ndarray,
    layout: _SubspaceLayout,
) -> Iterator[tuple]:
    """Yield size-bounded batches of (home, probe) index pairs within the per-block distance threshold."""
    tree = KDTree.fit(points[home_idx], _ceil_log2(len(home_idx) / _LEAF_VECTORS))
    home_leaf = tree.home(points[home_idx])
    squared_norms = (points**2).sum(axis=1, keepdims=True)
    # With one extra coordinate, a dot product gives the squared distance minus the home vector's squared norm.
    left = np.hstack([-2 * points, np.ones_like(squared_norms)])
    right = np.hstack([points, squared_norms])
    pairs_per_batch = _COMPONENTS_PER_BATCH // layout.dimensions
    for probe_batch in np.array_split(
        probe_idx, len(probe_idx) // _PROBE_BATCH_SIZE + 1
    ):
        probe, leaf = tree.near(points[probe_batch], layout.block_budget)
        order = np.argsort(leaf.astype(np.uint16), kind="stable")
        for start, end in pairwise(run_offsets(leaf[order])):
            leaf_homes = home_idx[home_leaf == leaf[order[start]]]
            leaf_probes = probe_batch[probe[order[start:end]]]
            candidates = np.flatnonzero(
                left[leaf_homes] @ right[leaf_probes].T
                <= layout.block_budget - squared_norms[leaf_homes]
            )
            for offset in range(0, len(candidates), pairs_per_batch):
                row, column = np.divmod(
                    candidates[offset : offset + pairs_per_batch], len(leaf_probes)
                )
                yield leaf_homes[row], leaf_probes[column]
