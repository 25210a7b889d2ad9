"""Near-duplicate clustering using BagMinHash LSH banding and exact weighted Jaccard verification.

1. Documents with identical shingle bags are linked to the one with the smallest id, which represents them.
2. Texts whose signatures match on an entire band share an LSH bucket.
3. Each text is compared with the first text in each of its buckets. This connects nearly every
   cluster in time linear in the cluster size.
4. If a bucket still contains multiple clusters, all texts outside the largest are compared with the
   rest. No edge within a bucket is missed, and large buckets are never truncated or skipped.

Comparisons run in tiles of bounded size. Large tiles first screen candidates by signature only. Only
texts with a likely match are then shuffled into small tiles, which return a spanning forest instead
of all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from obsmart.llm import columns
from obsmart.llm.arrays import to_list_array, row_sums, splitmix64
from obsmart.llm.bag_minhash import build_shingle_bags, compute_signatures
from obsmart.llm.components import connected_components
from obsmart.llm.tasks import (
    Batches,
    BatchResults,
    map_batches,
    map_groups,
    rebatch_by_text_bytes,
)
from obsmart.operators.relational import (
    first_per_key,
    join_dimension,
    join_sparse,
    salted_join,
)
from obsmart.sources.scratch import materialize

# Small enough that the arrays used to compute a batch's signatures fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 512 << 10
_SHARD_SHINGLES = 500_000
_PROBE_BATCH_SIZE = 32
_PARTNERS_AT_ONCE = 10_000
_GROUP_KEY_SLOTS = 8
_MEMBER_COLUMNS = ("node", "shingles", "component", "probes")


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings.

    With the defaults, two texts exactly at the threshold share a band with probability 0.99994.

    A tile holds two shards, each limited to about `shard_signatures` signatures or `shard_texts` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    shard_signatures: int = 500
    shard_texts: int = 100

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum matching slots to pass screening: five standard deviations below the mean at the threshold."""
        return self.slots * self.threshold - 5 * math.sqrt(
            self.slots * self.threshold * (1 - self.threshold)
        )


def near_duplicate_classes(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, the smallest id in its cluster (`class_id`), and whether it has that id (`kept`).

    Two documents are linked if the weighted Jaccard similarity of their bags of lowercased word
    shingles is at least the threshold. A cluster is a connected component of the resulting graph.

    Text is never truncated. Null or blank text matches nothing. A row with a null id is excluded from
    matching: it is kept, with a null `class_id`. Rows that share an id belong to the same cluster and
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    clustered = documents.select(columns.doc_id()).join(
        _find_duplicates(documents, settings), "doc_id", "left"
    )
    class_id = coalesce("class_id", "doc_id")
    return clustered.select(
        "doc_id", class_id.alias("class_id"), isnull("class_id").alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to a single row. If their other columns differ,
    the row that sorts first when cast to a string is kept.
    """
    rows = documents.select(columns.doc_id(), columns.row_struct())
    duplicate_ids = _find_duplicates(documents, settings).select("doc_id")
    reused_ids = (
        rows.groupBy("doc_id")
        .count()
        .filter("doc_id is not null and count > 1")
        .select("doc_id")
    )
    reused_ids = materialize(
        reused_ids.join(duplicate_ids, "doc_id", "left_anti"), "reused-ids"
    )
    deduplicated = join_sparse(
        rows, duplicate_ids.union(reused_ids), "doc_id", "left_anti"
    )
    if not reused_ids.isEmpty():
        reused_id_rows = join_sparse(rows, reused_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            first_per_key(
                reused_id_rows, ["doc_id", "row.text"], [col("row").cast("string")]
            )
        )
    return columns.unpack(deduplicated)


def _find_duplicates(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the `doc_id` and `class_id` of every document except the one with the smallest id in each cluster."""
    texts = documents.filter("doc_id is not null").select(
        columns.doc_id().alias("node"), columns.text()
    )
    schema = (
        "node long, digest binary, shingles long, buckets array<long>, sketch binary"
    )
    signatures = materialize(
        map_batches(texts, partial(_compute_sketches, settings), schema), "signatures"
    )
    exact_duplicates = materialize(
        _with_first_node(signatures.select("node", "digest"), "digest").filter(
            "node != first"
        ),
        "copies",
    )
    version_key = struct("node", "digest").alias("version")
    representatives = join_sparse(
        signatures.select("*", version_key),
        exact_duplicates.select(version_key),
        "version",
        "left_anti",
    )

    banded = representatives.select(
        "node", "shingles", explode("buckets").alias("bucket")
    )
    members = materialize(_with_first_node(banded, "bucket"), "bucket-members")
    sketches = signatures.select("node", "sketch")

    def find_edges(groups: DataFrame) -> DataFrame:
        return _find_verified_edges(
            materialize(groups, "groups"), sketches, texts, settings
        )

    initial_components = connected_components(find_edges(_group_by_first_node(members)))
    remaining_edges = find_edges(_group_unresolved_buckets(members, initial_components))
    edges = remaining_edges.union(initial_components).union(
        exact_duplicates.select("node", "first")
    )
    return connected_components(edges).toDF("doc_id", "class_id")


def _compute_sketches(settings: MinHashSettings, batches: Batches) -> BatchResults:
    for batch in rebatch_by_text_bytes(batches, _SIGNATURE_BATCH_BYTES):
        bags = build_shingle_bags(batch["text"], settings.shingle_words)
        signatures = compute_signatures(bags, settings.slots)
        indexed_slots = signatures | np.arange(settings.slots, dtype=np.uint64) << 32
        buckets = (
            splitmix64(indexed_slots)
            .reshape(-1, settings.band_slots)
            .sum(axis=1)
            .view(np.int64)
        )
        weighted_shingles = np.column_stack(
            [bags.shingles, bags.weights.view(np.uint64)]
        )
        result = [
            batch["node"],
            pa.array(
                [
                    xxhash.xxh3_128_digest(weighted_shingles[start:end].tobytes())
                    for start, end in pairwise(bags.offsets)
                ]
            ),
            pa.array(bags.totals),
            to_list_array(buckets, np.arange(len(batch) + 1) * settings.bands),
            # One byte per slot is enough for screening, since collisions only add false positives.
            pa.array([row.tobytes() for row in signatures.astype(np.uint8)]),
        ]
        yield [column.filter(np.diff(bags.offsets) > 0) for column in result]


def _with_first_node(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is shared by multiple nodes, adding the smallest of those nodes as `first`."""
    node_bounds = rows.groupBy(key).agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    shared_keys = materialize(
        node_bounds.filter("first < last").drop("last"), f"shared-{key}"
    )
    return join_sparse(rows, shared_keys, key, spread_by="node")


def _group_by_first_node(members: DataFrame) -> DataFrame:
    """Build one candidate group per node that is first in a bucket, containing all members of those buckets."""
    groups = members.select(col("first").alias("group"), "node", "shingles").distinct()
    return groups.withColumns(
        {"component": col("node"), "probes": col("node") == col("group")}
    )


def _group_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build one candidate group per bucket whose members, excluding the first, span multiple components.

    Members outside the bucket's largest component are marked as probes.
    """
    other_members = members.filter("node != first").join(components, "node", "left")
    other_members = other_members.select(
        "bucket", "node", "shingles", coalesce("component", "node").alias("component")
    )
    component_sizes = other_members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    rows = join_dimension(
        other_members,
        materialize(bucket_stats.filter("classes > 1"), "buckets"),
        "bucket",
        spread_by="node",
    )
    is_probe = col("component") != col("largest")
    return rows.select(
        col("bucket").alias("group"),
        "node",
        "shingles",
        "component",
        is_probe.alias("probes"),
    )


def _find_verified_edges(
    groups: DataFrame, sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges `(a, b)` that connect each probe to all similar members of its group."""

    def build_tiles(
        members: DataFrame, node_data: DataFrame, load: Column
    ) -> DataFrame:
        member_data = join_sparse(
            node_data, members.select("node").distinct(), "node", "left_semi"
        ).distinct()
        return salted_join(
            _assign_tiles(members, load), member_data, "node", spread_by="tile"
        )

    sketch_tiles = build_tiles(groups, sketches, lit(1 / settings.shard_signatures))
    schema = "group long, node long, shingles long, component long, probes boolean"
    screened = map_groups(
        sketch_tiles, "tile", partial(_screen_candidates, settings), schema
    )
    candidates = screened.groupBy("group", "node", "shingles", "component").agg(
        F.max("probes").alias("probes")
    )
    candidates = materialize(candidates, "likely")
    if candidates.isEmpty():
        return candidates.select(col("node").alias("a"), col("component").alias("b"))
    text_tiles = build_tiles(
        candidates, texts, 1 / settings.shard_texts + col("shingles") / _SHARD_SHINGLES
    )
    return materialize(
        map_groups(
            text_tiles, "tile", partial(_verify_candidates, settings), "a long, b long"
        ),
        "links",
    )


def _assign_tiles(groups: DataFrame, load: Column) -> DataFrame:
    """Assign members to tiles so that each probe shares a tile with every other member of its group.

    `load` is the fraction of a shard that one member occupies. A small group fits in one tile. A large
    group is split into probe and non-probe shards, and each probe shard forms a tile with every other shard.
    """
    group_loads = groups.groupBy("group").agg(
        F.sum(load).alias("load"),
        ceil(F.sum(when(col("probes"), load))).alias("probing"),
        ceil(F.sum(when(col("probes"), 0).otherwise(load))).alias("others"),
    )
    large_groups = materialize(group_loads.filter("load > 2"), "large-groups")
    rows = join_dimension(groups, large_groups, "group", spread_by="node", how="left")
    unsharded = rows.filter("load is null").select(
        col("group").alias("tile"), *_MEMBER_COLUMNS
    )

    num_probe_shards = col("probing")
    num_other_shards = col("others")
    node_hash = xxhash64("node")
    shard = when(col("probes"), pmod(node_hash, num_probe_shards)).otherwise(
        num_probe_shards + pmod(node_hash, num_other_shards)
    )
    last_partner = (
        when(col("probes"), num_probe_shards + num_other_shards).otherwise(
            num_probe_shards
        )
        - 1
    )
    chunk_start = explode(sequence(lit(0), last_partner, lit(_PARTNERS_AT_ONCE)))
    partner = explode(
        sequence("first", least(col("first") + _PARTNERS_AT_ONCE - 1, last_partner))
    )
    paired = (
        rows.filter("load is not null")
        .withColumn("first", chunk_start)
        .withColumn("partner", partner)
    )
    tile = xxhash64("group", least(shard, "partner"), greatest(shard, "partner"))
    return unsharded.union(
        paired.filter(col("partner") != shard).select(tile, *_MEMBER_COLUMNS)
    )


def _screen_candidates(settings: MinHashSettings, tile: pa.RecordBatch) -> list[tuple]:
    """Return a new candidate group of the probes and members of other components with similar signatures.

    Groups with the same key are verified together, which avoids repeating the work for each shared bucket.
    A small group is keyed by its member ids, and a large one by its median signature prefix.
    """
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    member_arrays = node, _, component, is_probe = [
        tile[name].to_numpy(zero_copy_only=False) for name in _MEMBER_COLUMNS
    ]
    is_candidate, probe_indices = np.zeros(len(tile), bool), np.flatnonzero(is_probe)
    for start in range(0, len(probe_indices), _PROBE_BATCH_SIZE):
        probe_batch = probe_indices[start : start + _PROBE_BATCH_SIZE]
        is_similar = (sketches[probe_batch, None] == sketches).sum(
            axis=2, dtype=np.uint16
        ) >= settings.least_agreement
        is_similar &= component[probe_batch, None] != component
        is_candidate |= is_similar.any(axis=0)
        is_candidate[probe_batch] |= is_similar.any(axis=1)
    is_large = is_candidate.sum() > settings.shard_texts
    group_key = (
        np.median(sketches[is_candidate, :_GROUP_KEY_SLOTS], axis=0)
        if is_large
        else np.sort(node[is_candidate])
    )
    group_id = xxhash.xxh3_64_intdigest(group_key.tobytes()) >> 1
    return [
        (group_id, *member)
        for member in zip(*(values[is_candidate].tolist() for values in member_arrays))
    ]


def _verify_candidates(settings: MinHashSettings, tile: pa.RecordBatch) -> set[tuple]:
    """Return edges between the components in a tile whose texts meet the weighted Jaccard threshold."""
    bags = build_shingle_bags(tile["text"], settings.shingle_words)
    unique_shingles, codes = np.unique(bags.shingles, return_inverse=True)
    totals = bags.totals
    old_labels = tile["component"].to_numpy()
    components, sizes = np.unique(old_labels, return_counts=True)
    new_labels = old_labels.copy()
    is_pending = np.ones(len(tile), bool)
    # Process small components first to avoid comparing the members of a large one with each other.
    for i in np.lexsort((old_labels, sizes[np.searchsorted(components, old_labels)])):
        is_pending[i] = False
        if (new_labels[is_pending] == new_labels[i]).all():
            break
        query_slice = slice(*bags.offsets[i : i + 2])
        query_weights = np.zeros(len(unique_shingles), np.int64)
        query_weights[codes[query_slice]] = bags.weights[query_slice]
        intersection = row_sums(
            np.minimum(query_weights[codes], bags.weights), bags.offsets
        )
        matched_labels = new_labels[
            intersection / (totals + totals[i] - intersection) >= settings.threshold
        ]
        new_labels[np.isin(new_labels, matched_labels)] = matched_labels.min()
    return set(
        zip(
            old_labels[old_labels != new_labels].tolist(),
            new_labels[old_labels != new_labels].tolist(),
        )
    )
