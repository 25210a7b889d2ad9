"""Bags of word shingles and their BagMinHash signatures (Ertl, "BagMinHash", KDD 2018).

A shingle that occurs w times covers the weight levels (0, w]. Each level has a unit-rate Poisson
process whose points are assigned to random signature slots, and each slot keeps its earliest point.
Two bags match in a slot if the earliest point of their union lies on a level that both cover. The
probability of this is exactly their weighted Jaccard similarity, sum(min) / sum(max).

Levels are not enumerated individually. A range of levels is treated as a single process and is bisected
only when it has a point early enough to affect the signature, so the cost per shingle is logarithmic in
its weight. All random values are derived by hashing the shingle and the range, so they are consistent
across bags.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from obsmart.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    positions_in_row,
    row_sums,
    splitmix64,
)


class ShingleBags(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.offsets)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Build bags of lower-cased word shingles. A text shorter than `shingle_size` words is a single shingle."""
    word_hashes, word_counts = _hash_words(texts)
    padded_lengths = np.maximum(word_counts, shingle_size)
    padded_offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[
        np.repeat(padded_offsets[:-1], word_counts) + positions_in_row(word_counts)
    ] = word_hashes
    rolling_hashes = padded_hashes
    for shift in range(1, shingle_size):
        rolling_hashes = splitmix64(rolling_hashes[:-1]) + padded_hashes[shift:]

    shingle_counts = np.where(word_counts > 0, padded_lengths - shingle_size + 1, 0)
    shingles = rolling_hashes[
        np.repeat(padded_offsets[:-1], shingle_counts)
        + positions_in_row(shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    word_lists = pc.utf8_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], np.diff(list_offsets(word_lists))


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return one row of `num_slots` 32-bit values per bag, each identifying the earliest point in its slot.

    Points are sampled up to a time horizon at which 90% of bags have filled every slot. The remaining
    bags are retried with increasing horizons, so the result is the same as with no time limit.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    total_weights = bags.totals
    slot_minima = np.full((len(total_weights), num_slots), empty_sentinel, np.uint64)
    bag_idx = parent_indices(np.diff(bags.offsets))
    shingles, weights = bags.shingles, bags.weights
    horizons = num_slots * (np.log(num_slots) + 2.3) / np.maximum(total_weights, 1)
    while len(bag_idx):
        for shingle_idx, seeds, times in _iter_active_levels(
            shingles, weights, horizons[bag_idx]
        ):
            for point_bag_idx, points, point_times in _generate_points(
                bag_idx[shingle_idx], seeds, times, horizons
            ):
                slot_idx = ((points >> 32) * np.uint64(num_slots) >> 32).view(np.int64)
                # Positive floats sort like their bit patterns, so one minimum tracks both the time and the point id.
                packed = (
                    point_times.astype(np.float32).view(np.uint32).astype(np.uint64)
                    << 32
                    | points & 0xFFFFFFFF
                )
                np.minimum.at(
                    slot_minima.reshape(-1),
                    point_bag_idx * num_slots + slot_idx,
                    packed,
                )
        needs_retry = (slot_minima == empty_sentinel).any(axis=1)[bag_idx]
        bag_idx = bag_idx[needs_retry]
        shingles = shingles[needs_retry]
        weights = weights[needs_retry]
        horizons = horizons * 1.5
    return slot_minima.astype(np.uint32)


def _iter_active_levels(
    shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple]:
    """Yield (shingle index, seed, first arrival time) arrays for covered levels with a point within the horizon.

    The initial ranges are (0, 1], (1, 2], (2, 4], ... When a range is bisected, a random half inherits
    its first point, and the other half samples a new waiting time starting from that point.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    shingle_idx = parent_indices(range_counts)
    high = 1 << positions_in_row(range_counts)
    low = high >> 1
    times = np.zeros(len(shingle_idx))
    needs_sample = np.ones(len(shingle_idx), bool)
    while len(shingle_idx):
        # The sum of the endpoints uniquely identifies a range.
        seeds = splitmix64(
            shingles[shingle_idx] ^ splitmix64((low + high).view(np.uint64))
        )
        times = times + needs_sample * _exponential_samples(seeds) / (high - low)
        is_active = (low < weights[shingle_idx]) & (times <= horizons[shingle_idx])
        is_leaf = is_active & (high - low == 1)
        needs_split = is_active & (high - low > 1)
        yield shingle_idx[is_leaf], seeds[is_leaf], times[is_leaf]

        middle = (low[needs_split] + high[needs_split]) >> 1
        upper_has_point = (seeds[needs_split] & 1).astype(bool)
        shingle_idx = np.tile(shingle_idx[needs_split], 2)
        times = np.tile(times[needs_split], 2)
        low = np.concatenate([low[needs_split], middle])
        high = np.concatenate([middle, high[needs_split]])
        needs_sample = np.concatenate([upper_has_point, ~upper_has_point])


def _generate_points(
    bag_idx: np.ndarray, seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple]:
    """Yield the points of individual levels up to their bag's horizon, sampled in batches of increasing size."""
    num_sampled = 0
    while len(bag_idx):
        batch_size = 1 + num_sampled // 4
        points = splitmix64(
            seeds
            + np.arange(num_sampled, num_sampled + batch_size, dtype=np.uint64)[:, None]
        )
        next_times = times + np.cumsum(_exponential_samples(splitmix64(points)), axis=0)
        point_times = np.vstack([times, next_times[:-1]])
        in_horizon = point_times <= horizons[bag_idx]
        yield np.broadcast_to(bag_idx, in_horizon.shape)[in_horizon], points[
            in_horizon
        ], point_times[in_horizon]
        has_more = next_times[-1] <= horizons[bag_idx]
        bag_idx = bag_idx[has_more]
        seeds = seeds[has_more]
        times = next_times[-1][has_more]
        num_sampled = num_sampled + batch_size


def _exponential_samples(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times with rate 1."""
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)
