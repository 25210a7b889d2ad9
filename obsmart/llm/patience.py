"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(
    text: Sequence[str],
    template: Sequence[str],
    lower_bound: Pair,
    upper_bound: Pair,
    backward: bool = False,
) -> list[Pair]:
    """Return the sorted index pairs of matching words, strictly between `lower_bound` and `upper_bound`.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence
    is kept. The gaps between anchors are aligned the same way, since more words become unique within a
    smaller range. A gap with no anchors is matched inward from its ends, trying the start first unless
    `backward` is set.
    """
    aligned, gaps = [], [(lower_bound, upper_bound)]
    while gaps:
        start, end = gaps.pop()
        text_range, template_range = range(start[0] + 1, end[0]), range(
            start[1] + 1, end[1]
        )
        if not text_range or not template_range:
            continue
        template_positions = _unique_word_positions(template, template_range)
        anchors = [
            (i, template_positions[word])
            for word, i in _unique_word_positions(text, text_range).items()
            if word in template_positions
        ]
        if not anchors:
            endpoints = [
                (text_range[0], template_range[0]),
                (text_range[-1], template_range[-1]),
            ]
            anchors = [
                (i, j)
                for i, j in sorted(endpoints, reverse=backward)
                if text[i] == template[j]
            ][:1]
        if chain := longest_increasing_subsequence(anchors):
            aligned += chain
            gaps += pairwise([start, *chain, end])
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], indices: range) -> dict[str, int]:
    seen: dict[str, int | None] = {}
    for i in indices:
        seen[words[i]] = None if words[i] in seen else i
    return {word: i for word, i in seen.items() if i is not None}
