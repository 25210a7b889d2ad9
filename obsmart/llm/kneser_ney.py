"""Interpolated Kneser-Ney character 4-gram models (Chen and Goodman, 1998), stored as sorted hash arrays.

Text is case-folded and each run of non-letters is collapsed to a single space. An n-gram packs four
16-bit symbols into one integer, with the most recent symbol in the highest bits.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from obsmart.llm.arrays import lengths_to_offsets, row_sums, splitmix64

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75
_SPACE_SYMBOL = ord(" ")


class SortedHashMap(NamedTuple):
    """A read-only map backed by a sorted array of hashes and a parallel array of values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramLevel(NamedTuple):
    """Tables for one model order: P(ngram) = discounted[ngram] + backoff[context] * P(ngram without its first symbol)."""

    discounted: SortedHashMap
    backoff: SortedHashMap


Model = list[NgramLevel]


def extract_char_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of the texts, and each text's offsets into that array."""
    pad_length = ORDER - 1
    padded = [f"{' ' * pad_length}{text.casefold()} " for text in texts]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    symbols = _symbol_table()[np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")]
    is_letter = symbols != _SPACE_SYMBOL
    is_scored = is_letter | np.roll(is_letter, 1)
    keep_mask = is_scored.copy()
    keep_mask[starts[:, None] + np.arange(pad_length)] = True
    symbols = symbols[keep_mask]
    windows = np.ndarray(
        len(symbols) - pad_length, "<u8", symbols, strides=symbols.strides
    )
    return windows[is_scored[keep_mask][pad_length:]], lengths_to_offsets(
        np.add.reduceat(is_scored, starts, dtype=np.int64)
    )


@cache
def _symbol_table() -> np.ndarray:
    """Build the code point to symbol lookup table. Letters above U+FFFF are folded into the surrogate range."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_word_char = np.strings.isalpha(code_points.view("<U1"))
    is_word_char[
        [
            code_point
            for code_point in range(1 << SYMBOL_BITS)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = True
    folded = np.where(
        code_points >> SYMBOL_BITS, 0xD800 + code_points % 0x800, code_points
    )
    return np.where(is_word_char, folded, _SPACE_SYMBOL).astype("<u2")


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a model, lowest order first, from distinct n-grams and their counts, which must be at least one.

    Lower orders use continuation counts: the number of distinct symbols that precede an n-gram.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        context_hashes, context_indices = np.unique(
            splitmix64(_ngram_contexts(ngrams, order)), return_inverse=True
        )
        context_totals = np.bincount(context_indices, counts)
        hashes = splitmix64(ngrams)
        sort_indices = np.argsort(hashes)
        discounted = ((counts - DISCOUNT) / context_totals[context_indices]).astype(
            np.float32
        )
        backoff = (DISCOUNT * np.bincount(context_indices) / context_totals).astype(
            np.float32
        )
        levels.append(
            NgramLevel(
                SortedHashMap(hashes[sort_indices], discounted[sort_indices]),
                SortedHashMap(context_hashes, backoff),
            )
        )
        ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
    return levels[::-1]


def probabilities(models: Sequence[Model], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context, with one row per model."""
    result = np.full((len(models), len(ngrams)), 2.0**-SYMBOL_BITS)
    for order in range(1, ORDER + 1):
        suffixes = ngrams >> SYMBOL_BITS * (ORDER - order)
        # Sorted lookup keys traverse each hash array in order, avoiding random memory access.
        suffix_hashes, suffix_indices = np.unique(
            splitmix64(suffixes), return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            splitmix64(_ngram_contexts(suffixes, order)), return_inverse=True
        )
        for row, model in zip(result, models):
            row *= model[order - 1].backoff.get(context_hashes, 1.0)[context_indices]
            row += model[order - 1].discounted.get(suffix_hashes, 0.0)[suffix_indices]
    return result


def cross_entropies(
    models: Sequence[Model], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy in bits per symbol for each text and model, and each text's symbol count."""
    ngrams, offsets = extract_char_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    surprisals = -np.log2(probabilities(models, encoded.dictionary.to_numpy()))
    lengths = np.diff(offsets)
    return (
        np.column_stack([row_sums(row[ngram_indices], offsets) for row in surprisals])
        / np.maximum(lengths, 1)[:, None],
        lengths,
    )


def _ngram_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)
