"""Detect license texts and notices in documents using patience alignment, in a single pass with no shuffle."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, col, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from obsmart.llm import columns
from obsmart.llm.license_texts import TEMPLATES, LicenseTemplate
from obsmart.llm.patience import align
from obsmart.llm.tasks import prepare_session

# Matches runs of letters and numbers, including dotted version numbers.
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# On each side of the seed, a match may span twice the template's word count on that side plus this many words.
_SLACK_WORDS = 3
_FINDINGS_SCHEMA = (
    "array<struct<license string, coverage double, start long, end long>>"
)


class _CompiledTemplate(NamedTuple):
    """A tokenized template with its minimum number of aligned words and the positions of its seed words."""

    license: str
    keys: set[str]
    words: list[str]
    needed: int
    seeds: list[int]


class _Finding(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add `licenses`, the sorted names of the detected licenses, and `findings`, the matches in text order.

    Each finding has the `license`, its `coverage` (the fraction of template words that are aligned) and
    the zero-based code point range `[start, end)`. Matching ignores case, punctuation and line breaks.
    Among overlapping findings, the one with the most aligned words is kept; ties are broken by higher
    coverage, then by license name.

    Texts are scanned in full regardless of length, and every occurrence is reported. A null or empty text
    has no findings. Duplicate rows get the same result. Other columns pass through unless their names
    collide with an output column, and an empty input gives an empty result.
    """
    compiled_templates = [
        _compile_template(template, min_coverage) for template in templates
    ]
    seed_alternation = "|".join(
        sorted(
            {
                re.escape(template.words[seed])
                for template in compiled_templates
                for seed in template.seeds
            }
        )
    )
    seed_pattern = (
        rf"(^|[^a-z])({seed_alternation.replace('license', 'licen[cs]e')})($|[^a-z])"
    )
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_licenses_udf(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, seed_pattern, ignore_case=True), texts, ""
        )
        return pa.array(
            [
                _find_licenses(text, compiled_templates) if text else []
                for text in candidates.to_pylist()
            ],
            result_type,
        )

    prepare_session(documents.sparkSession)
    scanned = documents.select(
        columns.row_struct(), find_licenses_udf(columns.text()).alias("findings")
    )
    license_names = sort_array(array_distinct("findings.license"))
    return columns.unpack(scanned, licenses=license_names, findings=col("findings"))


def _compile_template(
    template: LicenseTemplate, min_coverage: float
) -> _CompiledTemplate:
    """Tokenize a template and choose seed words such that every match aligns at least one of them.

    The seed is the first keyword, if any. Otherwise the seeds are the longest words, one more than a match may omit.
    """
    keywords, words = (
        [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]
        for text in (template.keys, template.text)
    )
    if (
        not words
        or not set(keywords) <= set(words)
        or keywords
        and not keywords[0].isalpha()
    ):
        raise ValueError(
            f"the keys of {template.license} must be words of its text, the first not a number"
        )
    min_aligned = max(math.ceil(round(min_coverage * len(words), 9)), 1)
    longest_first = sorted(
        range(len(words)),
        key=lambda position: (not words[position].isalpha(), -len(words[position])),
    )
    seeds = (
        [words.index(keywords[0])]
        if keywords
        else longest_first[: len(words) - min_aligned + 1]
    )
    return _CompiledTemplate(template.license, set(keywords), words, min_aligned, seeds)


def _normalize_word(word: str) -> str:
    """Lowercase a word, normalize "licence" to "license" and strip a trailing ".0" from version numbers."""
    return word.lower().replace("licence", "license").removesuffix(".0")


def _find_licenses(text: str, templates: Sequence[_CompiledTemplate]) -> list[_Finding]:
    normalized_by_word = {
        word: _normalize_word(word) for word in set(_WORD_PATTERN.findall(text))
    }
    vocabulary = set(normalized_by_word.values())
    candidate_templates = [
        template
        for template in templates
        if template.keys <= vocabulary
        and sum(map(vocabulary.__contains__, template.words)) >= template.needed
    ]
    if not candidate_templates:
        return []
    tokens = list(_WORD_PATTERN.finditer(text))
    words = [normalized_by_word[token[0]] for token in tokens]
    positions_by_word = defaultdict(list)
    for position, word in enumerate(words):
        positions_by_word[word].append(position)

    matches = [
        (aligned, len(aligned) / len(template.words), template.license)
        for template in candidate_templates
        for aligned in _iter_matches(words, positions_by_word, template)
    ]
    covered_positions, findings = set(), []
    for aligned, coverage, license_name in sorted(
        matches, key=lambda match: (-len(match[0]), -match[1], match[2])
    ):
        # Allow partial overlap, since adjacent notices may both match a word at their boundary.
        if 2 * len(covered_positions.intersection(aligned)) < len(aligned):
            covered_positions.update(aligned)
            findings.append(
                _Finding(
                    license_name,
                    coverage,
                    tokens[aligned[0]].start(),
                    tokens[aligned[-1]].end(),
                )
            )
    return sorted(findings, key=lambda finding: finding.start)


def _iter_matches(
    words: list[str],
    positions_by_word: dict[str, list[int]],
    template: _CompiledTemplate,
) -> Iterator[list[int]]:
    """Align around each seed occurrence and yield the text positions of matches with enough words and all keywords."""
    template_words = template.words
    matched_pairs = set()
    for seed in (
        (text_pos, template_pos)
        for template_pos in template.seeds
        for text_pos in positions_by_word[template_words[template_pos]]
    ):
        if seed in matched_pairs:
            continue
        text_pos, template_pos = seed
        lower_bound = (max(text_pos - 2 * template_pos - _SLACK_WORDS, 0) - 1, -1)
        upper_bound = (
            min(
                text_pos + 2 * (len(template_words) - template_pos) + _SLACK_WORDS,
                len(words),
            ),
            len(template_words),
        )
        pairs = [
            *align(words, template_words, lower_bound, seed, backward=True),
            seed,
            *align(words, template_words, seed, upper_bound),
        ]
        if len(pairs) >= template.needed and template.keys <= {
            template_words[position] for _, position in pairs
        }:
            matched_pairs.update(pairs)
            yield [position for position, _ in pairs]
