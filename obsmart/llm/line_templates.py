"""Boilerplate line removal using a log-template parse tree (He et al., "Drain", ICWS 2017).

Each line is normalized to a "shape": its tokens, with any token containing a digit masked as `<*>`.
The tree has a fixed depth and routes a shape to a leaf by token count, then by leading tokens. Within
a leaf, a shape either merges into the most similar existing template, whose differing tokens also
become `<*>`, or starts a new template. For example, "Posted by Ann in Gardens at 9:15" and
"Posted by Raj in Kitchens at 11:40" count toward the same template.

Spark builds the tree with a group-by and does all the counting. Only the distinct shapes of leaves
that could produce a recurring template are sent to Python workers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from obsmart.llm import columns
from obsmart.llm.tasks import Batches, BatchResults, map_batches, map_groups
from obsmart.operators.relational import join_dimension, join_sparse
from obsmart.sources.scratch import materialize

WILDCARD = "<*>"
_PART_BYTES = 8 << 20
# If a shape would be replicated to more tiles than this, parsing it is cheaper than prefiltering it.
_MAX_TILES = 32


@dataclass(frozen=True)
class TemplateSettings:
    """Template mining settings.

    A template is recurring if it appears in at least `min_documents` distinct texts, so exact
    duplicates count once.

    A shape matches a template in its leaf if at least the fraction `similarity` of the tokens after
    the `leading_tokens` are equal. A leaf with more than `part_shapes` shapes is prefiltered and
    streamed instead of being loaded into memory, with the same result.

    A shape with more than `passage_tokens` tokens is a passage. Passages are too long to repeat by
    chance, so appearing in two distinct texts is enough to count as recurring.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    part_shapes: int = 4096
    passage_tokens: int = 50


def find_recurring_templates(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each recurring `template` string with its distinct text count (`documents`) and `first_doc_id`."""
    _, recurring, generalized = _mine_templates(documents, settings)
    templates = (
        generalized.select("template")
        .union(_split_lines(documents, settings).select("shape"))
        .distinct()
    )
    matched = templates.join(recurring, xxhash64("template") == col("template_hash"))
    return matched.select("template", "documents", "first_doc_id")


def drop_recurring_lines(
    documents: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching recurring templates from `text` and list their 0-based numbers in `dropped_lines`.

    With `keep_first`, each template's lines are kept in the document with the smallest id, so
    frequently copied content is retained once. A duplicate passage that appears in too few texts to
    be boilerplate is also dropped, but is always kept in its first document and in exact duplicates
    of that document.

    Text is split on line feeds. Blank lines are preserved, and retained lines are unchanged regardless
    of length. Null text stays null, and a text whose lines are all dropped becomes empty. Duplicate
    rows count once and get the same result. A row with a null id is also cleaned, but never counts as
    the first document. Other columns pass through, an existing `dropped_lines` column is overwritten,
    and empty input produces empty output.
    """
    lines, recurring, _ = _mine_templates(documents, settings)
    to_drop = join_sparse(lines, recurring, "template_hash", spread_by="document")
    if keep_first:
        to_drop = to_drop.filter(
            coalesce(col("document.doc_id") != col("first_doc_id"), lit(True))
        )
    to_drop = to_drop.select("document", "number").union(
        _find_duplicate_passages(lines)
    )
    dropped_by_doc = to_drop.groupBy("document").agg(
        sort_array(collect_set("number")).alias("dropped")
    )

    rows = documents.select(columns.row_identity_key(), columns.row_struct())
    # Boilerplate is common, so the right side grows with the corpus. Use a sort-merge join, never a broadcast.
    rows = rows.join(
        materialize(dropped_by_doc, "dropped-lines").hint("merge"), "document", "left"
    )
    rows = rows.withColumn("lines", when(isnotnull("dropped"), split("row.text", "\n")))
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_line_numbers, lambda i: get("lines", i)), "\n"
    )
    return columns.unpack(
        rows,
        text=when(isnull("dropped"), col("row.text")).otherwise(cleaned_text),
        dropped_lines=coalesce("dropped", array().cast("array<int>")),
    )


def _find_duplicate_passages(lines: DataFrame) -> DataFrame:
    """Return the `document` and `number` of each passage that also appears in a different text with a smaller id."""
    passages = lines.filter("passage is not null")
    doc_id = col("document.doc_id")
    text_hash = col("document.text_hash")
    passage_stats = passages.groupBy("passage").agg(
        (F.min(text_hash) < F.max(text_hash)).alias("recurs")
    )
    shared_passages = materialize(
        passage_stats.filter("recurs").select("passage"), "passages"
    )
    passages = join_sparse(passages, shared_passages, "passage", spread_by="document")
    first_texts = passages.groupBy("passage").agg(
        min_by(text_hash, struct(isnull(doc_id), doc_id, text_hash)).alias("first")
    )
    occurrences = join_dimension(
        passages,
        materialize(first_texts, "first-texts"),
        "passage",
        spread_by="document",
    )
    return occurrences.filter(text_hash != col("first")).select("document", "number")


def _mine_templates(
    documents: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the lines with their `template_hash` and `passage`, the recurring templates and the generalized shapes."""
    line_shapes = _split_lines(documents, settings)
    lines = line_shapes.select(
        "document",
        "number",
        "leaf",
        "is_passage",
        xxhash64("shape").alias("shape_hash"),
    )
    lines = materialize(lines, "lines")
    leaf_stats = lines.groupBy("leaf").agg(
        F.count("*").alias("lines"),
        (F.min("shape_hash") < F.max("shape_hash")).alias("is_mixed"),
    )
    candidate_leaves = materialize(
        leaf_stats.filter(f"is_mixed and lines >= {settings.min_documents}").select(
            "leaf"
        ),
        "leaves",
    )
    shapes = join_sparse(
        line_shapes.select("leaf", "shape"), candidate_leaves, "leaf", "left_semi"
    ).distinct()
    generalized = _generalize_shapes(materialize(shapes, "shapes"), settings)

    template_lookup = generalized.select(
        "shape_hash", xxhash64("template").alias("template_hash")
    )
    lines = join_sparse(
        lines,
        materialize(template_lookup, "templates"),
        "shape_hash",
        "left",
        spread_by="document",
    )
    template_hash = coalesce("template_hash", "shape_hash").alias("template_hash")
    passage = when(col("is_passage"), col("shape_hash")).alias("passage")
    lines = lines.select("document", "number", template_hash, passage)
    lines = materialize(lines, "line-templates")
    per_text = lines.groupBy("template_hash", "document.text_hash").agg(
        F.min("document.doc_id").alias("doc_id")
    )
    counts = per_text.groupBy("template_hash").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id")
    )
    return (
        lines,
        materialize(
            counts.filter(col("documents") >= settings.min_documents), "recurring"
        ),
        generalized,
    )


def _split_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per non-blank line, with its `document`, `number`, `shape`, `leaf` and `is_passage` flag."""
    texts = documents.select(columns.row_identity_key(), columns.text())
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    line = col("line")
    # Most lines have no digits or irregular whitespace, so a cheap check lets them skip the expensive regexes.
    lines = lines.filter(line.rlike(r"\S")).withColumn(
        "is_odd", line.rlike(r"[\t-\r\d]") | line.contains("  ")
    )
    single_spaced = when(col("is_odd"), regexp_replace(line, r"\s+", " ")).otherwise(
        line
    )
    lines = lines.withColumn("line", trim(single_spaced))
    # A line with no digit-free word is treated as data (e.g. a numeric table row) and is not masked.
    should_mask = col("is_odd") & line.rlike(
        r"(?<![^ ])[^ \d\p{L}]*+\p{L}[^ \d]*+(?![^ ])"
    )
    masked = regexp_replace(line, r"(?<![^ ])[^ \d]*+\d[^ ]*+", WILDCARD)
    line_shapes = lines.select(
        "document", "number", when(should_mask, masked).otherwise(line).alias("shape")
    )
    num_spaces = octet_length("shape") - octet_length(replace("shape", lit(" ")))
    leaf = xxhash64(num_spaces, substring_index("shape", " ", settings.leading_tokens))
    return line_shapes.withColumns(
        {"leaf": leaf, "is_passage": num_spaces >= settings.passage_tokens}
    )


def _generalize_shapes(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `shape_hash` and `template` of each shape that differs from its template."""
    is_large = (F.count("*") > settings.part_shapes) | (
        F.sum(octet_length("shape")) > _PART_BYTES
    )
    leaves = shapes.groupBy("leaf").agg(is_large.alias("is_crowded"))
    large_leaves = materialize(
        leaves.filter("is_crowded").select("leaf"), "crowded-leaves"
    )
    small_leaf_shapes = join_sparse(shapes, large_leaves, "leaf", "left_anti")
    parsed = map_groups(
        small_leaf_shapes,
        "leaf",
        partial(_parse_part, settings),
        "leaf long, shape string, template string",
    )
    parsed = parsed.select(xxhash64("shape").alias("shape_hash"), "template")
    if not large_leaves.isEmpty():
        large_leaf_shapes = join_sparse(shapes, large_leaves, "leaf", "left_semi")
        large_leaf_shapes = large_leaf_shapes.withColumns(
            {"shape_hash": xxhash64("shape"), "length": size(split("shape", " "))}
        )
        parsed = parsed.union(
            _parse_large_leaves(
                _drop_isolated_shapes(large_leaf_shapes, settings), settings
            )
        )
    return materialize(parsed, "parsed")


def _drop_isolated_shapes(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Filter out shapes that provably cannot merge with any other, and so do not affect the result.

    Uses prefix filtering: two shapes that differ in at most d positions share one of the d + 1 rarest
    (position, token) pairs of each. Shapes that share such a pair are compared in one tile, or are all
    kept if the tile would be too large. Shapes with a masked field are also kept, because it matches
    any position that a template has generalized to a wildcard.
    """
    tokens = split("shape", " ")
    num_fields = col("length") - settings.leading_tokens
    max_mismatches = num_fields - ceil(num_fields * settings.similarity)
    pairs = shapes.withColumns({"spare": max_mismatches, "size": octet_length("shape")})
    pairs = pairs.select(
        "leaf",
        "shape_hash",
        "spare",
        "size",
        posexplode(tokens).alias("position", "token"),
    )
    pairs = pairs.select(
        "shape_hash",
        "spare",
        "size",
        xxhash64("leaf", "position", "token").alias("pair"),
    )
    is_large = (
        (F.count("*") > settings.part_shapes)
        | (F.sum("size") > _PART_BYTES)
        | (F.max("spare") >= _MAX_TILES)
    )
    pair_counts = pairs.groupBy("pair").agg(
        F.count("*").alias("holders"), is_large.alias("is_large")
    )
    shared_pairs = materialize(pair_counts.filter("holders > 1"), "shared-tokens")
    pairs = join_dimension(
        pairs, shared_pairs, "pair", spread_by="shape_hash", how="left"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("shape_hash").orderBy(asc_nulls_first("holders"), "pair")
    )
    rarest_pairs = pairs.withColumn("rarity", rarity_rank).filter(
        "rarity <= spare + 1 and holders is not null"
    )
    rarest_pairs = materialize(
        rarest_pairs.select("shape_hash", "pair", "is_large"), "rarest-tokens"
    )

    tiles = (
        rarest_pairs.filter("not is_large")
        .groupBy("shape_hash")
        .agg(collect_list("pair").alias("pairs"))
    )
    tiles = shapes.join(tiles, "shape_hash").select(
        explode("pairs").alias("pair"), "shape_hash", "shape"
    )
    similar = map_groups(
        tiles, "pair", partial(_find_similar_shapes, settings), "shape_hash long"
    )
    masked = shapes.filter(
        array_contains(
            F.slice(tokens, settings.leading_tokens + 1, col("length")), WILDCARD
        )
    )
    candidates = similar.union(
        rarest_pairs.filter("is_large").select("shape_hash")
    ).union(masked.select("shape_hash"))
    return join_sparse(
        shapes,
        materialize(candidates.distinct(), "similar-shapes"),
        "shape_hash",
        "left_semi",
    )


def _find_similar_shapes(
    settings: TemplateSettings, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield the hash of each shape that matches another shape in the tile."""
    for group in _split_by_length(tile):
        codes, _ = _encode_shapes(group["shape"])
        min_matches = _min_matching_tokens(settings, codes.shape[1])
        has_match = np.zeros(len(codes), bool)
        for i, shape in enumerate(codes):
            if not has_match[i]:
                matches = (codes == shape).sum(axis=1) >= min_matches
                if matches.sum() > 1:
                    has_match |= matches
        yield from zip(group["shape_hash"].filter(has_match).to_pylist())


def _parse_large_leaves(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign templates to the shapes of leaves that are too large to load into memory.

    Matching is order-dependent, so Spark sorts each leaf and a single task streams it, keeping only
    the templates in memory.
    """
    sorted_shapes = shapes.repartition("leaf").sortWithinPartitions(
        "leaf", "length", "shape"
    )
    parsed = map_batches(
        sorted_shapes,
        partial(_stream_leaves, settings),
        "founder long, shape_hash long, template string",
    )
    parsed = materialize(parsed, "streamed-leaves")
    templates = materialize(
        parsed.filter("template is not null").drop("shape_hash"), "streamed-templates"
    )
    members = join_dimension(
        parsed.filter("template is null").drop("template"),
        templates,
        "founder",
        "shape_hash",
    )
    return members.select("shape_hash", "template").filter(
        xxhash64("template") != col("shape_hash")
    )


def _stream_leaves(settings: TemplateSettings, batches: Batches) -> BatchResults:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (_, length), leaf_rows in groupby(rows, itemgetter("leaf", "length")):
        for chunk in batched(
            _stream_leaf(leaf_rows, length, _min_matching_tokens(settings, length)),
            1000,
        ):
            yield zip(*chunk)


def _stream_leaf(
    rows: Iterable[dict], length: int, min_matches: int
) -> Iterator[tuple]:
    """Match a stream of shapes to templates, with the same result as `_parse_leaf`.

    Each template is identified by the hash of its first shape (`founder`). Shape assignments are
    yielded first, followed by the template strings.

    An inverted index limits comparisons: a shape that may differ in d positions is compared only with
    templates that contain one of d + 1 of its tokens.
    """
    vocab = {WILDCARD: 0}
    inverted_index = [defaultdict(list) for _ in range(length)]
    templates, template_ids = np.empty((1, length), np.int32), []
    for row in rows:
        tokens = row["shape"].split(" ")
        codes = [vocab.get(token, -1) for token in tokens]
        posting_lists = sorted(
            (postings.get(code, ()) for postings, code in zip(inverted_index, codes)),
            key=len,
        )
        candidates = np.unique(
            np.fromiter(
                chain.from_iterable(posting_lists[: length - min_matches + 1]), np.intp
            )
        )
        match_counts = (templates[candidates] == codes).sum(axis=1)
        if len(candidates) and match_counts.max() >= min_matches:
            best = int(candidates[match_counts.argmax()])
            for position in np.flatnonzero(
                (templates[best] != codes) & (templates[best] != 0)
            ):
                templates[best, position] = 0
                inverted_index[position][0].append(best)
        else:
            best = len(template_ids)
            if best == len(templates):
                templates = np.concatenate([templates, np.empty_like(templates)])
            templates[best] = codes = [
                vocab.setdefault(token, len(vocab)) for token in tokens
            ]
            template_ids.append(row["shape_hash"])
            for postings, code in zip(inverted_index, codes):
                postings[code].append(best)
        yield template_ids[best], row["shape_hash"], None

    code_to_token = np.array(list(vocab), object)
    yield from (
        (template_id, None, " ".join(code_to_token[template]))
        for template_id, template in zip(template_ids, templates)
    )


def _parse_part(settings: TemplateSettings, batch: pa.RecordBatch) -> list[tuple]:
    return [
        row for leaf in _split_by_length(batch) for row in _parse_leaf(settings, leaf)
    ]


def _split_by_length(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch by token count, since hashed group keys can collide among billions of groups."""
    num_spaces = pc.count_substring(batch["shape"], " ").to_numpy()
    return (
        [batch]
        if num_spaces.min() == num_spaces.max()
        else [batch.filter(num_spaces == count) for count in np.unique(num_spaces)]
    )


def _encode_shapes(shapes: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the shapes, returning one row of token codes per shape and the vocabulary."""
    tokens = pa.concat_arrays(
        [pa.array([WILDCARD]), pc.split_pattern(shapes, " ").flatten()]
    ).dictionary_encode()
    # The wildcard is prepended so that its code is 0.
    return tokens.indices.to_numpy()[1:].reshape(len(shapes), -1), tokens.dictionary


def _min_matching_tokens(settings: TemplateSettings, length: int) -> int:
    """Return the minimum number of equal tokens required for a shape to match a template."""
    return settings.leading_tokens + math.ceil(
        settings.similarity * (length - settings.leading_tokens)
    )


def _parse_leaf(settings: TemplateSettings, batch: pa.RecordBatch) -> list[tuple]:
    """Match the shapes of one leaf to templates, sorting them first so the result is independent of row order."""
    shapes = batch["shape"].sort()
    codes, vocab = _encode_shapes(shapes)
    min_matches = _min_matching_tokens(settings, codes.shape[1])

    templates = codes.copy()
    num_templates = 1
    assignments = [0]
    for shape in codes[1:]:
        match_counts = (templates[:num_templates] == shape).sum(axis=1)
        best = match_counts.argmax()
        if match_counts[best] >= min_matches:
            templates[best, templates[best] != shape] = 0
        else:
            best = num_templates
            num_templates = num_templates + 1
            templates[best] = shape
        assignments.append(best)

    leaf = batch["leaf"][0].as_py()
    assigned_templates = templates[assignments]
    changed_rows = np.flatnonzero((assigned_templates != codes).any(axis=1))
    code_to_token = vocab.to_numpy(zero_copy_only=False) if len(changed_rows) else None
    return [
        (leaf, shapes[i].as_py(), " ".join(code_to_token[assigned_templates[i]]))
        for i in changed_rows
    ]
