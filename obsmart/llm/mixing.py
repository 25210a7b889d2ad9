"""Source mixing to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

If a source's target is 1.4 times its size, each document gets one guaranteed copy. For the remaining
0.4, each document gets an inclusion probability p and a uniform random draw u, and is ranked by
odds(u) / odds(p). The lowest-ranked documents are selected. The sample size is fixed in advance, in
words, so a source deviates from its target by at most half a document.

To avoid sorting an entire source, a histogram of the ranks locates the bin containing the sample
cutoff. Only that bin is sorted, which is about sqrt(n) of the source's n documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from obsmart.llm import columns
from obsmart.operators.relational import join_dimension
from obsmart.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with its `size` in words, `source_size`, `target`, `copies` and selected words (`taken`).

    A budget of `total_share` times the total word count is allocated to sources by `weights`. This is
    either a mapping, where missing sources have weight 0, or a sequence that is cycled over the sources
    in code point order. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed to the other sources.

    Inclusion probabilities are proportional to `preference`, such as a quality score. It defaults to
    the logarithm of the size, which slightly favours full documents over fragments. A document with a
    null or non-positive preference gets only its guaranteed copies.

    Random draws are hashed from `seed`, id and size, so results are deterministic regardless of
    partitioning. Rows with equal ranks, such as duplicates, are all selected or all skipped. A null
    source is treated as a separate source and sorts last. Null or empty text has size 0, and text is
    never truncated. Other columns pass through unless their names clash with an output column. Empty
    input produces empty output.
    """
    clamped_preference = (
        lit(None)
        if preference is None
        else greatest(nanvl(preference, lit(0.0)), lit(0.0))
    )
    rows = documents.select(
        columns.row_struct(),
        columns.doc_id(),
        # Non-null join key that preserves source order and sorts the null source last.
        coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
            "source"
        ),
        word_count().alias("size"),
        clamped_preference.cast("double").alias("preference"),
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    rows = rows.withColumns(
        {"draw": draw, "preference": coalesce("preference", log(col("size") + 2))}
    )

    doc_stats = materialize(
        rows.select("source", "size", "preference", "draw"), "mixture-ledger"
    )
    targets = materialize(
        _compute_source_targets(doc_stats, weights, total_share, max_copies),
        "mixture-targets",
    )
    cutoffs = _find_sample_cutoffs(_add_pareto_rank(doc_stats, targets))
    ranked = _add_pareto_rank(
        rows, materialize(targets.join(cutoffs, "source", "left"), "mixture")
    )
    is_sampled = (col("bin") < col("last_bin")) | (col("rank") <= col("last_rank"))
    copies = col("certain_copies") + when(is_sampled, 1).otherwise(0)
    return columns.unpack(
        ranked,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies.cast("int"),
        taken=copies * col("size"),
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row, unchanged, repeated as many times as `plan_mixture` specifies for these options."""
    plan = plan_mixture(
        documents.withColumn("original", columns.row_struct()), weights, **options
    )
    return plan.select(inline(array_repeat("original", col("copies"))))


def _compute_source_targets(
    doc_stats: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, guaranteed copies and remaining words to sample."""
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimal so the result does not depend on row order.
        F.sum((col("size") * col("preference")).cast("decimal(38,12)"))
        .cast("double")
        .alias("preferred_size"),
        ceil(sqrt(count("*"))).alias("bins"),
    )
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "cap": col("source_size") * max_copies}
    )

    # Water-filling: sources reach their caps in order of cap / weight. `level` is the words per unit of weight
    # the rest would get if only the preceding sources were capped. The maximum level is the correct one.
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = total_share * F.sum("source_size").over(full_window) - (
        F.sum("cap").over(cap_window) - col("cap")
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(cap_window)
        + col("weight")
    )
    levels = sources.withColumn(
        "level", when(col("weight") > 0, remaining_words / remaining_weight)
    )
    uncapped_target = coalesce(
        col("weight") * F.max("level").over(full_window), lit(0.0)
    )
    targets = levels.withColumn(
        "target", least(uncapped_target, col("cap").cast("double"))
    )
    targets = targets.withColumn(
        "certain_copies", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    sample_size = col("target") - col("certain_copies") * col("source_size")
    return targets.withColumn("sample_size", sample_size).drop("weight", "cap", "level")


def _source_weight(weights: Weights) -> Column:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("expected one or more weights, none of them negative")
    if isinstance(weights, Mapping):
        keys = lit(["1" if name is None else f"0{name}" for name in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return coalesce(try_element_at(weight_map, "source"), lit(0.0))
    source_index = row_number().over(Window.orderBy("source")) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _add_pareto_rank(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Join the source targets and add the Pareto `rank` and its `bin`, both null if the inclusion probability is 0."""

    def odds(probability: Column) -> Column:
        return try_divide(probability, 1 - probability)

    rows = join_dimension(rows, targets, "source", spread_by="draw")
    inclusion_prob = try_divide(
        col("sample_size") * col("preference"), "preferred_size"
    )
    rank = when(inclusion_prob >= 1, 0.0).when(
        inclusion_prob > 0, odds(col("draw")) / odds(inclusion_prob)
    )
    # Bin by the draw that would give an average document this rank, so the bins are evenly sized.
    equivalent_draw = 1 - 1 / (
        1 + col("rank") * odds(try_divide("sample_size", "source_size"))
    )
    return rows.withColumn("rank", rank).withColumn(
        "bin", floor(equivalent_draw * col("bins"))
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's cutoff bin (`last_bin`) and the highest rank selected in it (`last_rank`), if any."""
    bins = (
        ranked.filter("bin is not null")
        .groupBy("source", "sample_size", "bin")
        .agg(F.sum("size").alias("words"))
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bin")
    ) - col("words")
    sampled_bins = bins.withColumn(
        "wanted", col("sample_size") - preceding_words
    ).filter("wanted > 0")
    last_bins = sampled_bins.groupBy("source").agg(
        F.max("bin").alias("last_bin"), F.min("wanted").alias("wanted")
    )

    with_last_bin = join_dimension(
        ranked, materialize(last_bins, "mixture-bins"), "source", spread_by="draw"
    )
    ranks = with_last_bin.filter("bin = last_bin").groupBy(
        "source", "last_bin", "wanted", "rank"
    )
    ranks = ranks.agg(F.sum("size").alias("words"))
    cumulative_midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
        - col("words") / 2
    )
    ranks = ranks.withColumn(
        "taken_rank", when(cumulative_midpoint <= col("wanted"), col("rank"))
    )
    return ranks.groupBy("source", "last_bin").agg(
        F.max("taken_rank").alias("last_rank")
    )
