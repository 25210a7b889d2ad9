import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit, shiftrightunsigned, xxhash64

from obsmart.llm import queries
from obsmart.llm.mixing import mix_sources, plan_mixture
from tests.llm.corpus import make_documents_df, with_extra_columns
from tests.support import assert_matches_sql, to_multiset

SOURCES = ["Zed", "a", "b", "b", "b", "b", "b", "c", "é", "", None]


def make_corpus_df(spark, partitions: int = 3):
    return make_documents_df(
        spark,
        [(n, "w " * (1 + n * n % 97), None, SOURCES[n % 11]) for n in range(900)],
        partitions,
    )


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def group_by_source(mixture_df) -> dict:
    groups = defaultdict(list)
    for row in mixture_df.collect():
        groups[row.source].append(row)
    return groups


def assert_meets_targets(mixture_df):
    groups = group_by_source(mixture_df)
    targets = compute_expected_targets(
        {source: sum(row.size for row in rows) for source, rows in groups.items()}
    )
    for source, rows in groups.items():
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_targets_are_capped_redistributed_and_met(spark, no_broadcasts):
    assert_meets_targets(plan_mixture(make_corpus_df(spark), **queries.MIXTURE_OPTIONS))


def test_sampling_selects_lowest_pareto_ranks(spark):
    mixture_df = plan_mixture(make_corpus_df(spark), **queries.MIXTURE_OPTIONS)
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    for rows in group_by_source(mixture_df.withColumn("draw", uniform_draw)).values():
        full_copies, remaining_size = divmod(rows[0].target, rows[0].source_size)
        scale = remaining_size / sum(row.size * math.log(row.size + 2) for row in rows)

        def pareto_rank(row):
            inclusion_prob = max(scale * math.log(row.size + 2), 1e-12)
            return (
                row.draw / (1 - row.draw) * max(1 - inclusion_prob, 0) / inclusion_prob
            )

        for row in sorted(rows, key=pareto_rank):
            assert row.copies == full_copies + (row.size / 2 <= remaining_size)
            remaining_size -= row.size


def test_inclusion_probability_is_proportional_to_preference(spark):
    docs_df = make_documents_df(
        spark, [(n, "five words in each text", None, "web") for n in range(6000)]
    )
    mixture_df = plan_mixture(
        docs_df, {"web": 1}, total_share=0.3, preference=col("doc_id") % 4
    )
    inclusion_rates = dict(
        mixture_df.groupBy(col("doc_id") % 4).agg(avg("copies")).collect()
    )
    assert inclusion_rates == pytest.approx({0: 0, 1: 0.2, 2: 0.4, 3: 0.6}, abs=0.035)
    assert sum(inclusion_rates.values()) == pytest.approx(1.2)


def test_mixture_is_deterministic_and_uses_no_python_udfs(spark):
    first_df, second_df = (
        plan_mixture(make_corpus_df(spark, partitions), **queries.MIXTURE_OPTIONS)
        for partitions in (1, 7)
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    plan = first_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "silent"),
        (2, " \t\x0b", None, "silent"),
        (3, "a b\x1fc d", None, "unwanted"),
    ]
    rows += [
        (None, "w " * 300_000, None, None),
        (5, "twice over", None, "small"),
        (5, "twice over", None, "small"),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "size", "copies", "rank", "row", "original"
    )
    weights = {"silent": 1, None: 1, "small": 1}
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 0),
        (None, 300_000, 300_000),
        (5, 2, 4),
        (5, 2, 4),
    ]
    assert to_multiset(
        plan_mixture(input_df, weights), "doc_id", "size", "taken"
    ) == Counter(expected)

    mixed_df = mix_sources(input_df, weights)
    assert mixed_df.columns == input_df.columns
    assert to_multiset(mixed_df, "doc_id", "copies", "original") == {
        (None, "copies", "original"): 1,
        (5, "copies", "original"): 4,
    }


def test_empty_table(spark):
    assert (
        mix_sources(make_documents_df(spark, []), **queries.MIXTURE_OPTIONS).collect()
        == []
    )


def test_sample_corpus_meets_targets_and_matches_sql(spark, sample_tables):
    mixture_df = queries.source_mixture(spark, str(sample_tables / "sf0.01"))
    assert_meets_targets(mixture_df)
    sizes_df = mixture_df.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, queries.SOURCE_SIZES_SQL, sample_tables / "sf0.01")
