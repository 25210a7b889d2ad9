import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, create_map, lit

from obsmart.llm import queries
from obsmart.llm.bag_minhash import ShingleBags, build_shingle_bags, compute_signatures
from obsmart.llm.components import connected_components
from obsmart.llm.near_duplicates import (
    MinHashSettings,
    _assign_tiles,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import assert_matches_sql, to_multiset


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(texts: list[str]) -> dict:
    bags = [shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8
    ]
    return reference_connected_components(range(len(texts)), edges)


def make_near_duplicate_texts() -> list[str]:
    """Generate variants above and below the similarity threshold, a chain of edits, and texts sharing a passage."""
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 100)
    edit_chain = [generate_text(3, 200)]
    for step in range(20):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    texts = [
        *edit_chain,
        *(replace_random_words(base_text, 1 + n % 4, n) for n in range(60)),
        *[generate_text(4, 40)] * 30,
    ]
    texts += [
        f"{generate_text(n, 8 + n % 15)} {shared_passage}" for n in range(100, 140)
    ]
    texts += [generate_text(n, 80) for n in range(200, 230)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("greatest_weight", [1, 3, 40, 100_000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(greatest_weight):
    weights = np.random.default_rng(greatest_weight).integers(
        0, greatest_weight + 1, (2, 30)
    )
    ids = np.tile(np.arange(30, dtype=np.uint64), 2)[weights.ravel() > 0]
    signature_a, signature_b = compute_signatures(
        ShingleBags(
            ids, weights[weights > 0], np.cumsum([0, *(weights > 0).sum(axis=1)])
        ),
        20_000,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", "", generate_text(1, 300), "again " * 500, generate_text(2, 4)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 192)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 192)[0]
            == signature
        ).all()


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    clusters_df = near_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert to_multiset(clusters_df) == Counter(
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in brute_force_clusters(texts).items()
    )


def test_finds_duplicates_in_buckets_whose_first_text_is_unrelated(
    spark, no_broadcasts
):
    # With single-slot bands, nearly every text containing the passage hashes to the same buckets as the passage itself.
    texts = [
        generate_text(2, 100),
        *(
            f"{generate_text(2, 100)} {replace_random_words(generate_text(n // 2, 40), 1, n)}"
            for n in range(60)
        ),
    ]
    settings = MinHashSettings(
        bands=8, band_slots=1, shard_signatures=10, shard_texts=3
    )
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, enumerate(texts)), settings
    )
    assert dict(
        to_multiset(clusters_df, "doc_id", "class_id").keys()
    ) == brute_force_clusters(texts)


def test_tiles_are_bounded_and_cover_all_probe_member_pairs(spark, monkeypatch):
    monkeypatch.setattr("obsmart.llm.near_duplicates._PARTNERS_AT_ONCE", 7)
    member_exprs = [
        "7 as group",
        "id as node",
        "1 as shingles",
        "id as component",
        "id < 30 as probes",
    ]
    group_df = spark.range(400).selectExpr(*member_exprs)
    tiles = [
        row[1]
        for row in _assign_tiles(group_df, lit(0.1))
        .groupBy("tile")
        .agg(collect_list("node"))
        .collect()
    ]
    assert max(map(len, tiles)) < 50
    covered_pairs = {(a, b) for tile in tiles for a in tile for b in tile}
    assert covered_pairs >= {(a, b) for a in range(30) for b in range(400)}


def test_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    threshold_text = generate_text(2, 14)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, long_text),
        (5, long_text),
        (5, long_text),
        (6, long_text + " end"),
    ]
    rows += [
        (7, "Two words"),
        (8, "two\nWORDS"),
        (9, "two"),
        (10, threshold_text),
        (11, threshold_text.rsplit(" ", 2)[0]),
    ]
    # Identical shingles with very different counts, and a long text that shares only its first half.
    rows += [
        (12, "la " * 100),
        (13, "la " * 10),
        (14, long_text[: len(long_text) // 2] + generate_text(3, 60_000)),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "node", "class_id", "row", "a.b"
    )
    duplicate_of = {6: 5, 8: 7, 11: 10}
    expected = Counter(
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows
    )
    assert to_multiset(near_duplicate_classes(input_df)) == expected

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "class_id") == Counter(
        {(doc_id, "class_id") for doc_id, _ in rows if doc_id not in duplicate_of}
    )


def test_keeps_one_copy_of_repeated_document(spark, no_broadcasts):
    rows = [(1, generate_text(1, 30), "north")] * 50 + [
        (2, generate_text(2, 30), "south"),
        (2, generate_text(2, 30), "east"),
    ]
    rows += [
        (3, generate_text(3, 30), None),
        (3, generate_text(4, 30), None),
        (4, generate_text(1, 30), None),
        (4, generate_text(1, 30), None),
    ]
    rows += [(5, None, None)] * 2 + [(None, generate_text(6, 30), None)] * 2
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows).withColumn("tags", create_map(lit("a"), lit(1)))
    )
    assert to_multiset(deduplicated_df, "doc_id", "text", "lang") == Counter(
        [rows[0], *rows[51:54], *rows[-3:]]
    )


def test_empty_table(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    assert_matches_sql(
        queries.near_duplicates(spark, str(data_dir)),
        queries.NEAR_DUPLICATE_CLASSES_SQL,
        data_dir,
    )


def test_connected_components_of_chain_and_star_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(components_df) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
