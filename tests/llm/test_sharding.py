from collections import Counter

import pytest

from obsmart.llm import sharding
from obsmart.llm.sharding import ADDRESS_BITS, address, assign_shards, write_shards
from tests.llm.corpus import make_documents_df, generate_text, with_extra_columns
from tests.support import to_multiset


def split_recursively(
    rows: list, limit: int, depth: int = 0, shard: int = 1
) -> list[tuple]:
    total_bytes = sum(len((row.text or "").encode()) for row in rows)
    if total_bytes <= limit or len({row.address for row in rows}) == 1:
        return [
            (row.doc_id, shard, depth, total_bytes, total_bytes > limit) for row in rows
        ]
    child_buckets = [
        [row for row in rows if row.address >> (ADDRESS_BITS - depth - 1) & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        assignment
        for bit in (0, 1)
        for assignment in split_recursively(
            child_buckets[bit], limit, depth + 1, 2 * shard + bit
        )
    ]


def assert_matches_recursive_split(docs_df, limit: int):
    expected = split_recursively(
        docs_df.select("doc_id", "text", address().alias("address")).collect(), limit
    )
    assert to_multiset(
        assign_shards(docs_df, limit),
        "doc_id",
        "shard",
        "depth",
        "shard_bytes",
        "oversized",
    ) == Counter(expected)


@pytest.mark.parametrize("limit", [1500, 20_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    assert_matches_recursive_split(
        make_documents_df(
            spark, [(n, generate_text(n, 5 + n % 17 * 12)) for n in range(300)]
        ),
        limit,
    )


def test_edge_case_rows_with_multilevel_hash_directory(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(sharding, "_MOST_LEVEL_BITS", 5)
    rows = [(1, None), (2, ""), (3, "ñ" * 100_000), *[(4, "repeated row " * 9)] * 20]
    rows += [(None, generate_text(n, 20)) for n in range(20)] + [
        (10 + n, "one text under many ids") for n in range(100)
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "slot", "bytes", "shard", "row", "found"
    )
    assert_matches_recursive_split(input_df, 1000)


def test_bucket_exactly_at_limit_is_not_split(spark):
    docs_df = make_documents_df(spark, [(n, "ten bytes.") for n in range(10)])
    assert set(to_multiset(assign_shards(docs_df, 100), "shard", "depth")) == {(1, 0)}


def test_writes_one_file_per_shard_and_uses_no_python_udfs(spark, tmp_path):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 30)) for n in range(100)])
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 4000)
    assert to_multiset(written_df, *docs_df.columns) == to_multiset(docs_df)
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    } == {1}
    plan = assign_shards(docs_df, 4000)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
