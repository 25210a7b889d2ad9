"""Tests for upserts, joins, surrogate keys, key constraints and type coercion."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id
from obsmart.model import CITIES, DAILY, HISTORY
from obsmart.operators import relational
from obsmart.operators.coercion import coerce_types
from obsmart.operators.integrity import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from obsmart.operators.keys import BLOCK_SIZE, assign_surrogate_keys, get_next_key_block
from obsmart.operators.relational import salted_join, upsert, filter_new_rows
from tests.support import to_multiset, make_df, values


def make_cities_df(spark, *rows):
    return make_df(
        spark, CITIES, [{"city_id": key, "city_name": name} for key, name in rows]
    )


def make_skewed_df(spark):
    """Build a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "case when id % 3 = 0 then 0 when id % 6 != 1 then id % 50 end as key"
    )


def test_upsert_updates_inserts_and_keeps_rows(spark):
    target_df = make_cities_df(spark, (1, "A"), (2, "B"), (4, "D"))
    source_df = make_cities_df(spark, (2, "B2"), (3, "C"), (4, None))
    merged_df = upsert(target_df, source_df, "city_id")
    assert to_multiset(merged_df, "city_id", "city_name", "action") == Counter(
        [
            (1, "A", "kept"),
            (2, "B2", "updated"),
            (3, "C", "inserted"),
            (4, None, "updated"),
        ]
    )


def test_upsert_with_empty_source_leaves_target_unchanged(spark):
    target_df = make_cities_df(spark, (1, "A"), (2, None))
    assert to_multiset(
        upsert(target_df, make_cities_df(spark), "city_id").drop("action")
    ) == to_multiset(target_df)


def test_filter_new_rows_treats_null_keys_as_new(spark):
    incoming_df = make_cities_df(spark, (1, "A"), (2, "B"), (None, "C"))
    existing_df = make_cities_df(spark, (1, "x"), (1, "y"), (None, "z"))
    assert values(
        filter_new_rows(incoming_df, existing_df, ["city_id"]), "city_name"
    ) == ["B", "C"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(-1, 80).selectExpr(
        "nullif(id, -1) % 40 as key", "id as label"
    )
    assert to_multiset(
        salted_join(skewed_df, lookup_df, "key", "id", how, rows_per_shard=100)
    ) == to_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 4, 1000])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    spark, setting, monkeypatch, how, filter_words
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(relational, "MOST_FILTER_WORDS", filter_words)
    df = spark.range(2000).selectExpr("nullif(id div 2, 7) as key", "id")
    lookup_df = spark.range(100).selectExpr("nullif(id * 13, 26) as key", "id as value")
    assert to_multiset(
        relational.join_sparse(df, lookup_df, "key", how)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(
        make_skewed_df(spark),
        spark.range(50).toDF("key"),
        "key",
        "id",
        "left",
        rows_per_shard=50,
    )
    assert max(to_multiset(joined_df.select(spark_partition_id())).values()) < 6000 / 4


def test_surrogate_keys_are_unique_within_block_and_independent_of_partitioning(spark):
    city_ids = [0, 1, 65521, 2 * 65521, -5, 2**63 - 1, -(2**63)]
    daily_rows = [
        {"city_id": c, "date_local": date(1969, 12, 1) + timedelta(days=n)}
        for c in city_ids
        for n in range(60)
    ]
    df = make_df(spark, DAILY, daily_rows).select(*DAILY.natural_key)

    single_partition_rows, multi_partition_rows = [
        to_multiset(
            assign_surrogate_keys(df.repartition(n), "key", DAILY.natural_key, 3)
        )
        for n in (1, 7)
    ]
    assert single_partition_rows == multi_partition_rows
    keys = {key for key, _, _ in single_partition_rows}
    assert len(keys) == len(daily_rows)
    assert {key // BLOCK_SIZE for key in keys} == {3}


@pytest.mark.parametrize(
    "stored, block", [([], 0), ([-5 * BLOCK_SIZE], 0), ([0], 1), ([7, BLOCK_SIZE], 2)]
)
def test_next_key_block_is_above_existing_keys(spark, stored, block):
    assert (
        get_next_key_block(
            make_df(spark, HISTORY, [{"weather_id": key} for key in stored]),
            "weather_id",
        )
        == block
    )


def test_key_checks_report_duplicates_nulls_and_orphans(spark):
    df = make_cities_df(spark, (1, "A"), (1, "B"), (9, "C"), (None, "D"))
    assert to_multiset(find_primary_key_violations(df, ["city_id"])) == Counter(
        [(1, 2), (None, 1)]
    )
    assert to_multiset(
        find_foreign_key_violations(df, make_cities_df(spark, (1, "A")), "city_id")
    ) == Counter([(9, 1)])


def make_untyped_city_df(spark, **overrides):
    defaults = {
        "timezone": "3600",
        "latitude": "-1.23455",
        "longitude": None,
        "country_code": "XA",
        "city_name": "A",
    }
    return (
        spark.range(1)
        .toDF("city_id")
        .withColumns(
            {name: lit(value) for name, value in {**defaults, **overrides}.items()}
        )
    )


def test_coercion_matches_columns_by_name_and_rounds_decimals(spark):
    assert coerce_types(make_untyped_city_df(spark), CITIES).collect() == [
        (0, "A", "XA", None, Decimal("-1.2346"), 3600)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "column, text",
    [("latitude", "1000000"), ("timezone", "east"), ("city_name", "x" * 101)],
)
def test_coercion_raises_on_values_invalid_for_column_type(
    spark, setting, ansi, column, text
):
    setting("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match=f"does not fit dds_cities.{column}"):
        coerce_types(make_untyped_city_df(spark, **{column: text}), CITIES).collect()


def test_coercion_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="latitude"):
        coerce_types(make_untyped_city_df(spark).drop("latitude"), CITIES)
