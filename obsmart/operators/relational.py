"""Skew-resistant joins and deduplication shared by the load jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from obsmart.operators.sizing import fits_broadcast
from obsmart.sources.scratch import materialize

# Keys with more rows than this are salted. Shards much smaller than a task hash evenly across partitions.
ROWS_PER_SHARD = 20_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows.
MAX_SHARDED_KEYS = 100_000
# Caps the size of the broadcast Bloom filter, which targets four keys per 64-bit word.
MOST_FILTER_WORDS = 1 << 21


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark also applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_sparse(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate stored or cached rows whose `key` rarely repeats, avoiding a shuffle for most rows."""
    duplicate_keys_df = materialize(
        rows.groupBy(key).count().filter("count > 1").select(key), "repeated-keys"
    )
    candidates_df, unique_df = split_by_bloom_filter(rows, duplicate_keys_df, key)
    return unique_df.unionByName(candidates_df.distinct())


def filter_new_rows(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `stored`. Keys containing a null never match, so they count as new."""
    return rows.join(stored.select(*keys).distinct(), list(keys), "left_anti").select(
        rows.columns
    )


def filter_to_batch_range(
    stored: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter `stored` to rows whose integer `column` lies between the batch's minimum and maximum.

    The bounds are collected eagerly as literals, so the scan can skip files and row groups outside the range.
    """
    min_value, max_value = batch_df.agg(F.min(column), F.max(column)).first()
    return stored.filter(col(column).between(lit(min_value), lit(max_value)))


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge `source` into `target` and return the result with the `action` taken on each row.

    A source row overwrites every attribute of its match, even with nulls (`updated`), or is
    `inserted`. Rows found only in the target are `kept`. Both sides must be unique by `key`.
    """
    attributes = [column for column in target.columns if column != key]
    old_df = target.select(key, struct(*attributes).alias("old"))
    new_df = source.select(key, struct(*attributes).alias("new"))
    action = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    merged_df = old_df.join(new_df, key, "full").select(
        key, coalesce("new", "old").alias("row"), action.alias("action")
    )
    return merged_df.select(key, "row.*", "action")


def join_dimension(
    rows: DataFrame,
    dimension_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a stored dimension table, broadcasting it if it is small enough and using `salted_join` otherwise."""
    if fits_broadcast(dimension_df):
        return rows.join(broadcast(dimension_df), key, how)
    return salted_join(rows, dimension_df, key, spread_by, how)


def join_sparse(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a stored lookup table that few rows match, avoiding a shuffle for the unmatched rows.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Pass `spread_by` if the join key may be skewed.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, key)
    joined_df = (
        salted_join(candidates_df, lookup_df, key, spread_by, how)
        if spread_by
        else candidates_df.join(lookup_df, key, how)
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for `lookup_df`.

    The filter size is capped. If the lookup would saturate it, filtering is skipped and all rows are possible matches.
    """
    required_words = lookup_df.count() // 4 + 1
    if required_words > 8 * MOST_FILTER_WORDS:
        return rows, rows.limit(0)
    word_index = shiftrightunsigned(xxhash64(key), 24) % min(
        required_words, MOST_FILTER_WORDS
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * n}) & 63))"
            for n in range(4)
        )
    )
    bloom_df = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run a salted `inner` or `left` shuffle join against a lookup table of any size with few rows per key.

    Each hot key is split into as many shards as its row count requires, salted by the hash of `spread_by`.
    Only the lookup rows for hot keys are replicated.
    """
    hot_keys_df = broadcast(
        rows.groupBy(key)
        .agg(ceil(count("*") / rows_per_shard).alias("_shards"))
        .filter("_shards > 1")
        .orderBy(desc("_shards"), key)
        .limit(MAX_SHARDED_KEYS)
    )
    num_shards = coalesce("_shards", lit(1))
    row_hash = xxhash64(spread_by)
    # Null keys never match, so their rows can go to any partition.
    salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, num_shards))
    salted_df = (
        rows.join(hot_keys_df, key, "left").withColumn("_shard", salt).drop("_shards")
    )
    all_salts = explode(sequence(lit(0), num_shards - 1))
    replicated_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn("_shard", all_salts)
        .drop("_shards")
    )
    return salted_df.join(replicated_df, [key, "_shard"], how).drop("_shard")
