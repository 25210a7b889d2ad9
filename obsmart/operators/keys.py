"""Generate surrogate keys without a database sequence.

Each load owns a block of keys. Rows are bucketed by natural key and numbered within each bucket.
No task needs more than a few buckets, and a task retried after an executor failure assigns the
same keys. Keys are not contiguous, and their order has no meaning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, raise_error, unix_date, when

from obsmart.model import DATE

BLOCK_SIZE = 2**40
# Prime, so that evenly spaced timestamps and ids still spread across all buckets.
NUM_KEY_BUCKETS = 65521


def get_next_key_block(existing_df: DataFrame, key: str) -> int:
    """Return the lowest block that lies entirely above the existing keys."""
    max_key = existing_df.agg(F.max(key)).first()[0]
    return 0 if max_key is None else max(max_key // BLOCK_SIZE + 1, 0)


def assign_surrogate_keys(
    df: DataFrame, key: str, natural_key: Sequence[str], block: int
) -> DataFrame:
    """Prepend a unique `key` column from `block`. Rows must be unique by `natural_key` (integers or dates)."""
    if not 0 <= block < 2**63 // BLOCK_SIZE:
        raise ValueError(f"block {block} lies outside the range of {key}")

    def to_bigint(name: str) -> Column:
        value = unix_date(name) if df.schema[name].dataType == DATE else col(name)
        return coalesce(value.cast("bigint"), lit(0))

    bucket = pmod(
        reduce(lambda a, b: a.bitwiseXOR(b), map(to_bigint, natural_key)),
        lit(NUM_KEY_BUCKETS),
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*natural_key))
        .cast("bigint")
    )
    key_offset = (col("_place") - 1) * NUM_KEY_BUCKETS + col("_lane")
    checked_offset = when(key_offset < BLOCK_SIZE, key_offset).otherwise(
        raise_error(lit(f"too many rows for one block of {key}; split the load"))
    )
    numbered_df = df.withColumn("_lane", bucket).withColumn("_place", row_number)
    return numbered_df.select(
        (checked_offset + block * BLOCK_SIZE).alias(key), *df.columns
    )
