"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame operations.

Each document is hashed to an address. A bucket holds the addresses that share a prefix, and splits
on the next bit only while it exceeds the size limit. As a result, growing the corpus only splits
shards and never moves a document between existing ones.

The directory is indexed by the leading bits of the address, and multiple slots may point to the same
bucket. It has multiple levels, each adding at most 16 bits and covering only the slots that are still
oversized, so a single deep bucket cannot blow up the directory size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from obsmart.llm import columns
from obsmart.operators.relational import join_dimension
from obsmart.sources.scratch import materialize

ADDRESS_BITS = 62
SHARD_BYTES = 16 << 20
_MOST_LEVEL_BITS = 16
# Headroom beyond the bits that uniformly sized documents would need, so an extra level is rarely required.
_SPARE_BITS = 3


def address() -> Column:
    return shiftrightunsigned(xxhash64(columns.doc_id(), "text"), 64 - ADDRESS_BITS)


def assign_shards(documents_df: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each row's UTF-8 text size (`bytes`), its `shard`, and that shard's `depth` and `shard_bytes`.

    A shard ID is a 1 bit followed by the `depth` bits of its hash prefix. A shard exceeds the limit
    only if it cannot be split: a text over the limit, or duplicates of one row that together exceed
    it, get a dedicated shard flagged as `oversized`. A shard exactly at the limit is not split.

    Null or empty text counts as zero bytes. Rows with a null ID, and duplicate texts with different
    IDs, are distributed like any other rows. Other columns pass through unless their names collide
    with an output column. Empty input returns an empty result.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    df = documents_df.select(
        columns.row_struct(), address().alias("address"), text_bytes.alias("bytes")
    )
    directory = _build_directory(df.drop("row"), shard_bytes)

    df = df.withColumn(
        "found", lit(None).cast("struct<shard long, depth int, bytes long>")
    )
    for bits, slots_df in directory:
        df = join_dimension(
            df.withColumn("slot", _directory_slot(bits)),
            slots_df,
            "slot",
            spread_by="address",
            how="left",
        )
        df = df.withColumn("found", coalesce("found", "bucket")).drop("slot", "bucket")
    return columns.unpack(
        df,
        bytes=col("bytes"),
        shard=col("found.shard"),
        depth=col("found.depth"),
        shard_bytes=col("found.bytes"),
        oversized=col("found.bytes") > shard_bytes,
    )


def write_shards(
    documents_df: DataFrame, output_dir: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the output of `assign_shards` to a new `output_dir`, one Parquet file per shard, and read it back."""
    sharded_df = assign_shards(documents_df, shard_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return documents_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _directory_slot(bits: int) -> Column:
    return shiftright("address", ADDRESS_BITS - bits)


def _build_directory(
    sizes_df: DataFrame, size_limit: int
) -> list[tuple[int, DataFrame]]:
    """Return each directory level as its number of index bits and its `slot`-to-`bucket` lookup table."""
    levels, bits = [], -1
    pending_df = materialize(sizes_df, "addresses")
    overflow_df = pending_df.agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    while True:
        max_bytes, max_rows = overflow_df.agg(F.max("bytes"), F.max("rows")).first()
        if not max_rows:
            return levels
        required_bits = math.ceil(
            math.log2(max(min(max_bytes / size_limit, max_rows), 1))
        )
        min_depth = bits + 1
        bits = min(
            bits + min(required_bits + 1 + _SPARE_BITS, _MOST_LEVEL_BITS), ADDRESS_BITS
        )
        buckets_df = materialize(
            _build_buckets(pending_df, min_depth, bits, size_limit), "buckets"
        )

        num_slots = expr(f"shiftleft(1L, {bits} - depth)")
        slot = explode(
            sequence(col("prefix") * num_slots, (col("prefix") + 1) * num_slots - 1)
        )
        bucket = struct(
            expr("shiftleft(1L, depth) + prefix").alias("shard"), "depth", "bytes"
        )
        slots_df = buckets_df.filter("not splits").select(
            slot.alias("slot"), bucket.alias("bucket")
        )
        levels.append((bits, materialize(slots_df, "directory")))

        overflow_df = buckets_df.filter(f"splits and depth = {bits}")
        pending_df = pending_df.join(
            overflow_df.select("prefix"),
            _directory_slot(bits) == col("prefix"),
            "left_semi",
        )


def _build_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, size_limit: int
) -> DataFrame:
    """Return the buckets created in the given depth range, with `splits` flagging those that split further."""
    aggs = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]
    aggs += [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    row_stats_df = sizes_df.withColumns(
        {"rows": lit(1), "lowest": col("address"), "highest": col("address")}
    )
    slots_df = row_stats_df.groupBy(_directory_slot(max_depth).alias("slot")).agg(*aggs)
    exploded_df = slots_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets_df = exploded_df.groupBy(
        "depth", expr(f"shiftright(slot, {max_depth} - depth)").alias("prefix")
    ).agg(*aggs)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_is_splittable = F.min("lowest").over(sibling_window) < F.max("highest").over(
        sibling_window
    )
    parent_splits = (
        F.sum("bytes").over(sibling_window) > size_limit
    ) & parent_is_splittable
    should_split = (col("bytes") > size_limit) & (col("lowest") < col("highest"))
    flagged_df = buckets_df.withColumns(
        {"splits": should_split, "exists": parent_splits | (col("depth") == min_depth)}
    )
    return flagged_df.filter(col("exists")).select(
        "depth", "prefix", "bytes", "rows", "splits"
    )
