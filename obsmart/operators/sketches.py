"""Approximate aggregations over responses using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from obsmart.functions.localtime import local_date

# 2**14 HyperLogLog buckets take at most 16 KiB and have a standard error of about 0.8%.
_BUCKET_BITS = 14
# Number of groups in which the counters from the scan tasks are merged.
_NUM_MERGE_GROUPS = 64


def build_daily_sketches(decoded_df: DataFrame) -> DataFrame:
    """Count well-formed rows per `poll_date` and build HyperLogLog sketches of their readings and cities."""
    reading_key = concat_ws(":", "city_id", "dt")
    return (
        decoded_df.filter("well_formed")
        .groupBy(local_date(col("polled_at")).alias("poll_date"))
        .agg(
            count("*").alias("landed_rows"),
            hll_sketch_agg(reading_key, _BUCKET_BITS).alias("readings"),
            hll_sketch_agg("city_id", _BUCKET_BITS).alias("cities"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct readings and cities per date, and cumulative distinct readings.

    The input is stored `build_daily_sketches` output. A date may have several sketches, such as one per batch.
    """
    daily_df = sketches_df.groupBy("poll_date").agg(
        F.sum("landed_rows").alias("landed_rows"),
        hll_union_agg("readings").alias("readings"),
        hll_union_agg("cities").alias("cities"),
    )
    # The unpartitioned window processes one sketch per date, regardless of the number of responses.
    cumulative_window = Window.orderBy("poll_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_df.select(
        "poll_date",
        "landed_rows",
        hll_sketch_estimate("readings").alias("readings_estimate"),
        hll_sketch_estimate("cities").alias("cities_estimate"),
        hll_sketch_estimate(hll_union_agg("readings").over(cumulative_window)).alias(
            "readings_so_far_estimate"
        ),
    )


def find_frequent_locations(responses_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every location name with at least `share` of the rows, and none with less than half of that.

    Each task keeps a fixed number of Misra-Gries counters. Their error is at most 3.5 / num_counters of the
    rows, and truncating each merged sketch to its top names adds at most 1 / top_k. The combined
    error stays below a quarter of `share`, which is the margin on either side of the threshold.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    top_k = math.ceil(10 / share)
    num_counters = math.ceil(35 / share)
    merged_df = (
        responses_df.select(
            "q", pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS)).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k(q, {top_k}, {num_counters})").alias("top"),
            count("*").alias("row_count"),
        )
        .agg(
            flatten(collect_list("top")).alias("top"),
            F.sum("row_count").alias("total_rows"),
        )
    )
    return (
        merged_df.select(inline("top").alias("q", "row_count"), "total_rows")
        .groupBy("q", "total_rows")
        .agg(F.sum("row_count").alias("rows_estimate"))
        .filter(col("rows_estimate") >= 0.75 * share * col("total_rows"))
        .select("q", "rows_estimate", "total_rows")
    )
