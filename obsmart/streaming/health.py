"""Monitor the feed for failed and malformed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_seconds,
    window,
)

from obsmart.functions.localtime import epoch_to_utc
from obsmart.operators.payloads import decode_payloads
from obsmart.streaming.feed import LATENESS, with_poll_clock


def failure_rates(
    responses: DataFrame,
    period: str = "3 hours",
    step: str = "1 hour",
    lateness: str = LATENESS,
) -> DataFrame:
    """Compute failure metrics for each non-empty sliding window, emitted when the window closes.

    Duplicate responses are counted once. `http_failures` counts responses without a 2xx status, and
    `malformed` counts those that cannot be staged, regardless of status.
    """
    http_ok = coalesce(col("http_status").between(200, 299), lit(False))
    # Unlike `dropDuplicates`, grouping uses partial aggregation to deduplicate before the shuffle.
    deduplicated_df = (
        decode_payloads(with_poll_clock(responses, lateness))
        .groupBy(
            window("poll_time", "1 second"),
            "response_id",
            "well_formed",
            http_ok.alias("http_ok"),
        )
        .count()
    )
    window_counts_df = deduplicated_df.groupBy(window("window", period, step)).agg(
        count("*").alias("responses"),
        count_if(~col("http_ok")).alias("http_failures"),
        count_if(~col("well_formed")).alias("malformed"),
    )
    return window_counts_df.select(
        epoch_to_utc(unix_seconds("window.start")).alias("period_start"),
        "responses",
        "http_failures",
        "malformed",
        (col("malformed") / col("responses")).alias("malformed_share"),
    )
