"""Reconcile the marts against the core tables.

Each run publishes one day and never restates it, so missed runs and late-arriving readings leave
persistent discrepancies. These queries detect them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from obsmart.functions.bands import BANDS, Band
from obsmart.model import DAILY, DAILY_MEASURES, FACT, SUN_TIMES
from obsmart.operators import marts
from obsmart.operators.relational import salted_join


def diff_dimensions(core_df: DataFrame, mart_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that are `only_in_core`, `only_in_mart` or `outdated`, with any outdated columns."""
    attributes = [name for name in mart_df.columns if name != key]
    joined_df = core_df.select(key, struct(*attributes).alias("core")).join(
        mart_df.select(key, struct(*attributes).alias("mart")), key, "full"
    )
    state = (
        when(isnull("mart"), "only_in_core")
        .when(isnull("core"), "only_in_mart")
        .otherwise("outdated")
    )
    return joined_df.filter(~col("core").eqNullSafe(col("mart"))).select(
        col(key).alias("key"),
        state.alias("state"),
        when(
            state == "outdated", _diff_struct_fields("core", "mart", attributes)
        ).alias("outdated_columns"),
    )


def find_publish_backlog(
    history_df: DataFrame,
    cities_df: DataFrame,
    fact_df: DataFrame,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
) -> DataFrame:
    """Return the city-days that were due by `as_of` but still have `unpublished` readings."""
    published_df = fact_df.select(FACT.primary_key, lit(True).alias("published"))
    readings_df = marts.get_overdue_readings(history_df, cities_df, as_of, bands).join(
        published_df, FACT.primary_key, "left"
    )
    daily_counts_df = marts.aggregate_by_city_day(
        readings_df,
        count("*").alias("readings"),
        count_if(isnull("published")).alias("unpublished"),
    )
    return daily_counts_df.filter("unpublished > 0")


def find_stale_summaries(fact_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return daily rows that differ from summaries recomputed from the fact table, with the stale columns."""
    value_columns = [*DAILY_MEASURES, *SUN_TIMES]
    city_day = struct(*DAILY.natural_key).alias("city_day")
    recomputed_df = marts.summarize_days(fact_df, count("*").alias("readings")).dropna(
        subset=list(DAILY.natural_key)
    )
    joined_df = salted_join(
        daily_df.select(
            DAILY.primary_key, city_day, struct(*value_columns).alias("stored")
        ),
        recomputed_df.select(
            city_day, "readings", struct(*value_columns).alias("fresh")
        ),
        "city_day",
        spread_by=DAILY.primary_key,
    )
    return joined_df.filter(col("stored") != col("fresh")).select(
        DAILY.primary_key,
        "city_day.*",
        "readings",
        col("stored.temperature_daily").alias("stored_temperature"),
        col("fresh.temperature_daily").alias("fresh_temperature"),
        _diff_struct_fields("stored", "fresh", value_columns).alias("stale_columns"),
    )


def _diff_struct_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    return concat_ws(
        ",",
        *[
            expr(f"if({left}.{name} <=> {right}.{name}, null, '{name}')")
            for name in fields
        ],
    )
