"""Resampling of irregular readings onto an hourly grid, so that cities can be compared hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    min_by,
    sequence,
    struct,
    when,
)

from obsmart.functions.localtime import HOUR, epoch_to_utc
from obsmart.functions.measures import rounded_quotient
from obsmart.model import ARRIVAL_ORDER, MEASURES
from obsmart.operators.core import select_core_columns

# Wind direction is circular, so linear interpolation is invalid: the midpoint of 350 and 10 degrees is not 180.
LINEAR_MEASURES = tuple(measure for measure in MEASURES if measure != "wind_direction")


def resample_hourly(
    decoded_df: DataFrame, max_gap_seconds: int = 6 * HOUR
) -> DataFrame:
    """Resample each city's measures to every whole UTC hour between its first and last reading.

    A reading is the first well-formed response for a city and timestamp. Values are linearly
    interpolated between readings at most `max_gap_seconds` apart, and are null in longer gaps.

    Only the first and last reading of each hour affect the result. They are selected before the shuffle,
    so the window processes one row per hour regardless of how often a city reports.
    """
    responses_df = select_core_columns(
        decoded_df.filter("well_formed"),
        LINEAR_MEASURES,
        "city_id",
        "dt",
        *ARRIVAL_ORDER,
    )
    reading = struct("dt", *LINEAR_MEASURES)
    dt = col("dt")
    hourly_df = responses_df.groupBy("city_id", floor(dt / HOUR).alias("hour")).agg(
        min_by(reading, struct(dt, *ARRIVAL_ORDER)).alias("after"),
        min_by(reading, struct(-dt, *ARRIVAL_ORDER)).alias("last"),
    )
    gaps_df = hourly_df.withColumn(
        "before", lag("last").over(Window.partitionBy("city_id").orderBy("hour"))
    )

    start = col("before.dt")
    end = col("after.dt")
    grid_time = col("grid_hour") * HOUR
    grid_hours = sequence(coalesce(floor(start / HOUR) + 1, "hour"), "hour")
    grid_df = gaps_df.withColumn("grid_hour", explode(grid_hours)).filter(
        start.isNotNull() | (grid_time == end)
    )

    def interpolate(measure: str) -> Column:
        start_value = col("before")[measure]
        end_value = col("after")[measure]
        interpolated = rounded_quotient(
            start_value * (end - grid_time) + end_value * (grid_time - start),
            end - start,
        )
        return (
            when(grid_time == end, end_value)
            .when(end - start <= max_gap_seconds, interpolated)
            .alias(measure)
        )

    return grid_df.select(
        "city_id",
        epoch_to_utc(grid_time).alias("hour_utc"),
        *map(interpolate, LINEAR_MEASURES),
    )
