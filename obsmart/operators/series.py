"""Fault detection in each city's time series: outages, spikes and stuck thermometers.

No window here spans a city's full series. At up to one reading per second, a city's UTC day has at
most 86,400 rows; each day is processed separately and the results are merged at the day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    min_by,
    struct,
    when,
)

from obsmart.functions.localtime import HOUR, epoch_date, epoch_to_utc
from obsmart.model import HISTORY


def find_reading_gaps(
    history_df: DataFrame, threshold_seconds: int = 4 * HOUR
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a city's consecutive readings."""
    timestamps_df = history_df.select(*HISTORY.natural_key).dropna().distinct()
    start = col("before.datetime_unix")
    end = col("datetime_unix")
    return (
        with_adjacent_rows(timestamps_df)
        .filter(end - start > threshold_seconds)
        .select(
            "city_id",
            epoch_to_utc(start).alias("silent_from_utc"),
            epoch_to_utc(end).alias("silent_until_utc"),
            (end - start).alias("silent_seconds"),
        )
    )


def find_temperature_spikes(
    history_df: DataFrame, min_delta: int = 10, max_gap_seconds: int = 4 * HOUR
) -> DataFrame:
    """Find temperatures at least `min_delta` degrees above both adjacent readings, or that far below both."""
    timestamp = col("datetime_unix")
    deltas = [
        col("temperature") - col(f"{side}.temperature") for side in ("before", "after")
    ]
    longest_gap = greatest(
        timestamp - col("before.datetime_unix"), col("after.datetime_unix") - timestamp
    )
    return (
        with_adjacent_rows(deduplicate_temperatures(history_df))
        .filter(
            isnotnull("before") & isnotnull("after") & (longest_gap <= max_gap_seconds)
        )
        .filter((least(*deltas) >= min_delta) | (greatest(*deltas) <= -min_delta))
        .select(
            "city_id",
            epoch_to_utc(timestamp).alias("datetime_utc"),
            col("before.temperature").alias("temperature_before"),
            "temperature",
            col("after.temperature").alias("temperature_after"),
        )
    )


def find_stuck_thermometers(
    history_df: DataFrame, min_seconds: int = 6 * HOUR, min_readings: int = 4
) -> DataFrame:
    """Find long runs of consecutive readings in which a city's temperature is constant."""
    timestamp = col("datetime_unix")
    day_window = Window.partitionBy("city_id", "day").orderBy(timestamp)
    segments_df = (
        deduplicate_temperatures(history_df)
        .withColumn("day", epoch_date(timestamp))
        .withColumn(
            "changed",
            ~col("temperature").eqNullSafe(lag("temperature").over(day_window)),
        )
        .withColumn(
            "at_edge",
            lag(timestamp).over(day_window).isNull()
            | lead(timestamp).over(day_window).isNull(),
        )
        .withColumn("piece", count_if("changed").over(day_window))
        .groupBy("city_id", "day", "piece", "temperature")
        .agg(
            F.min(timestamp).alias("start"),
            F.max(timestamp).alias("end"),
            count("*").alias("readings"),
            bool_or("at_edge").alias("at_edge"),
        )
    )

    # A short segment in the middle of a day cannot be part of a long run, so few per day reach the city window.
    is_long = col("end") - col("start") >= min_seconds
    city_window = Window.partitionBy("city_id").orderBy("start")
    continues_run = (col("piece") == 1) & col("temperature").eqNullSafe(
        lag("temperature").over(city_window)
    )
    runs_df = (
        segments_df.filter(col("at_edge") | is_long)
        .withColumn("continues", continues_run)
        .withColumn("run", count_if(~col("continues")).over(city_window))
        .groupBy("city_id", "run", "temperature")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("readings").alias("readings"),
        )
    )
    return runs_df.filter(is_long & (col("readings") >= min_readings)).select(
        "city_id",
        epoch_to_utc(col("start")).alias("stuck_from_utc"),
        epoch_to_utc(col("end")).alias("stuck_until_utc"),
        "temperature",
        "readings",
    )


def deduplicate_temperatures(history_df: DataFrame) -> DataFrame:
    """Return one non-null temperature per city and second, from the row with the lowest `weather_id`."""
    non_null_df = history_df.dropna(subset=[*HISTORY.natural_key, "temperature"])
    return non_null_df.groupBy(*HISTORY.natural_key).agg(
        min_by("temperature", "weather_id").alias("temperature")
    )


def with_adjacent_rows(series_df: DataFrame) -> DataFrame:
    """Add the city's previous and next rows as `before` and `after` structs. Rows must be unique by city and second."""
    row_struct = struct(
        "datetime_unix",
        *[name for name in series_df.columns if name not in HISTORY.natural_key],
    )
    day_window = Window.partitionBy("city_id", "day").orderBy("datetime_unix")
    intraday_df = series_df.withColumn(
        "day", epoch_date(col("datetime_unix"))
    ).withColumns(
        {
            "before": lag(row_struct).over(day_window),
            "after": lead(row_struct).over(day_window),
        }
    )

    # Only the first and last row of each day share a window partition with rows from other days.
    interior_day = when(isnotnull("before") & isnotnull("after"), col("day"))
    boundary_window = Window.partitionBy("city_id", interior_day).orderBy(
        "datetime_unix"
    )
    return intraday_df.select(
        *series_df.columns,
        coalesce("before", lag(row_struct).over(boundary_window)).alias("before"),
        coalesce("after", lead(row_struct).over(boundary_window)).alias("after"),
    )
