"""Queries for the UTC and local timestamps of readings, and each city's local time at a publish run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from obsmart.functions import localtime as L
from obsmart.model import CITIES, DIM_CITY, FACT, HISTORY, STAGING
from obsmart.operators.marts import compute_publish_windows
from obsmart.queries import AS_OF
from obsmart.queries import fragments as sql
from obsmart.sources.exports import scan_table


def utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored reading's epoch to a UTC timestamp and flag whether it matches the stored one."""
    utc_time = L.epoch_to_utc(col("datetime_unix"))
    matches_stored = utc_time.eqNullSafe(col("datetime_utc"))
    return scan_table(spark, data_dir, HISTORY).select(
        "weather_id", utc_time.alias("utc_time"), matches_stored.alias("agrees")
    )


UTC_TIMES_SQL = f"""
    select weather_id, {sql.epoch_to_timestamp("datetime_unix")} as utc_time, utc_time is not distinct from datetime_utc as agrees
    from dds_weather
"""


def staged_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged row's reading, sunrise and sunset epochs to local time using that row's UTC offset."""
    epoch_columns = {
        "datetime_local": "dt",
        "sunrise_local": "sys_sunrise",
        "sunset_local": "sys_sunset",
    }
    local_times = [
        L.epoch_to_local(col(epoch), col("timezone")).alias(name)
        for name, epoch in epoch_columns.items()
    ]
    return scan_table(spark, data_dir, STAGING).select("city_id", "dt", *local_times)


STAGED_LOCAL_TIMES_SQL = f"""
    select city_id, dt, {sql.epoch_to_timestamp("dt + timezone")} as datetime_local,
           {sql.epoch_to_timestamp("sys_sunrise + timezone")} as sunrise_local, {sql.epoch_to_timestamp("sys_sunset + timezone")} as sunset_local
    from stg_weather
"""


def whole_hour_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core city's UTC offset in seconds and in whole hours."""
    hours = L.offset_hours(col("timezone"))
    return scan_table(spark, data_dir, CITIES).select(
        "city_id", "timezone", hours.alias("utc_offset")
    )


WHOLE_HOUR_OFFSETS_SQL = (
    "select city_id, timezone, timezone // 3600 as utc_offset from dds_cities"
)


def zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart city's fixed-offset time zone name."""
    return _mart_cities_with_columns(
        spark, data_dir, zone_name=L.offset_zone_name(col("utc_offset"))
    )


_ZONE_NAME_SQL = "'Etc/GMT' || if(utc_offset > 0, '-', '+') || abs(utc_offset)"
ZONE_NAMES_SQL = (
    f"select city_id, utc_offset, {_ZONE_NAME_SQL} as zone_name from cdm_dim_city"
)


def local_clocks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each mart city's local time at `as_of`."""
    return _mart_cities_with_columns(
        spark, data_dir, local_now=L.local_now(as_of, col("utc_offset"))
    )


LOCAL_CLOCKS_SQL = f"select city_id, utc_offset, {sql.NOW} + to_hours(utc_offset) as local_now from cdm_dim_city"


def starts_of_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the start of each mart city's current local day at `as_of`."""
    return _mart_cities_with_columns(
        spark,
        data_dir,
        today_start=L.local_midnight(L.local_now(as_of, col("utc_offset"))),
    )


STARTS_OF_TODAY_SQL = f"""
    select city_id, utc_offset, {sql.local_today("utc_offset")}::timestamp as today_start from cdm_dim_city
"""


def starts_of_yesterday(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the start of each mart city's previous local day at `as_of`."""
    today_start = L.local_midnight(L.local_now(as_of, col("utc_offset")))
    return _mart_cities_with_columns(
        spark, data_dir, yesterday_start=L.previous_day(today_start)
    )


STARTS_OF_YESTERDAY_SQL = f"""
    select city_id, utc_offset, ({sql.local_today("utc_offset")} - 1)::timestamp as yesterday_start from cdm_dim_city
"""


def local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date of every published reading."""
    date_local = L.local_date(col("datetime_local"))
    return scan_table(spark, data_dir, FACT).select(
        "weather_id", date_local.alias("date_local")
    )


LOCAL_DATES_SQL = (
    "select weather_id, datetime_local::date as date_local from cdm_fact_weather"
)


def city_publish_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each core city's time zone, publish hour (if any), and local time and previous-day window at `as_of`."""
    return compute_publish_windows(scan_table(spark, data_dir, CITIES), as_of)


CITY_PUBLISH_WINDOWS_SQL = f"""
    select city_id, timezone // 3600 as utc_offset, {_ZONE_NAME_SQL} as zone_name,
           case when utc_offset between 7 and 12 then 17
                when utc_offset between 2 and 6 then 22 end as publish_hour_utc,
           {sql.NOW} + to_hours(utc_offset) as local_now,
           (local_now::date - 1)::timestamp as window_start_local,
           local_now::date::timestamp as window_end_local,
           epoch_us(window_start_local) // 1000000 - timezone as window_start_unix
    from dds_cities
"""


def _mart_cities_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        scan_table(spark, data_dir, DIM_CITY)
        .select("city_id", "utc_offset")
        .withColumns(columns)
    )
