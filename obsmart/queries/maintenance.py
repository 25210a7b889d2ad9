"""Queries that load a warehouse directly from archived API responses while enforcing key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from obsmart.model import (
    CITIES,
    DAILY_MEASURES,
    DIM_CITY,
    DIM_CONDITION,
    MEASURES,
    RESPONSES,
    SUN_TIMES,
)
from obsmart.plans.inserts import insert_responses
from obsmart.plans.rebuild import rebuild
from obsmart.queries import fragments as sql
from obsmart.sources.exports import scan_table
from obsmart.sources.warehouse import Warehouse


def enforce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to insert every core city, condition and reading into marts seeded only with cities; return each outcome."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(DIM_CITY, scan_table(spark, data_dir, DIM_CITY))
    return insert_responses(
        warehouse,
        scan_table(spark, data_dir, CITIES),
        scan_table(spark, data_dir, RESPONSES),
    )


INSERT_OUTCOMES_SQL = f"""
    {sql.WITH_RESPONSES}
    select 'city' as target, city_id as row_id,
           if(city_id in (select city_id from cdm_dim_city), 'duplicate_key', 'written') as outcome
    from dds_cities
    union all
    select 'condition', response_id,
           if(row_number() over (partition by weather_id order by polled_at, response_id) = 1,
              'written', 'duplicate_key')
    from answers where well_formed
    union all
    select 'reading', response_id,
           case when city_id not in (select city_id from cdm_dim_city union select city_id from dds_cities)
                then 'unknown_city'
                when row_number() over (partition by city_id, dt order by polled_at, response_id) = 1 then 'written'
                else 'duplicate_key' end
    from answers where well_formed
"""


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the responses alone and return the facts at each `grain` with their publish time."""
    facts, daily = rebuild(
        Warehouse.scratch(spark), scan_table(spark, data_dir, RESPONSES)
    )
    readings = facts.select(
        lit("reading").alias("grain"),
        "published_at",
        "city_id",
        col(DIM_CONDITION.primary_key).alias("condition_id"),
        "datetime_local",
        *MEASURES,
        *SUN_TIMES,
    )
    day_start = col("date_local").cast("timestamp_ntz")
    return readings.union(
        daily.select(
            lit("day"),
            "published_at",
            "city_id",
            lit(None),
            day_start,
            *DAILY_MEASURES,
            *SUN_TIMES,
        )
    )


REBUILT_FACTS_SQL = f"""
    {sql.WITH_RESPONSES},
    runs as (
        select day + to_minutes(60 * hour + 15) as published_at, west, east
        from (select unnest(generate_series(min(polled_at)::date, max(polled_at)::date, interval 1 day)) as day
              from api_responses),
             (values (17, 25200, 46799), (22, 7200, 25199)) as bands(hour, west, east)
    ),
    served as (
        select published_at, city_id, last(timezone order by polled_at, response_id) as shift
        from runs join answers on polled_at < published_at where well_formed
        group by published_at, city_id, west, east having shift between west and east
    ),
    facts as (
        select published_at, city_id, weather_id as condition_id, {sql.epoch_to_timestamp("dt + shift")} as datetime_local,
               {sql.STAGED_MEASURES}, {sql.epoch_to_timestamp("sys_sunrise + shift")} as sunrise_datetime_local,
               {sql.epoch_to_timestamp("sys_sunset + shift")} as sunset_datetime_local
        from {sql.DEDUPLICATED_READINGS} join served using (city_id)
        where polled_at < published_at and datetime_local::date = published_at::date
        qualify row_number() over (partition by city_id, dt order by published_at) = 1
    )
    select 'reading' as grain, * from facts
    union all
    select 'day', published_at, city_id, null, published_at::date::timestamp, {sql.DAILY_MEANS}, {sql.DAILY_SUN_TIMES}
    from facts group by published_at, city_id
    qualify row_number() over (partition by city_id, published_at::date order by published_at) = 1
"""
