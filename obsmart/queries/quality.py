"""Data quality checks on the stored tables: key integrity, cross-table reconciliation and sensor anomalies."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obsmart.model import (
    CITIES,
    CONDITIONS,
    CORE_TABLES,
    DAILY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    HISTORY,
    MART_TABLES,
)
from obsmart.operators import integrity, reconcile, series
from obsmart.operators.marts import project_dim_city
from obsmart.queries import AS_OF
from obsmart.queries import fragments as sql
from obsmart.sources.exports import scan_table

_KEYED_TABLES = (*CORE_TABLES, *MART_TABLES)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate values for each primary and natural key."""
    return integrity.audit_keys(partial(scan_table, spark, data_dir), _KEYED_TABLES)


KEY_AUDIT_SQL = " union all ".join(
    f"""
    select '{table.name}' as table_name, '{key_kind}' as key_kind, '{",".join(key_columns)}' as key_columns,
           coalesce(sum(n) filter (has_null), 0)::bigint as null_key_rows,
           count(*) filter (n > 1 and not has_null) as repeated_keys,
           coalesce(sum(n - 1) filter (not has_null), 0)::bigint as surplus_rows
    from (select count(*) as n, {" is null or ".join(key_columns)} is null as has_null
          from {table.name} group by {", ".join(key_columns)})
    """
    for table in _KEYED_TABLES
    for key_kind, key_columns in (
        ("primary", [table.primary_key]),
        ("natural", table.natural_key),
    )
    if key_columns
)


def dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city and condition foreign keys that have no matching row in the parent table."""
    return integrity.audit_foreign_keys(
        partial(scan_table, spark, data_dir), _KEYED_TABLES
    )


DANGLING_KEYS_SQL = " union all ".join(f"""
    select '{child.name}' as table_name, '{parent.name}' as parent_name, {parent.primary_key} as missing_key,
           count(*) as row_count
    from {child.name} anti join {parent.name} using ({parent.primary_key})
    where {parent.primary_key} is not null group by all
    """ for child in _KEYED_TABLES for parent in child.parents)


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities and conditions that differ between the core tables and the mart dimensions."""
    read_table = partial(scan_table, spark, data_dir)
    city_diff, condition_diff = [
        reconcile.diff_dimensions(
            core_df, read_table(mart_table), mart_table.primary_key
        ).select(lit(mart_table.name).alias("table_name"), "*")
        for core_df, mart_table in (
            (project_dim_city(read_table(CITIES)), DIM_CITY),
            (read_table(CONDITIONS), DIM_CONDITION),
        )
    ]
    return city_diff.unionByName(condition_diff)


def _diff_columns_sql(left_alias: str, right_alias: str, columns: list[str]) -> str:
    diff_exprs = ", ".join(
        f"if({left_alias}.{name} is distinct from {right_alias}.{name}, '{name}', null)"
        for name in columns
    )
    return f"concat_ws(',', {diff_exprs})"


DIMENSION_DRIFT_SQL = " union all ".join(
    f"""
    select * from (
        select '{mart.name}' as table_name, {mart.primary_key} as key,
               case when mart.{mart.primary_key} is null then 'only_in_core'
                    when core.{mart.primary_key} is null then 'only_in_mart' else 'outdated' end as state,
               if(state = 'outdated', {_diff_columns_sql("core", "mart", mart.attributes)}, null) as outdated_columns
        from {core} as core full join {mart.name} as mart using ({mart.primary_key}))
    where outdated_columns is distinct from ''
    """
    for core, mart in (
        ("(select *, timezone // 3600 as utc_offset from dds_cities)", DIM_CITY),
        ("dds_weather_conditions", DIM_CONDITION),
    )
)


def publish_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find city-days that were due for publishing by `as_of` but still have unpublished readings."""
    return reconcile.find_publish_backlog(
        *[scan_table(spark, data_dir, t) for t in (HISTORY, CITIES, FACT)], as_of
    )


PUBLISH_BACKLOG_SQL = f"""
    select city_id, datetime_local::date as date_local, count(*) as readings,
           count(*) filter (weather_id not in (select weather_id from cdm_fact_weather)) as unpublished
    from {sql.LOCAL_READINGS} where {sql.CLOSING_TIME} <= {sql.NOW}
    group by 1, 2 having unpublished > 0
"""


def stale_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rows that no longer match aggregates recomputed from the fact table, e.g. after late arrivals."""
    return reconcile.find_stale_summaries(
        scan_table(spark, data_dir, FACT), scan_table(spark, data_dir, DAILY)
    )


STALE_DAILY_SUMMARIES_SQL = f"""
    select weather_daily_id, city_id, date_local, readings, kept.temperature_daily as stored_temperature,
           fresh.temperature_daily as fresh_temperature,
           {_diff_columns_sql("kept", "fresh", DAILY.attributes)} as stale_columns
    from cdm_fact_weather_daily as kept
    join (select city_id, datetime_local::date as date_local, {sql.DAILY_MEANS}, {sql.DAILY_SUN_TIMES},
                 count(*) as readings
          from cdm_fact_weather group by 1, 2) as fresh using (city_id, date_local)
    where stale_columns != ''
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than four hours between a city's consecutive readings."""
    return series.find_reading_gaps(scan_table(spark, data_dir, HISTORY))


READING_GAPS_SQL = f"""
    select city_id, {sql.epoch_to_timestamp("earlier")} as silent_from_utc, {sql.epoch_to_timestamp("datetime_unix")} as silent_until_utc,
           datetime_unix - earlier as silent_seconds
    from (select *, lag(datetime_unix) over (partition by city_id order by datetime_unix) as earlier
          from dds_weather where city_id is not null)
    where silent_seconds > 4 * 3600
"""

_TEMPERATURES_SQL = """(
    select city_id, datetime_unix, arg_min(temperature, weather_id) as temperature from dds_weather
    where city_id is not null and datetime_unix is not null and temperature is not null group by 1, 2
)"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures at least ten degrees above or below both adjacent readings, each within four hours."""
    return series.find_temperature_spikes(scan_table(spark, data_dir, HISTORY))


TEMPERATURE_SPIKES_SQL = f"""
    select city_id, {sql.epoch_to_timestamp("datetime_unix")} as datetime_utc, lag(temperature) over in_time as temperature_before,
           temperature, lead(temperature) over in_time as temperature_after
    from {_TEMPERATURES_SQL}
    window in_time as (partition by city_id order by datetime_unix)
    qualify datetime_unix - lag(datetime_unix) over in_time <= 4 * 3600
        and lead(datetime_unix) over in_time - datetime_unix <= 4 * 3600
        and (temperature - temperature_before >= 10 and temperature - temperature_after >= 10
             or temperature_before - temperature >= 10 and temperature_after - temperature >= 10)
"""


def stuck_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least four consecutive identical temperatures spanning six hours or more."""
    return series.find_stuck_thermometers(scan_table(spark, data_dir, HISTORY))


STUCK_THERMOMETERS_SQL = f"""
    select city_id, {sql.epoch_to_timestamp("min(datetime_unix)")} as stuck_from_utc,
           {sql.epoch_to_timestamp("max(datetime_unix)")} as stuck_until_utc, temperature, count(*) as readings
    from (select *, row_number() over (partition by city_id order by datetime_unix)
                    - row_number() over (partition by city_id, temperature order by datetime_unix) as run
          from {_TEMPERATURES_SQL})
    group by city_id, temperature, run
    having readings >= 4 and max(datetime_unix) - min(datetime_unix) >= 6 * 3600
"""
