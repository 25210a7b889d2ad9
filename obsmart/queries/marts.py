"""Queries for the individual steps of a mart publish run and for the end-to-end run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, zeroifnull

from obsmart.functions import measures
from obsmart.model import (
    CITIES,
    CONDITIONS,
    DAILY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    HISTORY,
    Table,
)
from obsmart.operators import marts
from obsmart.operators.keys import assign_surrogate_keys, get_next_key_block
from obsmart.plans.publish import backfill_marts, publish_marts
from obsmart.queries import AS_OF
from obsmart.queries import fragments as sql
from obsmart.queries.core import MERGED_CONDITIONS_SQL, merged_conditions
from obsmart.sources.exports import scan_table
from obsmart.sources.scratch import materialize
from obsmart.sources.warehouse import Warehouse

_YESTERDAY_SQL = f"({sql.local_today('utc_offset')} - 1)"
_DAILY_KEY_SQL = sql.surrogate_key(
    "cdm_fact_weather_daily",
    "weather_daily_id",
    "city_id",
    "date_local - date '1970-01-01'",
)


def yesterday_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute yesterday's mean conditions from the core tables for cities whose local day has just ended."""
    cities = scan_table(spark, data_dir, CITIES)
    readings = marts.get_due_readings(
        scan_table(spark, data_dir, HISTORY), cities, as_of
    )
    summaries = marts.summarize_days(readings, count("*").alias("readings"))
    return summaries.join(cities, "city_id").select(
        "city_id", "city_name", *summaries.columns[1:]
    )


YESTERDAY_CONDITIONS_SQL = f"""
    select city_id, city_name, datetime_local::date as date_local, {sql.DAILY_MEANS}, {sql.DAILY_SUN_TIMES},
           count(*) as readings
    from {sql.LOCAL_READINGS} join dds_cities using (city_id)
    where utc_offset {sql.SERVED_OFFSETS_PREDICATE} and datetime_local::date = {_YESTERDAY_SQL}
    group by 1, 2, 3
"""


def cities_for_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the core cities onto the city dimension schema, with UTC offsets in whole hours."""
    return marts.project_dim_city(scan_table(spark, data_dir, CITIES))


CITIES_FOR_MARTS_SQL = (
    "select * exclude (timezone), timezone // 3600 as utc_offset from dds_cities"
)


def upsert_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core cities into the city dimension and return the written table with each row's merge action."""
    warehouse = Warehouse.scratch(spark, seed=data_dir)
    return _join_merge_actions(
        warehouse,
        DIM_CITY,
        marts.upsert_dim_city(warehouse.read(DIM_CITY), warehouse.read(CITIES)),
    )


UPSERT_DIM_CITY_SQL = sql.upsert_query("cdm_dim_city", CITIES_FOR_MARTS_SQL, "city_id")


def upsert_dim_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `upsert_dim_city`, but upsert the core conditions after the staged batch has been merged into them."""
    warehouse = Warehouse.scratch(spark, seed=data_dir)
    warehouse.replace(CONDITIONS, merged_conditions(spark, data_dir))
    merged = marts.upsert_dim_condition(
        warehouse.read(DIM_CONDITION), warehouse.read(CONDITIONS)
    )
    return _join_merge_actions(warehouse, DIM_CONDITION, merged)


UPSERT_DIM_CONDITION_SQL = sql.upsert_query(
    "cdm_dim_weather_condition",
    f"select * exclude (action) from ({MERGED_CONDITIONS_SQL})",
    "weather_condition_id",
)


def readings_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored readings to cities, adding each city's current UTC offset in seconds and hours."""
    return marts.join_city_timezone(
        scan_table(spark, data_dir, HISTORY), scan_table(spark, data_dir, CITIES)
    )


READINGS_WITH_OFFSETS_SQL = """
    select city_id, dds_weather.* exclude (city_id), timezone, timezone // 3600 as utc_offset
    from dds_weather join dds_cities using (city_id)
"""


def local_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored readings of known cities to local time."""
    return marts.localize_observations(readings_with_offsets(spark, data_dir)).select(
        *FACT.columns, "utc_offset"
    )


LOCAL_READINGS_SQL = f"select * from {sql.LOCAL_READINGS}"


def served_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the readings of cities in the UTC offset band processed by the run at `as_of`."""
    return marts.filter_offset_band(local_readings(spark, data_dir), as_of)


SERVED_READINGS_SQL = (
    f"{LOCAL_READINGS_SQL} where utc_offset {sql.SERVED_OFFSETS_PREDICATE}"
)


def yesterday_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the readings from each city's previous local day, across all time zones."""
    history = scan_table(spark, data_dir, HISTORY)
    cities = scan_table(spark, data_dir, CITIES)
    return marts.get_previous_day_readings(history, cities, as_of).select(
        *FACT.columns, "utc_offset"
    )


YESTERDAY_READINGS_SQL = (
    f"{LOCAL_READINGS_SQL} where datetime_local::date = {_YESTERDAY_SQL}"
)


def unpublished_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that are missing from the fact table."""
    return marts.filter_unpublished_readings(
        scan_table(spark, data_dir, HISTORY), scan_table(spark, data_dir, FACT)
    )


UNPUBLISHED_READINGS_SQL = (
    "select * from dds_weather anti join cdm_fact_weather using (weather_id)"
)


def new_fact_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the rows that the run at `as_of` appends to the fact table."""
    return marts.build_new_fact_rows(
        *[scan_table(spark, data_dir, table) for table in (HISTORY, CITIES, FACT)],
        as_of,
    )


NEW_FACT_ROWS_SQL = f"""
    select * exclude (utc_offset) from ({YESTERDAY_READINGS_SQL}) anti join cdm_fact_weather using (weather_id)
    where utc_offset {sql.SERVED_OFFSETS_PREDICATE}
"""


def facts_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fact table to the city dimension, adding each city's UTC offset in hours."""
    return marts.join_city_offset(
        scan_table(spark, data_dir, FACT), scan_table(spark, data_dir, DIM_CITY)
    )


FACTS_WITH_OFFSETS_SQL = """
    select city_id, cdm_fact_weather.* exclude (city_id), utc_offset
    from cdm_fact_weather join cdm_dim_city using (city_id)
"""


def facts_since_yesterday(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the published readings since the start of each city's previous local day."""
    fact = scan_table(spark, data_dir, FACT)
    dim_city = scan_table(spark, data_dir, DIM_CITY)
    return marts.get_facts_since_previous_day(fact, dim_city, as_of)


FACTS_SINCE_YESTERDAY_SQL = (
    f"{FACTS_WITH_OFFSETS_SQL} where datetime_local::date >= {_YESTERDAY_SQL}"
)


def readings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published readings by city and local date."""
    return marts.aggregate_by_city_day(
        scan_table(spark, data_dir, FACT), count("*").alias("readings")
    )


READINGS_PER_DAY_SQL = """
    select city_id, datetime_local::date as date_local, count(*) as readings from cdm_fact_weather group by 1, 2
"""


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean of every measure for each published city-day."""
    return marts.aggregate_by_city_day(
        scan_table(spark, data_dir, FACT), *measures.daily_means()
    )


DAILY_MEANS_SQL = f"""
    select city_id, datetime_local::date as date_local, {sql.DAILY_MEANS} from cdm_fact_weather group by 1, 2
"""


def daily_sun_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reported sunrise and sunset for each published city-day."""
    return marts.aggregate_by_city_day(
        scan_table(spark, data_dir, FACT), *measures.daily_sun_times()
    )


DAILY_SUN_TIMES_SQL = f"""
    select city_id, datetime_local::date as date_local, {sql.DAILY_SUN_TIMES} from cdm_fact_weather group by 1, 2
"""


def unsummarized_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published city-days that are missing from the daily table."""
    city_days = readings_per_day(spark, data_dir).dropna()
    return marts.filter_unsummarized_days(city_days, scan_table(spark, data_dir, DAILY))


UNSUMMARIZED_DAYS_SQL = f"""
    select * from ({READINGS_PER_DAY_SQL}) anti join cdm_fact_weather_daily using (city_id, date_local)
    where city_id is not null and date_local is not null
"""


def keyed_unsummarized_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an unused surrogate key to each city-day missing from the daily table."""
    key_block = get_next_key_block(
        scan_table(spark, data_dir, DAILY), DAILY.primary_key
    )
    return assign_surrogate_keys(
        unsummarized_days(spark, data_dir),
        DAILY.primary_key,
        DAILY.natural_key,
        key_block,
    )


KEYED_UNSUMMARIZED_DAYS_SQL = (
    f"select {_DAILY_KEY_SQL} as weather_daily_id, * from ({UNSUMMARIZED_DAYS_SQL})"
)


def new_daily_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the rows that the run at `as_of` appends to the daily table, using only the existing fact rows."""
    fact, dim_city, daily = [
        scan_table(spark, data_dir, table) for table in (FACT, DIM_CITY, DAILY)
    ]
    new_summaries = marts.build_new_daily_rows(fact, dim_city, daily, as_of)
    return marts.with_daily_keys(
        new_summaries, get_next_key_block(daily, DAILY.primary_key)
    )


def _new_daily_rows_sql(
    fact_table: str, dim_city_table: str, due_predicate: str
) -> str:
    return f"""
        select {_DAILY_KEY_SQL} as weather_daily_id, *
        from (select city_id, datetime_local::date as date_local, {sql.DAILY_MEANS}, {sql.DAILY_SUN_TIMES}
              from {fact_table} join {dim_city_table} using (city_id) where {due_predicate} group by 1, 2)
        anti join cdm_fact_weather_daily using (city_id, date_local)
    """


_DAY_IS_DUE_SQL = f"utc_offset {sql.SERVED_OFFSETS_PREDICATE} and datetime_local::date >= {_YESTERDAY_SQL}"
NEW_DAILY_ROWS_SQL = _new_daily_rows_sql(
    "cdm_fact_weather", "cdm_dim_city", _DAY_IS_DUE_SQL
)


def published_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the marts at `as_of` and return the full daily table with each day's count of published `readings`."""
    warehouse = Warehouse.scratch(spark, seed=data_dir)
    publish_marts(warehouse, as_of)
    return _daily_with_reading_counts(warehouse)


def _marts_after_sql(new_facts_sql: str, due_predicate: str) -> str:
    return f"""
        with fact as (select * from cdm_fact_weather union all by name {new_facts_sql}),
        dim_city as ({UPSERT_DIM_CITY_SQL}),
        daily as (select * from cdm_fact_weather_daily
                  union all by name {_new_daily_rows_sql("fact", "dim_city", due_predicate)})
        select daily.*, coalesce(readings, 0) as readings
        from daily
        left join (select city_id, datetime_local::date as date_local, count(*) as readings from fact group by 1, 2)
        using (city_id, date_local)
    """


PUBLISHED_MARTS_SQL = _marts_after_sql(NEW_FACT_ROWS_SQL, _DAY_IS_DUE_SQL)


def caught_up_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill all missed runs up to `as_of` and return the daily table in the same format as `published_marts`."""
    warehouse = Warehouse.scratch(spark, seed=data_dir)
    backfill_marts(warehouse, as_of)
    return _daily_with_reading_counts(warehouse)


CAUGHT_UP_MARTS_SQL = _marts_after_sql(
    f"""
    select * exclude (utc_offset) from {sql.LOCAL_READINGS} anti join cdm_fact_weather using (weather_id)
    where {sql.CLOSING_TIME} <= {sql.NOW}
    """,
    f"{sql.CLOSING_TIME} <= {sql.NOW}",
)


def _join_merge_actions(
    warehouse: Warehouse, table: Table, merged: DataFrame
) -> DataFrame:
    merged = materialize(merged, "merge")
    warehouse.replace(table, merged)
    return warehouse.read(table).join(
        merged.select(table.primary_key, "action"), table.primary_key
    )


def _daily_with_reading_counts(warehouse: Warehouse) -> DataFrame:
    counts = marts.aggregate_by_city_day(
        warehouse.read(FACT), count("*").alias("readings")
    )
    daily = warehouse.read(DAILY).join(counts, list(DAILY.natural_key), "left")
    return daily.select(*DAILY.columns, zeroifnull("readings").alias("readings"))
