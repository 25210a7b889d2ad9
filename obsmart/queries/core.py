"""Queries for loading the pending staged batch into the core layer, step by step and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.model import CITIES, CONDITIONS, HISTORY, MEASURES, STAGING
from obsmart.operators import core
from obsmart.operators.keys import get_next_key_block
from obsmart.operators.relational import join_dimension
from obsmart.plans.ingest import load_core
from obsmart.queries import fragments as sql
from obsmart.sources.exports import scan_table
from obsmart.sources.warehouse import Warehouse


def staged_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the city attributes of each staged row."""
    return core.project_cities(scan_table(spark, data_dir, STAGING))


STAGED_CITIES_SQL = f"select {sql.STAGED_CITY_COLUMNS} from stg_weather"


def staged_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the weather condition attributes of each staged row."""
    return core.project_conditions(scan_table(spark, data_dir, STAGING))


STAGED_CONDITIONS_SQL = f"select {sql.STAGED_CONDITION_COLUMNS} from stg_weather"


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each staged row onto the history schema."""
    return core.project_observations(scan_table(spark, data_dir, STAGING))


STAGED_READINGS_SQL = f"select {sql.STAGED_READING_COLUMNS} from stg_weather"


def condition_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of condition ID and names in staging."""
    return core.distinct_conditions(scan_table(spark, data_dir, STAGING))


CONDITION_WORDINGS_SQL = (
    f"select distinct {sql.STAGED_CONDITION_COLUMNS} from stg_weather"
)


def merged_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged cities into the core cities and return each row with its merge action."""
    return core.upsert_cities(
        scan_table(spark, data_dir, CITIES), scan_table(spark, data_dir, STAGING)
    )


MERGED_CITIES_SQL = sql.upsert_query(
    "dds_cities",
    f"""
    select {sql.STAGED_CITY_COLUMNS} from stg_weather where city_id is not null
    qualify 1 = row_number() over (
        partition by city_id
        order by dt desc, city_name desc, sys_country desc, coord_lon desc, coord_lat desc, timezone desc)
    """,
    "city_id",
)


def merged_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged conditions into the core conditions and return each row with its merge action."""
    return core.upsert_conditions(
        scan_table(spark, data_dir, CONDITIONS), scan_table(spark, data_dir, STAGING)
    )


MERGED_CONDITIONS_SQL = sql.upsert_query(
    "dds_weather_conditions",
    f"""
    select {sql.STAGED_CONDITION_COLUMNS} from stg_weather where weather_id is not null
    qualify 1 = row_number() over (
        partition by weather_id order by dt desc, weather_description desc, weather_main desc)
    """,
    "weather_condition_id",
)


def new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated staged readings that are not yet in the history table."""
    return core.get_new_observations(
        scan_table(spark, data_dir, STAGING), scan_table(spark, data_dir, HISTORY)
    )


NEW_READINGS_SQL = f"""
    select * from ({STAGED_READINGS_SQL}) anti join dds_weather using (city_id, datetime_unix)
    where city_id is not null and datetime_unix is not null
    qualify 1 = row_number() over (
        partition by city_id, datetime_unix
        order by weather_condition_id desc, {" desc, ".join(MEASURES)} desc,
                 sunrise_datetime_unix desc, sunset_datetime_unix desc)
"""


def keyed_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the load appends to the history table, with their new surrogate keys."""
    history = scan_table(spark, data_dir, HISTORY)
    key_block = get_next_key_block(history, HISTORY.primary_key)
    return core.load_observations(
        scan_table(spark, data_dir, STAGING), history, key_block
    )


KEYED_NEW_READINGS_SQL = f"""
    select {sql.surrogate_key("dds_weather", "weather_id", "city_id", "datetime_unix")} as weather_id, *
    from ({NEW_READINGS_SQL})
"""


def loaded_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core load and return the full history with city and condition names."""
    warehouse = Warehouse.scratch(spark, seed=data_dir)
    load_core(warehouse)
    return read_history_with_names(warehouse)


LOADED_CORE_SQL = f"""
    select history.*, city_name, weather_condition_name
    from (select * from dds_weather union all by name {KEYED_NEW_READINGS_SQL}) as history
    left join ({MERGED_CITIES_SQL}) using (city_id)
    left join ({MERGED_CONDITIONS_SQL}) using (weather_condition_id)
"""


def read_history_with_names(warehouse: Warehouse) -> DataFrame:
    """Read the history table, enriched with the current `city_name` and `weather_condition_name`."""
    history = warehouse.read(HISTORY)
    for parent in HISTORY.parents:
        history = join_dimension(
            history,
            warehouse.read(parent),
            parent.primary_key,
            HISTORY.primary_key,
            "left",
        )
    return history.select(*HISTORY.columns, "city_name", "weather_condition_name")
