"""Reporting queries over the marts and the archived readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from obsmart.model import CITIES, DAILY, DIM_CITY, FACT
from obsmart.operators import reports
from obsmart.operators.forecast import forecast_temperatures
from obsmart.operators.neighbours import find_nearest_cities
from obsmart.operators.payloads import deduplicate_readings
from obsmart.operators.resampling import LINEAR_MEASURES, resample_hourly
from obsmart.operators.subtotals import build_condition_cube
from obsmart.queries import fragments as sql
from obsmart.queries.answers import decoded_answers
from obsmart.queries.geography import NEAREST_CITIES_SQL
from obsmart.sources.exports import scan_table

# Train/test split: the forecast model is trained on local days before this date and tested on the rest.
FORECAST_SPLIT = datetime(2026, 4, 2)

_DAILY_TEMPERATURES_SQL = """(
    select city_id, date_local, arg_min(temperature_daily, weather_daily_id) as temperature_daily
    from cdm_fact_weather_daily
    where city_id is not null and date_local is not null and temperature_daily is not null group by 1, 2
)"""


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city-day's temperature extremes, peak gust and prevailing wind, which daily means do not capture."""
    return reports.compute_daily_extremes(scan_table(spark, data_dir, FACT))


DAILY_EXTREMES_SQL = """
    select * exclude (east, north, directions),
           if(greatest(abs(east), abs(north)) > directions,
              (floor(degrees(atan2(east, north)) + 0.5)::int + 360) % 360, null) as prevailing_wind_direction
    from (select city_id, datetime_local::date as date_local, count(*) as readings,
                 min(temperature_min) as lowest_temperature, max(temperature_max) as highest_temperature,
                 max(wind_gust) as peak_gust, count(wind_direction) as directions,
                 sum(floor(sin(radians(wind_direction)) * 1000000 + 0.5)) as east,
                 sum(floor(cos(radians(wind_direction)) * 1000000 + 0.5)) as north
          from cdm_fact_weather where city_id is not null and datetime_local is not null group by 1, 2)
"""


def country_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum daily city temperature by country and date."""
    return reports.aggregate_country_temperatures(
        scan_table(spark, data_dir, DAILY), scan_table(spark, data_dir, DIM_CITY)
    )


COUNTRY_DAILY_TEMPERATURES_SQL = f"""
    select country_code, date_local, count(*) as cities, {sql.mean("temperature_daily")} as mean_temperature,
           min(temperature_daily) as coldest_temperature, max(temperature_daily) as warmest_temperature
    from {_DAILY_TEMPERATURES_SQL} left join cdm_dim_city using (city_id) group by 1, 2
"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city-day's temperature deviation from the mean of the preceding 14 days."""
    return reports.compute_temperature_anomalies(scan_table(spark, data_dir, DAILY))


TEMPERATURE_ANOMALIES_SQL = f"""
    select * exclude (total), if(baseline_days >= 7, {sql.rounded_mean("total", "baseline_days")}, null) as baseline,
           temperature_daily - baseline as anomaly
    from (select *, count(*) over earlier as baseline_days, sum(temperature_daily) over earlier as total
          from {_DAILY_TEMPERATURES_SQL}
          window earlier as (partition by city_id order by date_local
                             range between interval 14 days preceding and interval 1 day preceding))
"""


def neighbour_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city-day's temperature deviation from the mean of the city's nearest neighbours."""
    neighbours = find_nearest_cities(scan_table(spark, data_dir, CITIES))
    return reports.compute_neighbour_deviations(
        scan_table(spark, data_dir, DAILY), neighbours
    )


NEIGHBOUR_DEVIATIONS_SQL = f"""
    select own.*, count(*) as neighbours, {sql.mean("theirs.temperature_daily")} as neighbour_temperature,
           own.temperature_daily - neighbour_temperature as deviation
    from {_DAILY_TEMPERATURES_SQL} as own
    join ({NEAREST_CITIES_SQL}) as nearest on nearest.city_id = own.city_id
    join {_DAILY_TEMPERATURES_SQL} as theirs on theirs.city_id = neighbour_id and theirs.date_local = own.date_local
    group by 1, 2, 3
"""


def condition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated readings into a cube by country, condition group and local date."""
    return build_condition_cube(
        deduplicate_readings(decoded_answers(spark, data_dir)),
        scan_table(spark, data_dir, DIM_CITY),
    )


CONDITION_REPORT_SQL = f"""
    {sql.WITH_RESPONSES},
    readings as (
        select country_code, weather_main as condition_group, {sql.epoch_to_timestamp("dt + timezone")}::date as date_local,
               city_id, main_temp
        from {sql.DEDUPLICATED_READINGS} left join cdm_dim_city using (city_id)
    )
    select country_code, condition_group, date_local, grouping(country_code) = 1 as all_countries,
           grouping(condition_group) = 1 as all_groups, grouping(date_local) = 1 as all_dates,
           count(*) as readings, count(distinct city_id) as cities, {sql.mean("main_temp")} as mean_temperature,
           list(main_temp order by main_temp)[(count(*) + 1) // 2] as median_temperature
    from readings group by cube (country_code, condition_group, date_local) having count(*) > 0
"""


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's measures to whole UTC hours, interpolating across gaps of up to six hours."""
    return resample_hourly(decoded_answers(spark, data_dir))


def _interpolated_sql(measure: str) -> str:
    weighted_sum = f"(a.{measure}::decimal(20, 4) * (b.dt - time)::int + b.{measure}::decimal(20, 4) * (time - a.dt)::int)"
    interpolated = sql.rounded_mean(weighted_sum, "(b.dt - a.dt)")
    return f"case when a.dt = b.dt then a.{measure} when b.dt - a.dt <= 21600 then {interpolated} end as {measure}"


HOURLY_SERIES_SQL = f"""
    {sql.WITH_RESPONSES},
    readings as (select city_id, dt, {sql.STAGED_MEASURES} from {sql.DEDUPLICATED_READINGS}),
    grid as (
        select city_id, 3600 * unnest(generate_series((min(dt) + 3599) // 3600, max(dt) // 3600)) as time
        from readings group by city_id
    )
    select grid.city_id, {sql.epoch_to_timestamp("time")} as hour_utc, {", ".join(map(_interpolated_sql, LINEAR_MEASURES))}
    from grid
    asof join readings as a on a.city_id = grid.city_id and time >= a.dt
    asof join readings as b on b.city_id = grid.city_id and time <= b.dt
"""


def forecast_temperature(
    spark: SparkSession, data_dir: str, split: datetime = FORECAST_SPLIT
) -> DataFrame:
    """Return the forecast and actual mean temperature per city and local six-hour period, starting at `split`."""
    return forecast_temperatures(
        deduplicate_readings(decoded_answers(spark, data_dir)), split
    )


# The rows that `forecast_temperature` returns, excluding the predicted values.
FORECAST_PERIODS_SQL = f"""
    {sql.WITH_RESPONSES},
    periods as (
        select city_id, time_bucket(interval 6 hours, {sql.epoch_to_timestamp("dt + timezone")}) as period_local,
               {sql.mean("main_temp")} as temperature
        from {sql.DEDUPLICATED_READINGS} group by 1, 2
    )
    select own.city_id, own.period_local, own.temperature as actual_temperature,
           previous.temperature as previous_temperature
    from periods as own join periods as previous
      on previous.city_id = own.city_id and previous.period_local = own.period_local - interval 6 hours
    where own.period_local >= timestamp '{FORECAST_SPLIT}'
"""
