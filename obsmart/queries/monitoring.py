"""Queries that monitor the weather API and the location list using the response archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.model import LOCATIONS, MEASURES, RESPONSES
from obsmart.operators import archive, sketches
from obsmart.operators.census import profile_fields
from obsmart.queries import fragments as sql
from obsmart.queries.answers import decoded_answers
from obsmart.sources import files
from obsmart.sources.batches import append_batch_once
from obsmart.sources.exports import scan_table
from obsmart.sources.scratch import new_scratch_path


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the responses: their types, response counts and first and last seen times."""
    return profile_fields(scan_table(spark, data_dir, RESPONSES))


PAYLOAD_FIELD_CENSUS_SQL = rf"""
    select replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') as json_path,
           case when node.type in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
                when node.type = 'VARCHAR' then 'string' else lower(node.type) end as json_type,
           count(distinct response_id) as responses, min(polled_at) as first_seen, max(polled_at) as last_seen
    from {sql.DOCUMENTS}, json_tree(doc) as node
    where node.fullkey != '$' group by 1, 2
"""


def approx_distinct_readings(
    spark: SparkSession,
    data_dir: str,
    sketch_table: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Estimate distinct readings and cities per poll date, plus cumulative distinct readings.

    A single pass appends one sketch per date to `sketch_table`, a new directory by default. Estimates
    use only that table, so they include earlier exports without rescanning their responses. The
    append is idempotent per `batch_id`, which defaults to the export's fully qualified path.
    """
    sketch_table = sketch_table or new_scratch_path(spark, "daily-sketches")
    daily_sketches = sketches.build_daily_sketches(decoded_answers(spark, data_dir))
    return sketches.estimate_distinct_counts(
        append_batch_once(
            daily_sketches,
            sketch_table,
            batch_id or files.qualify_path(spark, data_dir),
        )
    )


# The exact counts that `approx_distinct_readings` estimates.
EXACT_DISTINCT_READINGS_SQL = f"""
    {sql.WITH_RESPONSES},
    good as (select polled_at::date as poll_date, city_id, dt from decoded where well_formed)
    select poll_date, count(*) as landed_rows, count(distinct (city_id, dt)) as readings,
           count(distinct city_id) as cities,
           (select count(distinct (city_id, dt)) from good as earlier
            where earlier.poll_date <= good.poll_date) as readings_so_far
    from good group by poll_date
"""


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the location names that each account for roughly 1% or more of all requests."""
    return sketches.find_frequent_locations(scan_table(spark, data_dir, RESPONSES))


# The exact counts that `approx_busiest_locations` estimates.
EXACT_ROWS_PER_LOCATION_SQL = (
    "select q, count(*) as row_count from api_responses group by q"
)


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each city's name, country, coordinates and offset, which the core overwrites."""
    return archive.city_versions(decoded_answers(spark, data_dir))


CITY_ATTRIBUTE_HISTORY_SQL = f"""
    {sql.WITH_RESPONSES},
    polls as (
        select {sql.STAGED_CITY_COLUMNS}, polled_at from answers where well_formed
        qualify row_number() over (partition by city_id, polled_at order by response_id desc) = 1
    ),
    runs as (
        select *, row_number() over (partition by city_id order by polled_at)
                  - row_number() over (partition by city_id, city_name, country_code, longitude, latitude, timezone
                                       order by polled_at) as run
        from polls
    ),
    versions as (select * exclude (polled_at), min(polled_at) as valid_from, count(*) as polls from runs group by all)
    select * exclude (run, valid_from, polls), (row_number() over in_time)::int as version_no, valid_from,
           lead(valid_from) over in_time as valid_to, polls
    from versions window in_time as (partition by city_id order by valid_from)
"""


def location_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit location names to reveal those that never resolve, resolve to multiple cities or share a city."""
    return archive.resolve_locations(
        scan_table(spark, data_dir, LOCATIONS), decoded_answers(spark, data_dir)
    )


LOCATION_RESOLUTION_SQL = f"""
    {sql.WITH_RESPONSES},
    polled as (
        select q, count(*) as responses, count(*) filter (well_formed) as good,
               count(distinct city_id) filter (well_formed) as cities,
               last(city_id order by polled_at, response_id) filter (well_formed) as current_city_id
        from answers group by q
    ),
    names as (select * from polled full join (select q, count(*) as times_listed from locations group by q) using (q))
    select q, coalesce(times_listed, 0) as times_listed, coalesce(responses, 0) as responses,
           coalesce(good, 0) as well_formed, coalesce(cities, 0) as cities, current_city_id,
           (select count(*) from names as other
            where other.current_city_id = names.current_city_id and other.q != names.q and other.times_listed > 0
           ) as other_listed_names
    from names
"""


def secondary_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per pair of primary and secondary condition. The load drops secondary conditions."""
    return archive.condition_pairs(decoded_answers(spark, data_dir))


SECONDARY_CONDITIONS_SQL = f"""
    {sql.WITH_RESPONSES},
    elements as (
        select response_id, primary_id, primary_readings, unnest(json_extract(doc, '$.weather[*]')) as element
        from (select *, weather_id as primary_id, count(*) over (partition by weather_id) as primary_readings
              from {sql.DEDUPLICATED_READINGS})
    )
    select primary_id, {sql.json_bigint("id", "element")} as secondary_id, count(distinct response_id) as readings,
           primary_readings
    from elements where secondary_id != primary_id group by all
"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures that the API later corrected. The insert-only history table never applies these updates."""
    return archive.ignored_corrections(decoded_answers(spark, data_dir))


IGNORED_CORRECTIONS_SQL = f"""
    {sql.WITH_RESPONSES},
    wide as (select city_id, dt, polled_at, response_id, {sql.STAGED_MEASURES} from answers where well_formed),
    tall as (select *, unnest({list(MEASURES)}) as measure, unnest([{sql.MEASURE_SELECT_LIST}]) as value from wide)
    select city_id, dt as datetime_unix, measure, first(value order by polled_at, response_id) as stored_value,
           last(value order by polled_at, response_id) as corrected_value, max(polled_at) as last_polled_at
    from tall group by 1, 2, 3 having stored_value != corrected_value
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of readings at first arrival by poll date, to help decide how long to wait for late data."""
    return archive.arrival_delays(decoded_answers(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
    {sql.WITH_RESPONSES}
    select polled_at::date as poll_date, count(*) as readings, count(*) filter (age > 3600) as over_an_hour_old,
           count(*) filter (age > 86400) as over_a_day_old, max(age) as oldest_seconds
    from (select polled_at, epoch_us(polled_at) // 1000000 - dt as age from {sql.DEDUPLICATED_READINGS})
    group by 1
"""
