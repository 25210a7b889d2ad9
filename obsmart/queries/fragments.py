"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from obsmart.model import (
    DECIMAL,
    FIELDS,
    MEASURES,
    STAGING_COLUMNS,
    SUN_TIMES,
    TEXT,
    Field,
)
from obsmart.operators.keys import BLOCK_SIZE, NUM_KEY_BUCKETS
from obsmart.queries import AS_OF


def epoch_to_timestamp(epoch: str) -> str:
    return f"make_timestamp(({epoch})::bigint * 1000000)"


def rounded_mean(total: str, count: str) -> str:
    """Build SQL that divides a decimal sum by a count, rounding half away from zero with integer arithmetic."""
    scaled_mean = f"sign({total}) * ((2 * abs(({total} * 10000)::hugeint) + {count}) // (2 * nullif({count}, 0)))"
    return f"(({scaled_mean})::decimal(18, 0) * 0.0001)::decimal(10, 4)"


def mean(column: str) -> str:
    return rounded_mean(f"sum({column})", f"count({column})")


def local_today(offset_hours: str) -> str:
    return f"({NOW} + to_hours({offset_hours}))::date"


def surrogate_key(table: str, key: str, first_column: str, second_column: str) -> str:
    """Build SQL that assigns a surrogate key in `table`'s next key block from two integer natural key columns."""
    key_block = f"(select coalesce(greatest(max({key}) // {BLOCK_SIZE} + (max({key}) >= 0)::int, 0), 0) from {table})"
    bucket = f"((xor({first_column}, {second_column}) % {NUM_KEY_BUCKETS} + {NUM_KEY_BUCKETS}) % {NUM_KEY_BUCKETS})"
    row_number = f"row_number() over (partition by {bucket} order by {first_column}, {second_column})"
    return f"({key_block} * {BLOCK_SIZE} + ({row_number} - 1) * {NUM_KEY_BUCKETS} + {bucket})::bigint"


def upsert_query(target: str, source: str, key: str) -> str:
    return f"""
        with source as ({source})
        select *, if({key} in (select {key} from {target}), 'updated', 'inserted') as action from source
        union all by name
        select *, 'kept' as action from {target} anti join source using ({key})
    """


def json_decimal(path: str) -> str:
    text = f"(doc ->> '$.{path}')"
    is_number = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    return f"if({is_number}, try_cast({text} as decimal(10, 4)), null)"


def json_bigint(path: str, document: str = "doc") -> str:
    text = f"({document} ->> '$.{path}')"
    return rf"if(regexp_full_match({text}, '-?(0|[1-9]\d*)'), try_cast({text} as bigint), null)"


def json_text(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', doc ->> '$.{path}', null)"


def field_value(field: Field) -> str:
    if field.type == TEXT:
        return f"if(length({json_text(field.path)}) <= {field.limits[1]}, {json_text(field.path)}, null)"
    if field.type != DECIMAL:
        number = json_bigint(field.path)
        return f"if({number} between {field.limits[0]} and {field.limits[1]}, {number}, null)"
    is_zero = "false"
    if field.path == "wind.gust":
        is_zero = "not json_exists(doc, '$.wind.gust')"
    elif field.parent in ("rain", "snow"):
        is_zero = f"not json_exists(doc, '$.{field.parent}') or (doc -> '$.{field.parent}')::text in ('0', '0.0')"
    return f"if({is_zero}, 0, {json_decimal(field.path)})::decimal(10, 4)"


NOW = f"timestamp '{AS_OF}'"
SERVED_OFFSETS_PREDICATE = "between 2 and 6"

STAGING_SELECT_LIST = ", ".join(STAGING_COLUMNS)
MEASURE_SELECT_LIST = ", ".join(MEASURES)
STAGED_MEASURES = ", ".join(
    f"{f.column} as {m}" for m in MEASURES for f in FIELDS if f.core_column == m
)
DAILY_MEANS = ", ".join(f"{mean(measure)} as {measure}_daily" for measure in MEASURES)
DAILY_SUN_TIMES = ", ".join(f"min({column}) as {column}" for column in SUN_TIMES)

STAGED_CITY_COLUMNS = "city_id, city_name, sys_country as country_code, coord_lon as longitude, coord_lat as latitude, timezone"
STAGED_CONDITION_COLUMNS = """
    weather_id as weather_condition_id,
    weather_description as weather_condition_name,
    weather_main as main_weather_condition_name
"""
STAGED_READING_COLUMNS = f"""
    city_id, weather_id as weather_condition_id, {epoch_to_timestamp("dt")} as datetime_utc, dt as datetime_unix,
    {STAGED_MEASURES},
    {epoch_to_timestamp("sys_sunrise")} as sunrise_datetime_utc, sys_sunrise as sunrise_datetime_unix,
    {epoch_to_timestamp("sys_sunset")} as sunset_datetime_utc, sys_sunset as sunset_datetime_unix
"""

# Readings inner-joined to their city and projected onto the fact schema, plus the city's `utc_offset`.
LOCAL_READINGS = f"""(
    select weather_id, city_id, weather_condition_id, {epoch_to_timestamp("datetime_unix + timezone")} as datetime_local,
           {MEASURE_SELECT_LIST},
           {epoch_to_timestamp("sunrise_datetime_unix + timezone")} as sunrise_datetime_local,
           {epoch_to_timestamp("sunset_datetime_unix + timezone")} as sunset_datetime_local,
           timezone // 3600 as utc_offset
    from dds_weather join dds_cities using (city_id)
)"""

# UTC publish time of a row's local day. Requires the `datetime_local` and `utc_offset` columns.
CLOSING_TIME = """(datetime_local::date + case when utc_offset between 7 and 12 then time '17:15'
                                               when utc_offset between 2 and 6 then time '22:15' end)"""

# Raw response rows plus `doc`: the parsed payload if it is a JSON object, otherwise null.
DOCUMENTS = """(
    select *, case when not json_valid(payload) then null
                   when json_type(payload) = 'OBJECT' then payload::json end as doc
    from api_responses
)"""

# Defines the CTEs `decoded` (raw response rows with staging columns) and `answers` (deduplicated by `response_id`).
WITH_RESPONSES = f"""
    with typed as materialized (
        select *, {", ".join(f"{field_value(f)} as {f.column}" for f in FIELDS)} from {DOCUMENTS}
    ),
    decoded as (
        select *, concat_ws(',', {", ".join(f"if({c} is null, '{c}', null)" for c in STAGING_COLUMNS)}) as faults,
               faults = '' as well_formed
        from typed
    ),
    answers as (select distinct on (response_id) * from decoded)
"""

# The earliest well-formed response for each reading. Requires `WITH_RESPONSES`.
DEDUPLICATED_READINGS = """(
    select * from answers where well_formed
    qualify row_number() over (partition by city_id, dt order by polled_at, response_id) = 1
)"""
