"""Schema definitions for the API responses and all tables.

The library never infers schemas: an entire batch can lack the rain or snow fields, so an inferred
schema would vary between runs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DECIMAL = DecimalType(10, 4)
INT = IntegerType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

BIGINT_RANGE = (-(2**63), 2**63 - 1)
INT_RANGE = (-(2**31), 2**31 - 1)
EPOCH_RANGE = (0, 2**32 - 1)


@dataclass(frozen=True)
class Field:
    """An API response field and its column names in the staging and core layers.

    `limits` holds the inclusive (min, max) bounds on an integer's value or a string's length.
    """

    path: str
    column: str
    core_column: str | None
    type: DataType = DECIMAL
    limits: tuple[int, int] | None = None

    @property
    def parent(self) -> str:
        """The JSON path of the parent object, or an empty string for a top-level field."""
        return self.path.rpartition(".")[0]

    @property
    def key(self) -> str:
        return self.path.rpartition(".")[2]


# Mapping of API JSON paths to warehouse columns, in staging column order.
FIELDS = (
    Field("coord.lon", "coord_lon", "longitude"),
    Field("coord.lat", "coord_lat", "latitude"),
    Field("weather[0].id", "weather_id", "weather_condition_id", BIGINT, BIGINT_RANGE),
    Field(
        "weather[0].main", "weather_main", "main_weather_condition_name", TEXT, (0, 100)
    ),
    Field(
        "weather[0].description",
        "weather_description",
        "weather_condition_name",
        TEXT,
        (0, 500),
    ),
    Field("weather[0].icon", "weather_icon", None, TEXT, (0, 3)),
    Field("main.temp", "main_temp", "temperature"),
    Field("main.feels_like", "main_feels_like", "temperature_feels_like"),
    Field("main.temp_min", "main_temp_min", "temperature_min"),
    Field("main.temp_max", "main_temp_max", "temperature_max"),
    Field("main.pressure", "main_pressure", "pressure"),
    Field("main.humidity", "main_humidity", "humidity"),
    Field("main.sea_level", "main_sea_level", "pressure_sea_level"),
    Field("main.grnd_level", "main_grnd_level", "pressure_ground_level"),
    Field("visibility", "visibility", "visibility"),
    Field("wind.speed", "wind_speed", "wind_speed"),
    Field("wind.deg", "wind_deg", "wind_direction"),
    Field("wind.gust", "wind_gust", "wind_gust"),
    Field("clouds.all", "clouds_all", "cloudiness"),
    Field("rain.1h", "rain_1h", "precipitation_rain"),
    Field("snow.1h", "snow_1h", "precipitation_snow"),
    Field("dt", "dt", "datetime_unix", BIGINT, EPOCH_RANGE),
    Field("sys.country", "sys_country", "country_code", TEXT, (0, 2)),
    Field("sys.sunrise", "sys_sunrise", "sunrise_datetime_unix", BIGINT, EPOCH_RANGE),
    Field("sys.sunset", "sys_sunset", "sunset_datetime_unix", BIGINT, EPOCH_RANGE),
    Field("timezone", "timezone", "timezone", INT, INT_RANGE),
    Field("id", "city_id", "city_id", BIGINT, BIGINT_RANGE),
    Field("name", "city_name", "city_name", TEXT, (0, 100)),
)
STAGING_COLUMNS = tuple(f.column for f in FIELDS)

# Measure columns of a reading, in the order used by the core and mart tables.
MEASURES = (
    "temperature",
    "temperature_feels_like",
    "temperature_min",
    "temperature_max",
    "pressure",
    "pressure_sea_level",
    "pressure_ground_level",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_direction",
    "wind_gust",
    "cloudiness",
    "precipitation_rain",
    "precipitation_snow",
)
DAILY_MEASURES = tuple(f"{measure}_daily" for measure in MEASURES)
SUN_TIMES = ("sunrise_datetime_local", "sunset_datetime_local")

# Sort keys that order responses by arrival.
ARRIVAL_ORDER = ("polled_at", "response_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, plus the constraints that Parquet cannot enforce.

    The stored table is partitioned by the calendar date of the `dated_by` column. Each table in
    `parents` is referenced by a foreign key column with the same name as that parent's primary key.
    """

    name: str
    types: Mapping[str, DataType] = field(repr=False)
    primary_key: str | None = None
    natural_key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = field(default=(), repr=False)
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return [column for column in self.types if column != self.primary_key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


# Inclusive (min, max) bounds by column name, across all tables: length for strings, value for staging epoch columns.
COLUMN_LIMITS = {
    **{f.column: f.limits for f in FIELDS if f.type == TEXT or f.limits == EPOCH_RANGE},
    "country_code": (0, 5),
    "weather_condition_name": (0, 500),
    "main_weather_condition_name": (0, 100),
}

_CITY_COLUMNS = {
    "city_id": BIGINT,
    "city_name": TEXT,
    "country_code": TEXT,
    "longitude": DECIMAL,
    "latitude": DECIMAL,
}
_CONDITION_COLUMNS = {
    "weather_condition_id": BIGINT,
    "weather_condition_name": TEXT,
    "main_weather_condition_name": TEXT,
}
_READING_KEYS = {
    "weather_id": BIGINT,
    "city_id": BIGINT,
    "weather_condition_id": BIGINT,
}

LOCATIONS = Table("locations", {"q": TEXT})
RESPONSES = Table(
    "api_responses",
    {
        "response_id": BIGINT,
        "polled_at": TIMESTAMP_NTZ,
        "q": TEXT,
        "http_status": INT,
        "payload": TEXT,
    },
    dated_by="polled_at",
)
QUARANTINE = Table(
    "stg_quarantine",
    {**RESPONSES.types, "reason": TEXT, "bad_columns": TEXT},
    primary_key="response_id",
    dated_by="polled_at",
)

# `polled_at` and `response_id` are null for batches loaded as flat rows rather than API responses.
STAGING = Table(
    "stg_weather",
    {
        **{f.column: f.type for f in FIELDS},
        "polled_at": TIMESTAMP_NTZ,
        "response_id": BIGINT,
    },
)

# Staging rows rejected by the core load, with the rejection reason.
STAGING_REJECTS = Table(
    "stg_rejects", {**STAGING.types, "reason": TEXT}, dated_by="polled_at"
)
# The first response for each reading, flattened for downstream consumers.
FIRST_RESPONSES = Table(
    "stg_first_answers", STAGING.types, natural_key=("city_id", "dt"), dated_by="dt"
)

CITIES = Table("dds_cities", {**_CITY_COLUMNS, "timezone": INT}, primary_key="city_id")
CONDITIONS = Table(
    "dds_weather_conditions", _CONDITION_COLUMNS, primary_key="weather_condition_id"
)
HISTORY = Table(
    "dds_weather",
    {
        **_READING_KEYS,
        "datetime_utc": TIMESTAMP_NTZ,
        "datetime_unix": BIGINT,
        **dict.fromkeys(MEASURES, DECIMAL),
        "sunrise_datetime_utc": TIMESTAMP_NTZ,
        "sunrise_datetime_unix": BIGINT,
        "sunset_datetime_utc": TIMESTAMP_NTZ,
        "sunset_datetime_unix": BIGINT,
    },
    primary_key="weather_id",
    natural_key=("city_id", "datetime_unix"),
    parents=(CITIES, CONDITIONS),
    dated_by="datetime_unix",
)

DIM_CITY = Table(
    "cdm_dim_city", {**_CITY_COLUMNS, "utc_offset": INT}, primary_key="city_id"
)
DIM_CONDITION = Table(
    "cdm_dim_weather_condition", _CONDITION_COLUMNS, primary_key="weather_condition_id"
)
FACT = Table(
    "cdm_fact_weather",
    {
        **_READING_KEYS,
        "datetime_local": TIMESTAMP_NTZ,
        **dict.fromkeys(MEASURES, DECIMAL),
        **dict.fromkeys(SUN_TIMES, TIMESTAMP_NTZ),
    },
    primary_key="weather_id",
    parents=(DIM_CITY, DIM_CONDITION),
    dated_by="datetime_local",
)
DAILY = Table(
    "cdm_fact_weather_daily",
    {
        "weather_daily_id": BIGINT,
        "city_id": BIGINT,
        "date_local": DATE,
        **dict.fromkeys(DAILY_MEASURES, DECIMAL),
        **dict.fromkeys(SUN_TIMES, TIMESTAMP_NTZ),
    },
    primary_key="weather_daily_id",
    natural_key=("city_id", "date_local"),
    parents=(DIM_CITY,),
    dated_by="date_local",
)

# Readings mart for plain inserts. Unlike the fact table, it keeps `datetime_unix`, which is part of the natural key.
KEYED_READINGS = Table(
    "cdm_readings",
    {**FACT.types, "datetime_unix": BIGINT},
    primary_key=FACT.primary_key,
    natural_key=HISTORY.natural_key,
    parents=FACT.parents,
    dated_by="datetime_unix",
)
# Rows rejected on insert, serialized as JSON, with the rejection reason.
REJECTED_ROWS_LOG = Table(
    "log_refused_rows",
    {
        "table_name": TEXT,
        "row_id": BIGINT,
        "polled_at": TIMESTAMP_NTZ,
        "outcome": TEXT,
        "row": TEXT,
    },
    natural_key=("table_name", "row_id", "outcome"),
    dated_by="polled_at",
)
# Audit log of repairs: every deleted row and the new values of every restated daily aggregate.
REPAIRS_LOG = Table(
    "log_repairs",
    {
        "target": TEXT,
        "row_id": BIGINT,
        "action": TEXT,
        **{name: DAILY.types[name] for name in DAILY.attributes},
    },
    dated_by="date_local",
)

# Listed in dependency order: parent tables before their children.
CORE_TABLES = (CITIES, CONDITIONS, HISTORY)
MART_TABLES = (DIM_CITY, DIM_CONDITION, FACT, DAILY)
AUXILIARY_TABLES = (
    QUARANTINE,
    STAGING_REJECTS,
    FIRST_RESPONSES,
    KEYED_READINGS,
    REJECTED_ROWS_LOG,
    REPAIRS_LOG,
)
WAREHOUSE_TABLES = (STAGING, *CORE_TABLES, *MART_TABLES, *AUXILIARY_TABLES)
