"""Trace one synthetic response with 28 distinct values through every layer, using hard-coded column names."""

from datetime import date, datetime

from obsmart.plans.ingest import load_responses
from obsmart.plans.publish import publish_marts
from tests.support import POLLED_AT, make_responses_df

PAYLOAD = """{
    "coord": {"lon": 1, "lat": 2}, "weather": [{"id": 3, "main": "group", "description": "wording", "icon": "04d"}],
    "main": {"temp": 5, "feels_like": 6, "temp_min": 7, "temp_max": 8, "pressure": 9, "humidity": 10,
             "sea_level": 11, "grnd_level": 12},
    "visibility": 13, "wind": {"speed": 14, "deg": 15, "gust": 16}, "clouds": {"all": 17},
    "rain": {"1h": 18}, "snow": {"1h": 19}, "dt": 1748779200,
    "sys": {"country": "XA", "sunrise": 1748739600, "sunset": 1748797200}, "timezone": 14400, "id": 20, "name": "town"
}"""

# (staging column, core and mart column, expected value)
MEASURES = [
    ("main_temp", "temperature", 5),
    ("main_feels_like", "temperature_feels_like", 6),
    ("main_temp_min", "temperature_min", 7),
    ("main_temp_max", "temperature_max", 8),
    ("main_pressure", "pressure", 9),
    ("main_humidity", "humidity", 10),
    ("main_sea_level", "pressure_sea_level", 11),
    ("main_grnd_level", "pressure_ground_level", 12),
    ("visibility", "visibility", 13),
    ("wind_speed", "wind_speed", 14),
    ("wind_deg", "wind_direction", 15),
    ("wind_gust", "wind_gust", 16),
    ("clouds_all", "cloudiness", 17),
    ("rain_1h", "precipitation_rain", 18),
    ("snow_1h", "precipitation_snow", 19),
]
EXPECTED_CITY = {
    "city_id": 20,
    "city_name": "town",
    "country_code": "XA",
    "longitude": 1,
    "latitude": 2,
}
EXPECTED_CONDITION = {
    "weather_condition_id": 3,
    "weather_condition_name": "wording",
    "main_weather_condition_name": "group",
}
EXPECTED_READING = {"city_id": 20, "weather_condition_id": 3} | {
    name: value for _, name, value in MEASURES
}
EXPECTED_LOCAL_SUN_TIMES = {
    "sunrise_datetime_local": datetime(2025, 6, 1, 5),
    "sunset_datetime_local": datetime(2025, 6, 1, 21),
}

EXPECTED_BY_QUERY = {
    "select * from stg_weather": {
        **{name: value for name, _, value in MEASURES},
        "coord_lon": 1,
        "coord_lat": 2,
        "weather_id": 3,
        "weather_main": "group",
        "weather_description": "wording",
        "weather_icon": "04d",
        "dt": 1748779200,
        "sys_country": "XA",
        "sys_sunrise": 1748739600,
        "sys_sunset": 1748797200,
        "timezone": 14400,
        "city_id": 20,
        "city_name": "town",
        "polled_at": POLLED_AT,
        "response_id": 0,
    },
    "select * from dds_cities": EXPECTED_CITY | {"timezone": 14400},
    "select * from dds_weather_conditions": EXPECTED_CONDITION,
    "select * except (weather_id) from dds_weather": {
        **EXPECTED_READING,
        "datetime_utc": datetime(2025, 6, 1, 12),
        "datetime_unix": 1748779200,
        "sunrise_datetime_utc": datetime(2025, 6, 1, 1),
        "sunrise_datetime_unix": 1748739600,
        "sunset_datetime_utc": datetime(2025, 6, 1, 17),
        "sunset_datetime_unix": 1748797200,
    },
    "select * from cdm_dim_city": EXPECTED_CITY | {"utc_offset": 4},
    "select * from cdm_dim_weather_condition": EXPECTED_CONDITION,
    "select * except (weather_id) from cdm_fact_weather": {
        **EXPECTED_READING,
        **EXPECTED_LOCAL_SUN_TIMES,
        "datetime_local": datetime(2025, 6, 1, 16),
    },
    "select * except (weather_daily_id) from cdm_fact_weather_daily": {
        **{f"{name}_daily": value for _, name, value in MEASURES},
        **EXPECTED_LOCAL_SUN_TIMES,
        "city_id": 20,
        "date_local": date(2025, 6, 1),
    },
}


def test_payload_fields_map_to_expected_columns_in_every_table(spark, warehouse):
    load_responses(warehouse, make_responses_df(spark, [PAYLOAD]), strict=True)
    publish_marts(warehouse, datetime(2025, 6, 1, 22, 15), strict=True)
    warehouse.register_views()
    for query, expected in EXPECTED_BY_QUERY.items():
        assert [row.asDict() for row in spark.sql(query).collect()] == [expected]
