"""Test reports against manually calculated values. All locations and readings are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from obsmart.model import (
    CITIES,
    CONDITIONS,
    DAILY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    HISTORY,
    RESPONSES,
    STAGING,
)
from obsmart.operators import marts, reconcile, reports
from obsmart.operators.forecast import forecast_temperatures
from obsmart.operators.payloads import decode_payloads
from obsmart.operators.resampling import resample_hourly
from obsmart.operators.subtotals import build_condition_cube
from obsmart.plans.transfer import summarize_tables
from obsmart.queries import reports as report_queries
from tests.support import (
    make_response_row,
    assert_matches_sql,
    to_multiset,
    epoch,
    make_df,
    make_payload,
)

DAY = date(2025, 6, 1)


def make_df_from_tuples(spark, table, columns, *rows):
    return make_df(spark, table, [dict(zip(columns, row)) for row in rows])


def make_daily_temperatures_df(spark, *rows):
    columns = (DAILY.primary_key, "city_id", "temperature_daily", "date_local")
    return make_df_from_tuples(spark, DAILY, columns, *((*row, DAY) for row in rows))


def test_cube_includes_all_subtotals_and_distinguishes_null_country_from_total(spark):
    columns = ("city_id", "main_temp", "timezone", "dt", "weather_main")
    common_values = (epoch("2025-06-01 12:00"), "Rain")
    rows = [(1, 1, 0), (1, 2, 0), (1, 9, 43200), (2, -0.0002, 0)]
    readings_df = make_df_from_tuples(
        spark, STAGING, columns, *((*row, *common_values) for row in rows)
    )
    dim_city_df = make_df_from_tuples(
        spark, DIM_CITY, ("city_id", "country_code"), (1, "XA")
    )
    cells = {
        tuple(row[:6]): tuple(row[6:])
        for row in build_condition_cube(readings_df, dim_city_df).collect()
    }

    assert cells[None, None, None, True, True, True] == (4, 2, Decimal("3.0000"), 1)
    assert cells[None, None, None, False, True, True] == (
        1,
        1,
        Decimal("-0.0002"),
        Decimal("-0.0002"),
    )
    assert cells["XA", None, None, False, True, True] == (3, 1, 4, 2)
    assert cells["XA", "Rain", DAY, False, False, False] == (2, 1, Decimal("1.5"), 1)
    assert sum(measures[0] for measures in cells.values()) == 8 * 4


def test_hourly_resampling_interpolates_only_short_gaps(spark):
    readings = [
        ("22:30", 0),
        ("23:30", -0.0001),
        ("23:45", 1),
        ("25:15", 7),
        ("31:15", 13),
        ("38:00", 5),
        ("38:59", 6),
    ]
    midnight, rows = datetime(2025, 6, 1), []
    for time_offset, temperature in [*readings, ("23:45", 99), ("22:30", 99)]:
        observed_at = (
            epoch(str(midnight))
            + 3600 * int(time_offset[:2])
            + 60 * int(time_offset[3:])
        )
        rows.append(
            make_response_row(
                len(rows), make_payload({"main.temp": temperature}, dt=observed_at)
            )
        )
    expected = {23: "-0.0001", 24: "2", 25: "6", 38: "5"} | {
        hour: f"{hour - 19}.75" for hour in range(26, 32)
    }
    actual = to_multiset(
        resample_hourly(decode_payloads(make_df(spark, RESPONSES, rows))),
        "hour_utc",
        "temperature",
    )
    assert actual == Counter(
        (
            midnight + timedelta(hours=hour),
            Decimal(expected[hour]) if hour in expected else None,
        )
        for hour in range(23, 39)
    )


def test_forecast_does_not_leak_current_or_future_readings(spark):
    def get_forecasts_by_city(future_temperature):
        def get_temperature(period):
            return future_temperature if period >= 20 else [5, 12, 20, 11][period % 4]

        rows = [
            (city, 21600 * period, 0, city + get_temperature(period))
            for city in range(9)
            for period in range(24)
        ]
        rows += [
            (99, 21600 * period, 0, get_temperature(period)) for period in (19, 20)
        ]
        readings_df = make_df_from_tuples(
            spark, STAGING, ("city_id", "dt", "timezone", "main_temp"), *rows
        )
        forecast_df = forecast_temperatures(
            readings_df, split=datetime(1970, 1, 5)
        ).filter("period_local = '1970-01-06'")
        return dict(forecast_df.select("city_id", "forecast_temperature").collect())

    baseline = get_forecasts_by_city(0)
    assert baseline == pytest.approx(get_forecasts_by_city(500)) and len(baseline) == 10
    assert baseline[3] == pytest.approx(3 + 5, abs=0.1)


def test_forecast_outperforms_naive_baseline_on_holdout_days(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    forecast_df = report_queries.forecast_temperature(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_temperature"),
        report_queries.FORECAST_PERIODS_SQL,
        data_dir,
    )
    mae_exprs = [
        expr(f"avg(abs({name}_temperature - actual_temperature))")
        for name in ("forecast", "previous")
    ]
    forecast_mae, naive_mae = forecast_df.agg(*mae_exprs).first()
    assert forecast_mae < 0.7 * float(naive_mae)


def test_daily_extremes_use_min_max_and_gust_columns(spark):
    measures = (
        "temperature",
        "temperature_min",
        "temperature_max",
        "wind_speed",
        "wind_gust",
    )
    columns = ("city_id", "datetime_local", *measures)
    noon = datetime(2025, 6, 1, 12)
    fact_df = make_df_from_tuples(
        spark, FACT, columns, (1, noon, 10, 8, 15, 30, 4), (1, noon, 12, 9, 13, 2, 7)
    )
    actual = to_multiset(
        reports.compute_daily_extremes(fact_df),
        "lowest_temperature",
        "highest_temperature",
        "peak_gust",
    )
    assert actual == Counter([(8, 15, 7)])


def test_country_temperatures_deduplicate_by_city_and_day(spark):
    daily_df = make_daily_temperatures_df(
        spark, (1, 1, 10), (2, 1, 99), (3, 2, 15), (4, 3, -4), (5, 4, None)
    )
    dim_city_df = make_df_from_tuples(
        spark, DIM_CITY, ("city_id", "country_code"), (1, "XA"), (2, "XA"), (4, "XA")
    )
    expected = [("XA", DAY, 2, Decimal("12.5"), 10, 15), (None, DAY, 1, -4, -4, -4)]
    assert to_multiset(
        reports.aggregate_country_temperatures(daily_df, dim_city_df)
    ) == Counter(expected)


def test_deviation_uses_only_neighbours_with_same_day_data(spark):
    neighbours_df = spark.createDataFrame(
        [(1, 2), (1, 3), (1, 4), (2, 4)], "city_id long, neighbour_id long"
    )
    deviations_df = reports.compute_neighbour_deviations(
        make_daily_temperatures_df(spark, (1, 1, 10), (2, 2, 11), (3, 3, 14)),
        neighbours_df,
    )
    assert to_multiset(deviations_df) == {
        (1, DAY, 10, 2, Decimal("12.5"), Decimal("-2.5")): 1
    }


def test_dimension_diff_detects_drift_and_upsert_applies_core_rows(spark):
    core_df = make_df_from_tuples(
        spark,
        CONDITIONS,
        CONDITIONS.columns,
        (1, "mist", "Fog"),
        (2, "hail", None),
        (3, "dust", "Air"),
    )
    mart_df = make_df_from_tuples(
        spark,
        DIM_CONDITION,
        CONDITIONS.columns,
        (1, "mist", "Fog"),
        (2, "hail", "Ice"),
        (4, "ash", "Air"),
    )
    expected_drift = [
        (2, "outdated", "main_weather_condition_name"),
        (3, "only_in_core", None),
        (4, "only_in_mart", None),
    ]
    assert to_multiset(
        reconcile.diff_dimensions(core_df, mart_df, CONDITIONS.primary_key)
    ) == Counter(expected_drift)
    assert to_multiset(marts.upsert_dim_condition(mart_df, core_df)) == Counter(
        [(1, "mist", "Fog", "updated"), (2, "hail", None, "updated")]
        + [(3, "dust", "Air", "inserted"), (4, "ash", "Air", "kept")]
    )


def test_backlog_includes_only_closed_days_with_unpublished_readings(spark):
    times = ["05-31 12:00", "06-01 08:00", "06-01 09:00", "06-01 19:59", "06-01 20:00"]
    readings = [(key, 1, epoch(f"2025-{time}")) for key, time in enumerate(times)]
    history_df = make_df_from_tuples(
        spark, HISTORY, (HISTORY.primary_key, *HISTORY.natural_key), *readings
    )
    cities_df = make_df_from_tuples(spark, CITIES, ("city_id", "timezone"), (1, 14400))
    fact_df = make_df_from_tuples(spark, FACT, FACT.columns, (0,), (1,))
    assert to_multiset(
        reconcile.find_publish_backlog(
            history_df, cities_df, fact_df, datetime(2025, 6, 1, 22, 15)
        )
    ) == {(1, DAY, 3, 2): 1}


def test_table_summary_reports_row_counts_and_date_ranges(spark):
    tables = {
        CITIES: make_df_from_tuples(spark, CITIES, ["city_id"], (1,), (2,)),
        HISTORY: make_df_from_tuples(
            spark, HISTORY, ["datetime_unix"], (86399,), (None,), (epoch("2025-06-01"),)
        ),
    }
    expected = [(CITIES.name, 2, None, None), (HISTORY.name, 3, date(1970, 1, 1), DAY)]
    assert to_multiset(summarize_tables(tables.get, tables)) == Counter(expected)
