"""Tests for sensor fault detection and reports, using synthetic readings."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from obsmart.model import DAILY, FACT, HISTORY
from obsmart.operators import reconcile, reports, series
from obsmart.queries import quality
from tests.support import assert_matches_sql, to_multiset, epoch, export, make_df

START = datetime(2025, 6, 1)


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def make_temperature_history(spark, temperatures: dict[int, float | None]):
    """Build a history DataFrame for one city from temperatures keyed by hours since `START`."""
    start_epoch = epoch(str(START))
    rows = [
        {
            "weather_id": hour,
            "city_id": 1,
            "datetime_unix": start_epoch + hour * 3600,
            "temperature": temperature,
        }
        for hour, temperature in temperatures.items()
    ]
    return make_df(spark, HISTORY, rows)


def test_detects_gaps_spanning_multiple_days(spark):
    gaps_df = series.find_reading_gaps(
        make_temperature_history(spark, dict.fromkeys([0, 4, 9, 10, 100, 101]))
    )
    assert to_multiset(gaps_df) == Counter(
        [
            (1, hours_after_start(4), hours_after_start(9), 5 * 3600),
            (1, hours_after_start(10), hours_after_start(100), 90 * 3600),
        ]
    )


def test_spike_requires_previous_and_next_readings_close_in_time(spark):
    temperatures = {
        0: 40,
        1: 5,
        22: 5,
        23: 20,
        24: None,
        25: 6,
        26: 30,
        27: 31,
        28: 0,
        40: 30,
    }
    spikes_df = series.find_temperature_spikes(
        make_temperature_history(spark, temperatures)
    )
    assert to_multiset(spikes_df) == Counter(
        [(1, hours_after_start(23), 5, 20, 6), (1, hours_after_start(25), 20, 6, 30)]
    )


def test_stuck_run_spans_day_boundaries_and_ends_on_value_change(spark):
    temperatures = {
        **dict.fromkeys(range(20, 52), 7),
        52: 8,
        **dict.fromkeys(range(53, 58), 7),
    }
    assert series.find_stuck_thermometers(
        make_temperature_history(spark, temperatures)
    ).collect() == [(1, hours_after_start(20), hours_after_start(51), 7, 32)]


@pytest.mark.parametrize(
    "query, statement",
    [
        (quality.reading_gaps, quality.READING_GAPS_SQL),
        (quality.temperature_spikes, quality.TEMPERATURE_SPIKES_SQL),
        (quality.stuck_thermometers, quality.STUCK_THERMOMETERS_SQL),
    ],
    ids=["gaps", "spikes", "stuck"],
)
def test_partitioning_by_day_matches_single_window_over_full_series(
    spark, tmp_path, query, statement
):
    rng = random.Random(7)
    rows = [
        {
            "weather_id": key,
            "city_id": rng.choice([1, 1, 1, 1, 2, 2, 3, None, rng.randrange(40)]),
            "datetime_unix": rng.randrange(-100, 900) * 3600 if key % 50 else None,
            "temperature": rng.choice([5, 5, 5, 5, 5, 20, -5, None]),
        }
        for key in range(3000)
    ]
    data_dir = export(tmp_path, HISTORY, rows)
    result_df = query(spark, data_dir)
    assert result_df.count() > 20
    assert_matches_sql(result_df, statement, data_dir)


def test_prevailing_wind_is_a_circular_mean(spark):
    directions_by_city = {1: [350, 10], 2: [90, 270], 3: [260, 280, None], 4: [None]}
    rows = [
        {"city_id": city_id, "datetime_local": START, "wind_direction": direction}
        for city_id, directions in directions_by_city.items()
        for direction in directions
    ]
    extremes_df = reports.compute_daily_extremes(make_df(spark, FACT, rows))
    assert dict(
        extremes_df.select("city_id", "prevailing_wind_direction").collect()
    ) == {1: 0, 2: None, 3: 270, 4: None}


def test_anomaly_baseline_uses_calendar_days_and_requires_min_days(spark):
    temperatures = {1: 10, 2: 20, 4: 45, 9: 0}
    rows = [
        {
            "weather_daily_id": day,
            "city_id": 1,
            "date_local": date(2025, 6, day),
            "temperature_daily": temperature,
        }
        for day, temperature in temperatures.items()
    ]
    anomalies_df = reports.compute_temperature_anomalies(
        make_df(spark, DAILY, rows), days=3, min_days=2
    ).orderBy("date_local")
    assert anomalies_df.select("baseline_days", "anomaly").collect() == [
        (0, None),
        (1, None),
        (2, 30),
        (0, None),
    ]


def test_summary_is_stale_only_if_late_readings_change_it(spark):
    readings = [(1, 10), (1, 20), (2, 10), (3, 10)]
    fact_df = make_df(
        spark,
        FACT,
        [
            {"city_id": c, "datetime_local": START, "temperature": t}
            for c, t in readings
        ],
    )
    daily_rows = [
        {
            "weather_daily_id": city_id,
            "city_id": city_id,
            "date_local": START.date(),
            "temperature_daily": temperature,
        }
        for city_id, temperature in [(1, 10), (2, 10), (3, None), (4, 10)]
    ]
    stale_df = reconcile.find_stale_summaries(
        fact_df, make_df(spark, DAILY, daily_rows)
    )
    assert to_multiset(
        stale_df, "city_id", "fresh_temperature", "stale_columns"
    ) == Counter([(1, 15, "temperature_daily"), (3, 10, "temperature_daily")])
