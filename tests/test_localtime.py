"""Tests for UTC offsets, local-day publish windows and publish run assignment."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, unix_seconds

from obsmart.functions import localtime as L
from obsmart.model import CITIES, HISTORY
from obsmart.operators.marts import (
    get_due_readings,
    get_overdue_readings,
    compute_publish_windows,
)
from tests.support import to_multiset, epoch, make_df

AS_OF = datetime(2026, 3, 29, 22, 15)


def make_cities_with_offsets(spark, offsets):
    return make_df(
        spark,
        CITIES,
        [
            {"city_id": city_id, "timezone": offset}
            for city_id, offset in enumerate(offsets)
        ],
    )


def test_offsets_truncate_toward_zero_and_determine_publish_run(spark):
    expected = {
        -12600: (-3, "Etc/GMT+3", None),
        -1800: (0, "Etc/GMT+0", None),
        3600: (1, "Etc/GMT-1", None),
        7200: (2, "Etc/GMT-2", 22),
        23400: (6, "Etc/GMT-6", 22),
        25200: (7, "Etc/GMT-7", 17),
        45900: (12, "Etc/GMT-12", 17),
        46800: (13, "Etc/GMT-13", None),
    }
    windows_df = compute_publish_windows(
        make_cities_with_offsets(spark, expected), AS_OF
    ).orderBy("city_id")
    assert [row[1:4] for row in windows_df.collect()] == list(expected.values())


def test_window_bounds_use_whole_hours_and_epoch_uses_exact_offset(spark):
    half_hour_row, null_offset_row = (
        compute_publish_windows(make_cities_with_offsets(spark, [19800, None]), AS_OF)
        .orderBy("city_id")
        .collect()
    )
    assert half_hour_row[4:] == (
        datetime(2026, 3, 30, 3, 15),
        datetime(2026, 3, 29),
        datetime(2026, 3, 30),
        epoch("2026-03-28 18:30"),
    )
    assert set(null_offset_row[1:]) == {None}


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "America/New_York", "Asia/Kathmandu"]
)
def test_conversions_ignore_session_time_zone_even_in_dst_gap(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    timestamps = [
        "1970-01-01 00:00",
        "2026-03-08 02:30",
        "2026-03-29 02:30",
        "2106-02-07 06:28:15",
    ]
    epoch_col = col("datetime_unix")
    utc_col = L.epoch_to_utc(epoch_col)
    result_df = make_df(
        spark, HISTORY, [{"datetime_unix": epoch(ts)} for ts in timestamps]
    ).select(
        utc_col,
        L.epoch_date(epoch_col),
        L.epoch_seconds(utc_col),
        unix_seconds(L.to_instant(utc_col)),
    )
    assert to_multiset(result_df) == Counter(
        (datetime.fromisoformat(ts), date.fromisoformat(ts[:10]), epoch(ts), epoch(ts))
        for ts in timestamps
    )
