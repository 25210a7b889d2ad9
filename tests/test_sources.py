"""Test the HTTP service and JSON Lines sources. No test opens an external connection."""

import io
import urllib.error
import urllib.request
import uuid
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext

from obsmart.model import LOCATIONS, RESPONSES
from obsmart.plans.ingest import audit_landed_lines
from obsmart.sources.json_lines import write_json_lines, read_json_lines
from obsmart.sources.service import fetch_payloads, create_http_service
from tests.support import (
    POLLED_AT,
    make_response_row,
    to_multiset,
    make_df,
    make_payload,
    make_responses_df,
    values,
)

# Dummy API key and URL for testing.
FAKE_API_KEY = "made-up-key-123"
API_URL = "https://service.invalid/current"


def locations(spark, names):
    return make_df(spark, LOCATIONS, [{"q": name} for name in names])


def test_fetch_requests_each_row_exactly_once_and_continues_after_failures(
    spark, tmp_path
):
    calls_dir = tmp_path / "calls"
    feed_dir = tmp_path / "feed"
    calls_dir.mkdir()

    def fake_service(q, units, access_key):
        (calls_dir / uuid.uuid4().hex).write_text(f"{q} {units} {access_key}")
        if q == "down":
            raise TimeoutError(f"no answer for key {access_key}")
        return {"lost": (404, "not found"), "mute": (None, None)}.get(
            q, (200, f"news of {q}")
        )

    names = ["Ж", "Ж", "down", "lost", "mute"]
    for _ in range(2):
        responses_df = fetch_payloads(
            locations(spark, names),
            fake_service,
            FAKE_API_KEY,
            feed_dir,
            POLLED_AT,
            max_concurrent=2,
        )
        assert to_multiset(
            responses_df, "q", "answered", "http_status", "payload"
        ) == Counter(
            [
                ("Ж", True, 200, "news of Ж"),
                ("Ж", True, 200, "news of Ж"),
                ("down", False, None, None),
                ("lost", True, 404, "not found"),
                ("mute", True, None, None),
            ]
        )
    assert set(to_multiset(responses_df, "polled_at", "units")) == {
        (POLLED_AT, "metric")
    }
    assert sorted(call_file.read_text() for call_file in calls_dir.iterdir()) == sorted(
        f"{q} metric {FAKE_API_KEY}" for q in names
    )
    assert not any(
        FAKE_API_KEY.encode() in path.read_bytes()
        for path in feed_dir.rglob("*")
        if path.is_file()
    )


def test_polls_respect_concurrency_limit_and_assign_unique_ids(spark, tmp_path):
    def fake_service(q, units, access_key):
        return TaskContext.get().partitionId(), q

    locations_df = locations(spark, map(str, range(50))).repartition(8)
    poll_dfs = [
        fetch_payloads(
            locations_df,
            fake_service,
            FAKE_API_KEY,
            tmp_path,
            POLLED_AT.replace(second=s),
            max_concurrent=3,
        )
        for s in (0, 1)
    ]
    assert set(values(poll_dfs[0], "http_status")) == {0, 1, 2}
    earlier_ids, later_ids = [values(poll_df, "response_id") for poll_df in poll_dfs]
    assert len({*earlier_ids, *later_ids}) == 100
    assert max(earlier_ids) < min(later_ids)


def test_http_service_url_encodes_request_and_returns_error_status(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO('{"message":"нет"}'.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert create_http_service(API_URL, 5)("Tel'mar & Co", "metric", FAKE_API_KEY) == (
        404,
        '{"message":"нет"}',
    )
    assert calls == [
        (f"{API_URL}?q=Tel%27mar+%26+Co&units=metric&appid={FAKE_API_KEY}", 5)
    ]


def test_writes_one_line_per_distinct_nonempty_response(spark, tmp_path):
    payloads = ["a\r\nb\n", "a\r\nb\n", "\n", "x\u2028y\x00", "", None]
    rows = [make_response_row(n, payload) for n, payload in enumerate(payloads)] * 2 + [
        make_response_row(9, "z", "2025-06-02 00:00")
    ]
    write_json_lines(make_df(spark, RESPONSES, rows), str(tmp_path))
    first_day = date(2025, 6, 1)
    second_day = date(2025, 6, 2)
    assert to_multiset(
        read_json_lines(spark, str(tmp_path)), "poll_date", "payload"
    ) == Counter(
        [
            (first_day, "a  b "),
            (first_day, "a  b "),
            (first_day, " "),
            (first_day, "x\u2028y\x00"),
            (second_day, "z"),
        ]
    )


def test_write_avoids_one_file_per_task_and_date_partition(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        make_response_row(n, "{}", f"2025-06-0{1 + n % 7} 12:30") for n in range(700)
    ]
    write_json_lines(make_df(spark, RESPONSES, rows * 2).repartition(16), str(tmp_path))
    assert read_json_lines(spark, str(tmp_path)).count() == 700
    assert len(list(tmp_path.glob("*/part-*"))) < 7 + 8


def test_audit_counts_all_lines_and_retains_corrupt_records(spark, tmp_path):
    # The corrupt records are synthetic test data.
    corrupt_payloads = ["<html>", make_payload(dt="soon")]
    valid_payloads = [
        make_payload(dt=5),
        make_payload(dt=5, rain={"1h": 0.00005}),
        make_payload(dt=9, rain=0, snow={"1h": 2}),
    ]
    write_json_lines(
        make_responses_df(spark, corrupt_payloads + valid_payloads),
        str(tmp_path / "landing"),
    )

    report_df = audit_landed_lines(
        spark, str(tmp_path / "landing"), str(tmp_path / "audit")
    )
    assert dict(report_df.dtypes)["rain_sum"] == "decimal(28,4)"
    assert to_multiset(report_df.drop("poll_date")) == Counter(
        [(1, 3, 2, 5, 9, Decimal("0.4201"), 2), (None, 2, 0, None, None, None, None)]
    )
    assert (
        values(
            spark.read.parquet(str(tmp_path / "audit" / "well_formed=false")), "payload"
        )
        == corrupt_payloads
    )


def test_byte_order_mark_is_treated_as_corrupt_even_at_start_of_file(spark, tmp_path):
    write_json_lines(
        make_responses_df(spark, ["\ufeff" + make_payload()]), str(tmp_path / "landing")
    )
    report_df = audit_landed_lines(
        spark, str(tmp_path / "landing"), str(tmp_path / "audit")
    )
    assert to_multiset(report_df, "city_id", "line_count") == Counter([(None, 1)])
