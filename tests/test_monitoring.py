"""Tests for field profiling, sketch-based estimates and archive reports. All payloads are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql.functions import expr

from obsmart.model import LOCATIONS, RESPONSES
from obsmart.operators import archive, sketches
from obsmart.operators.census import profile_fields
from obsmart.operators.payloads import decode_payloads
from obsmart.queries import monitoring
from tests import payload_rules
from tests.support import (
    BASE_PAYLOAD,
    POLLED_AT,
    RawJson,
    make_response_row,
    to_multiset,
    epoch,
    export,
    make_df,
    make_payload,
)


def poll_time_at(hours):
    return POLLED_AT + timedelta(hours=hours)


def decode_response_rows(spark, rows):
    return decode_payloads(make_df(spark, RESPONSES, rows))


def compute_expected_field_profile(rows) -> Counter:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        payload_rules.JsonNumber: "number",
        bool: "boolean",
    }

    def visit(value, path):
        yield path, json_types.get(type(value), "null")
        if isinstance(value, dict):
            for key, member in value.items():
                yield from visit(member, f"{path}.{key}")
        elif isinstance(value, list):
            for element in value:
                yield from visit(element, f"{path}[]")

    poll_times_by_field = {}
    for row in {row["response_id"]: row for row in rows}.values():
        document = payload_rules.parse_json_object(row["payload"]) or {}
        for field in {
            field for key, member in document.items() for field in visit(member, key)
        }:
            poll_times_by_field.setdefault(field, []).append(row["polled_at"])
    return Counter(
        (*field, len(times), min(times), max(times))
        for field, times in poll_times_by_field.items()
    )


def test_field_profile_matches_reference_implementation(spark):
    documents = [
        make_payload(),
        '{"a":[1,"x",null,[true,{"b":[]}],{"b":-1.5e3},{"b":2}],"A":{}}',
        '{"a":{"gone":1},"a":{"kept":"1"},"a.kept":"again"}',
        r'{"":{"":0},"\u0416 \"k\" 12" : "v\\", "text":"{\"no\":1}", "7":"a\":"}',
        '{"deep":' + '[{"k":' * 12 + "false" + "}]" * 12 + "}",
        "{}",
        '[{"a":1}]',
        '"text"',
    ]
    rng = random.Random(1)
    mutated_documents = [
        payload[:n] + inserted + payload[n + num_removed :]
        for payload in documents[1:4]
        for n in range(len(payload) + 1)
        for inserted, num_removed in [
            ("", 1),
            *[(rng.choice('"\\-0.e:,{}[] \nx1'), 0) for _ in range(4)],
        ]
    ]
    rows = [
        make_response_row(n, payload, poll_time_at(n % 5))
        for n, payload in enumerate([*documents, *mutated_documents, "", None])
    ]
    rows += rows[:20]
    assert to_multiset(
        profile_fields(make_df(spark, RESPONSES, rows))
    ) == compute_expected_field_profile(rows)


def test_field_profile_does_not_merge_or_truncate_long_keys(spark):
    long_key = "a" * 60_000
    similar_key = "a" * 59_999 + "\\u0416"
    documents = [
        f'{{"{long_key}":1,"{similar_key}":"x"}}',
        f'{{"{long_key}":null,"b":{{"{similar_key}":[true]}},"{long_key}":{{"c":2}}}}',
    ]
    rows = [
        make_response_row(n, payload, poll_time_at(n))
        for n, payload in enumerate(documents)
    ]
    assert to_multiset(
        profile_fields(make_df(spark, RESPONSES, rows))
    ) == compute_expected_field_profile(rows)


def test_field_profile_ignores_recursion_row_limit_with_many_distinct_schemas(
    spark, setting
):
    setting("spark.sql.cteRecursionRowLimit", "10")
    rows = [make_response_row(n, f'{{"a":{{"key{n}":[{n}]}}}}') for n in range(200)]
    assert to_multiset(
        profile_fields(make_df(spark, RESPONSES, rows))
    ) == compute_expected_field_profile(rows)


def test_merged_batch_sketches_estimate_distinct_counts_within_tolerance(spark):
    def make_batch(day, start, end):
        return spark.range(start, end).selectExpr(
            f"timestamp_ntz'2025-06-0{day} 23:30' as polled_at",
            "id % 20000 as city_id",
            "id div 20000 as dt",
            "id < 300000 as well_formed",
        )

    batches = [
        make_batch(1, 0, 3),
        make_batch(2, 0, 90_000),
        make_batch(2, 50_000, 100_000),
        make_batch(4, 60_000, 400_000),
    ]
    sketches_df = sketches.build_daily_sketches(batches[0])
    for batch_df in batches[1:]:
        sketches_df = sketches_df.union(sketches.build_daily_sketches(batch_df))

    exact_counts = {
        date(2025, 6, 1): (3, 3, 3, 3),
        date(2025, 6, 2): (140_000, 100_000, 20_000, 100_000),
        date(2025, 6, 4): (240_000, 240_000, 20_000, 300_000),
    }
    estimates = {
        row[0]: row[1:]
        for row in sketches.estimate_distinct_counts(sketches_df).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for day, (landed_rows, *distinct_counts) in exact_counts.items():
        assert estimates[day][0] == landed_rows
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(estimates[day][1:], distinct_counts)
        )


def test_finds_frequent_locations_in_long_tailed_distribution(spark):
    name = """case when id % 3 = 0 then 'hot' when id % 300 in (1, 2, 4) then 'Hot' when id >= 594000 then 'hot '
                   when id < 4400 then 'rare' else string(id) end"""
    df = spark.range(0, 600_000, 1, 70).select(expr(name).alias("q"))
    exact_counts = dict(df.groupBy("q").count().filter("count > 1").collect())

    frequent_locations = {
        row.q: row for row in sketches.find_frequent_locations(df).collect()
    }
    assert (
        {q for q, n in exact_counts.items() if n >= 6000}
        == {"hot", "Hot"}
        <= frequent_locations.keys()
    )
    for q, row in frequent_locations.items():
        assert row.total_rows == 600_000
        assert exact_counts[q] >= 3000
        assert abs(row.rows_estimate - exact_counts[q]) <= 3000


def test_estimates_skip_malformed_responses_and_process_each_export_once(
    spark, tmp_path
):
    first_export = [
        make_response_row(1, make_payload(id=1, dt=11)),
        make_response_row(2, make_payload(id=11, dt=1)),
        make_response_row(3, make_payload(id=5, name=None)),
    ] * 2
    second_export = [
        make_response_row(4, make_payload(id=1, dt=11), poll_time_at(24)),
        make_response_row(5, make_payload(id=1, dt=2), poll_time_at(24)),
    ]
    second_export.append(make_response_row(6, None, poll_time_at(48)))
    for export_id, rows in [(0, first_export), (1, second_export), (0, first_export)]:
        data_dir = export(tmp_path / f"export-{export_id}", RESPONSES, rows)
        estimates_df = monitoring.approx_distinct_readings(
            spark, data_dir, str(tmp_path / "sketches")
        )
    assert to_multiset(estimates_df) == Counter(
        [(date(2025, 6, 1), 4, 2, 2, 2), (date(2025, 6, 2), 2, 2, 1, 3)]
    )


def test_busiest_locations_count_failed_requests_and_duplicate_rows(spark, tmp_path):
    rows = [make_response_row(0, None, q="", http_status=None)] * 10 + [
        make_response_row(n, "{}", q=str(n // 4)) for n in range(1, 991)
    ]
    assert monitoring.approx_busiest_locations(
        spark, export(tmp_path, RESPONSES, rows)
    ).collect() == [("", 10, 1000)]


def test_creates_city_version_on_every_change_including_reverts(spark):
    name_history = [
        (1, 0, "A"),
        (2, 1, "B"),
        (3, 1, "A"),
        (4, 5, "A "),
        (5, 6, None),
        (6, 7, "A"),
        (6, 7, "A"),
    ]
    rows = [
        make_response_row(n, make_payload(name=name), poll_time_at(hours))
        for n, hours, name in name_history
    ] + [make_response_row(7, make_payload(id=2), poll_time_at(3))]
    versions_df = archive.city_versions(decode_response_rows(spark, rows))
    assert to_multiset(
        versions_df,
        "city_id",
        "city_name",
        "version_no",
        "valid_from",
        "valid_to",
        "polls",
    ) == Counter(
        [
            (1, "A", 1, poll_time_at(0), poll_time_at(5), 2),
            (1, "A ", 2, poll_time_at(5), poll_time_at(7), 1),
            (1, "A", 3, poll_time_at(7), None, 1),
            (2, "Tel'mar", 1, poll_time_at(3), None, 1),
        ]
    )


def test_locations_resolve_to_city_of_latest_valid_response(spark):
    rows = [
        make_response_row(9, make_payload(id=1), poll_time_at(0), "moved"),
        make_response_row(1, make_payload(id=2), poll_time_at(1), "moved"),
        make_response_row(1, make_payload(id=2), poll_time_at(1), "moved"),
        make_response_row(2, make_payload(id=3, dt=None), poll_time_at(2), "moved"),
        make_response_row(3, make_payload(id=2), poll_time_at(0), "MOVED"),
        make_response_row(4, make_payload(id=2), poll_time_at(0), "dropped"),
        make_response_row(5, None, poll_time_at(0), "misspelt"),
    ]
    locations_df = make_df(
        spark,
        LOCATIONS,
        [{"q": q} for q in ["moved", "moved", "MOVED", "misspelt", "new"]],
    )
    assert to_multiset(
        archive.resolve_locations(locations_df, decode_response_rows(spark, rows))
    ) == Counter(
        [
            ("moved", 2, 3, 2, 2, 2, 1),
            ("MOVED", 1, 1, 1, 1, 2, 1),
            ("dropped", 0, 1, 1, 1, 2, 2),
            ("misspelt", 1, 1, 0, 0, None, 0),
            ("new", 1, 0, 0, 0, None, 0),
        ]
    )


def test_secondary_conditions_count_once_per_reading_using_first_response(spark):
    def make_multi_condition_payload(dt, *secondary_conditions):
        return make_payload(
            dt=dt, weather=[*BASE_PAYLOAD["weather"], *secondary_conditions]
        )

    ignored_conditions = [
        {"id": 500},
        {"id": RawJson("8.0")},
        {"id": None},
        9,
        [{"id": 9}],
    ]
    rows = [
        make_response_row(
            5,
            make_multi_condition_payload(
                1, {"id": 7}, {"id": "7"}, *ignored_conditions
            ),
        ),
        make_response_row(
            1, make_multi_condition_payload(1, {"id": 6}), poll_time_at(1)
        ),
        make_response_row(
            2,
            make_multi_condition_payload(2, None, {"id": "8"}, {"id": 7}).replace(
                ",", " ,\n"
            ),
        ),
        make_response_row(3, make_multi_condition_payload(3)),
    ]
    assert to_multiset(
        archive.condition_pairs(decode_response_rows(spark, rows * 2))
    ) == Counter([(500, 7, 2, 3), (500, 8, 1, 3)])


def test_corrections_and_delays_are_based_on_first_arrival(spark):
    recent_epoch = epoch("2025-06-01 12:00")
    old_epoch = epoch("2025-05-30 12:30")
    rows = [
        make_response_row(9, make_payload({"main.temp": 1}, dt=recent_epoch)),
        make_response_row(
            1,
            make_payload({"main.temp": 2}, dt=recent_epoch, visibility=5),
            poll_time_at(1),
        ),
        make_response_row(
            2, make_payload({"main.temp": 3}, dt=recent_epoch), poll_time_at(24)
        ),
        make_response_row(3, make_payload(dt=old_epoch)),
    ]
    assert archive.ignored_corrections(decode_response_rows(spark, rows)).collect() == [
        (1, recent_epoch, "temperature", 1, 3, poll_time_at(24))
    ]
    assert archive.arrival_delays(decode_response_rows(spark, rows)).collect() == [
        (date(2025, 6, 1), 2, 1, 1, 2 * 86400)
    ]
