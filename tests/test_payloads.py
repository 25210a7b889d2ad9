"""Tests for decoding and validating responses. All payloads, valid or malformed, are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsmart.model import FIELDS, RESPONSES, STAGING, STAGING_COLUMNS
from obsmart.operators.payloads import (
    decode_payloads,
    flatten_observations,
    validate_polls,
    get_rejected_responses,
)
from tests import payload_rules
from tests.support import (
    ABSENT,
    RawJson,
    make_response_row,
    to_multiset,
    make_df,
    make_payload,
    make_responses_df,
)

CONDITION_COLUMNS = "weather_id,weather_main,weather_description,weather_icon"

VALID_CASES = {
    "plain": (
        make_payload(),
        {"rain_1h": "0.42", "snow_1h": "0", "wind_gust": "6.1", "city_name": "Tel'mar"},
    ),
    "no gust and no rain": (
        make_payload({"wind.gust": ABSENT}, rain=ABSENT),
        {"wind_gust": "0", "rain_1h": "0"},
    ),
    "snow": (make_payload(snow={"1h": 1.5}), {"snow_1h": "1.5"}),
    "bare zero": (
        make_payload(rain=0, snow=RawJson("0.0")),
        {"rain_1h": "0", "snow_1h": "0"},
    ),
    "tie rounds up": (
        make_payload({"main.temp": RawJson("1.23455")}),
        {"main_temp": "1.2346"},
    ),
    "negative tie rounds down": (
        make_payload({"main.temp": RawJson("-1.23455")}),
        {"main_temp": "-1.2346"},
    ),
    "just under a tie": (
        make_payload({"main.temp": RawJson("1.23454999999999999999")}),
        {"main_temp": "1.2345"},
    ),
    "largest measure": (
        make_payload(visibility=RawJson("999999.99994")),
        {"visibility": "999999.9999"},
    ),
    "exponent": (make_payload(visibility=RawJson("1.5e3")), {"visibility": "1500"}),
    "long, with an exponent": (
        make_payload({"main.temp": RawJson("1.23454999999999999999e0")}),
        {"main_temp": "1.2345"},
    ),
    "largest with an exponent": (
        make_payload(visibility=RawJson("9.99999999949999999999e5")),
        {"visibility": "999999.9999"},
    ),
    "quoted, with an exponent": (
        make_payload(visibility="-123454999999999999999e-20"),
        {"visibility": "-1.2345"},
    ),
    "sixty digits": (
        make_payload({"main.temp": RawJson("1.23454" + "9" * 54)}),
        {"main_temp": "1.2345"},
    ),
    "digits in a name": (
        make_payload(name="1.23454999999999999999e0"),
        {"city_name": "1.23454999999999999999e0"},
    ),
    "vanishing exponent": (
        make_payload(visibility="1e-999999999"),
        {"visibility": "0"},
    ),
    "quoted numbers": (
        make_payload({"main.humidity": "71.5"}, id="5"),
        {"main_humidity": "71.5", "city_id": 5},
    ),
    "largest epoch": (make_payload(dt=2**32 - 1), {"dt": 2**32 - 1}),
    "extreme ids": (
        make_payload({"weather.0.id": -(2**63)}, id=2**63 - 1),
        {"weather_id": -(2**63), "city_id": 2**63 - 1},
    ),
    "length in code points": (make_payload(name="𠮷" * 100), {"city_name": "𠮷" * 100}),
    "escapes": (
        make_payload(name=RawJson(r'"\u0416 \"x\" "')),
        {"city_name": 'Ж "x" '},
    ),
    "name like a number": (make_payload(name="12"), {"city_name": "12"}),
    "name like null": (make_payload(name="null"), {"city_name": "null"}),
    "empty name": (make_payload(name=""), {"city_name": ""}),
    "unknown keys": (
        make_payload(notice="x" * 60_000, station={"age": None}),
        {"city_id": 1},
    ),
    "long unknown keys": (
        make_payload({"k" * 60_000: 1, 'wind."' + "ж" * 50_000: {}}),
        {"city_id": 1},
    ),
    "odd later conditions": (
        make_payload().replace('"10d"}', '"10d"},7,{"id":"x"}'),
        {"weather_id": 500},
    ),
    "repeated key": (make_payload()[:-1] + ',"id":9}', {"city_id": 9}),
    "repeated key after a bad one": ('{"id":"x",' + make_payload()[1:], {"city_id": 1}),
    "white space": (
        " \r\n" + make_payload().replace(",", ",\n\t") + "\n",
        {"city_id": 1},
    ),
}

INVALID_FIELD_CASES = {
    "rain without the hour": (make_payload(rain={"3h": 1}), "rain_1h"),
    "null rain": (make_payload(rain=None), "rain_1h"),
    "quoted zero rain": (make_payload(rain="0"), "rain_1h"),
    "bare nonzero snow": (make_payload(snow=2), "snow_1h"),
    "null gust": (make_payload({"wind.gust": None}), "wind_gust"),
    "wind of the wrong shape": (make_payload(wind="calm"), "wind_speed,wind_deg"),
    "no conditions": (make_payload(weather=[]), CONDITION_COLUMNS),
    "conditions as an object": (make_payload(weather={"id": 1}), CONDITION_COLUMNS),
    "missing fields": (
        make_payload({"main.sea_level": ABSENT}, visibility=ABSENT),
        "main_sea_level,visibility",
    ),
    "overflow by rounding": (
        make_payload(visibility=RawJson("999999.99995")),
        "visibility",
    ),
    "boolean measure": (make_payload(visibility=True), "visibility"),
    "padded quoted number": (make_payload(visibility=" 5"), "visibility"),
    "epoch in milliseconds": (make_payload(dt=1748779200000), "dt"),
    "negative epoch": (make_payload({"sys.sunrise": -1}), "sys_sunrise"),
    "fraction in an id": (make_payload(id=RawJson("5.0")), "city_id"),
    "offset beyond int": (make_payload(timezone=2**31), "timezone"),
    "long country": (make_payload({"sys.country": "XYZ"}), "sys_country"),
    "number for a name": (make_payload(name=12), "city_name"),
    "long number for a name": (
        make_payload(name=RawJson("1.23454999999999999999e0")),
        "city_name",
    ),
    "key in the wrong case": (make_payload(name=ABSENT, Name="x"), "city_name"),
}

NON_OBJECT_PAYLOADS = [
    " ",
    "<html>busy</html>",
    "null",
    f"[{make_payload()}]",
    make_payload()[:-1],
    make_payload() + " x",
    make_payload() + "]",
    make_payload() + "]}",
    make_payload() + make_payload(),
    make_payload() + "," + make_payload(),
    make_payload()[:-1] + ",}",
    make_payload().replace('"id":1,', "'id':1,"),
    make_payload(extra=RawJson("NaN")),
    make_payload(extra=RawJson("01")),
    make_payload({"k" * 60_000: 1}).replace("kkk", "k\nk", 1),
    make_payload(name=RawJson('"a\nb"')),
    "\ufeff" + make_payload(),
]

FIELD_PATHS = sorted(
    {
        path.replace("[0]", ".0")
        for f in FIELDS
        for path in (f.path, f.parent, "weather")
    }
    - {"", "snow.1h"}
)
JSON_TOKENS = [
    *"null true false 0 -0 0.0 -0.0 0e7 7 -7 7.0 7e0 1e6 1e999 0.00005 999999.99995 4294967295 4294967296".split(),
    *"2147483647 -2147483649 9223372036854775808 [] [0] [[]] {} [{}]".split(),
    *'"" "0" "7" "-7.5" "07" "+7" "7." ".5" "7e2" "0e99" "1,000" "７" "NaN" "Infinity" "ab" "true" "[" {"1h":1}'.split(),
]


def decode_to_dicts(spark, payloads) -> list[dict]:
    decoded_df = decode_payloads(make_responses_df(spark, payloads)).orderBy(
        "response_id"
    )
    return [
        row.asDict()
        for row in decoded_df.select(
            *STAGING_COLUMNS, "well_formed", "reason", "bad_columns"
        ).collect()
    ]


def assert_matches_reference_decoder(spark, payloads):
    for payload, actual in zip(payloads, decode_to_dicts(spark, payloads), strict=True):
        assert actual.pop("well_formed") == (actual["reason"] is None), payload
        assert actual == payload_rules.decode(payload), payload


@pytest.fixture(scope="module")
def decoded(spark):
    payloads = [
        None,
        "",
        *NON_OBJECT_PAYLOADS,
        *[
            payload
            for payload, _ in (*VALID_CASES.values(), *INVALID_FIELD_CASES.values())
        ],
    ]
    return dict(zip(payloads, decode_to_dicts(spark, payloads)))


@pytest.mark.parametrize("case", VALID_CASES)
def test_decodes_valid_payloads(decoded, case):
    payload, expected = VALID_CASES[case]
    actual = decoded[payload]
    assert (actual["well_formed"], actual["reason"], actual["bad_columns"]) == (
        True,
        None,
        None,
    )
    for column, value in expected.items():
        assert actual[column] == (
            Decimal(value) if isinstance(actual[column], Decimal) else value
        )


@pytest.mark.parametrize("case", INVALID_FIELD_CASES)
def test_reports_invalid_columns(decoded, case):
    payload, expected_columns = INVALID_FIELD_CASES[case]
    actual = decoded[payload]
    assert (actual["well_formed"], actual["reason"], actual["bad_columns"]) == (
        False,
        "bad_fields",
        expected_columns,
    )


def test_rejects_payloads_that_are_not_a_single_json_object(decoded):
    assert {
        (decoded[payload]["reason"], decoded[payload]["bad_columns"])
        for payload in NON_OBJECT_PAYLOADS
    } == {("not_object", None)}


def test_rejects_objects_exceeding_parser_limits(spark):
    too_deep = make_payload(extra=RawJson("[" * 1000 + "]" * 1000))
    too_long = make_payload(extra=RawJson("7" * 1001))
    assert [row["reason"] for row in decode_to_dicts(spark, [too_deep, too_long])] == [
        "not_object"
    ] * 2


def test_rejects_null_and_empty_payloads_as_no_body(decoded):
    assert [
        (decoded[payload]["well_formed"], decoded[payload]["reason"])
        for payload in (None, "")
    ] == [(False, "no_body")] * 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_tokens_at_every_path_match_reference_decoder(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert_matches_reference_decoder(
        spark,
        [
            make_payload({path: RawJson(token)})
            for path in FIELD_PATHS
            for token in JSON_TOKENS
        ],
    )


def test_truncations_and_character_deletions_match_reference_decoder(spark):
    payload = make_payload()
    prefixes = [payload[:n] for n in range(len(payload))]
    assert_matches_reference_decoder(
        spark, prefixes + [prefix + payload[len(prefix) + 1 :] for prefix in prefixes]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.decimals(-1_000_001, 1_000_001, places=6), min_size=50, max_size=100)
)
def test_decimal_rounding_matches_reference_decoder(spark, numbers):
    assert_matches_reference_decoder(
        spark,
        [
            make_payload({"main.temp": RawJson(f"{n:f}")}, visibility=RawJson(f"{n:e}"))
            for n in numbers
        ],
    )


def test_flattened_and_rejected_responses_are_deduplicated(spark):
    rows = [
        make_response_row(1, make_payload()),
        make_response_row(2, make_payload()),
        make_response_row(3, "{}", http_status=404),
    ] * 2
    decoded_df = decode_payloads(make_df(spark, RESPONSES, rows))

    flattened_df = flatten_observations(decoded_df)
    assert flattened_df.dtypes == [
        (name, data_type.simpleString()) for name, data_type in STAGING.types.items()
    ]
    assert to_multiset(flattened_df, "response_id") == Counter([(1,), (2,)])
    assert to_multiset(
        get_rejected_responses(decoded_df), "response_id", "http_status", "payload"
    ) == Counter([(3, 404, "{}")])


def test_rejected_poll_keeps_last_accepted_poll_in_staging(spark):
    poll_times = [datetime(2025, 6, 1, hour, 30) for hour in range(4)]
    valid_payload = make_payload()
    rows = [
        make_response_row(9, None, poll_times[0]),
        *[
            make_response_row(n, valid_payload, poll_times[1], http_status=500)
            for n in (1, 2, 2)
        ],
        *[
            make_response_row(n, payload, poll_times[2])
            for n, payload in [(3, valid_payload), (8, "{}"), (5, ""), (5, "")]
        ],
        make_response_row(6, valid_payload, poll_times[3]),
    ]
    assert to_multiset(
        validate_polls(decode_payloads(make_df(spark, RESPONSES, rows)))
    ) == Counter(
        [
            (poll_times[0], 1, 1, 9, False, None, 0),
            (poll_times[1], 2, 0, None, True, poll_times[1], 2),
            (poll_times[2], 3, 2, 5, False, poll_times[1], 2),
            (poll_times[3], 1, 0, None, True, poll_times[3], 1),
        ]
    )
