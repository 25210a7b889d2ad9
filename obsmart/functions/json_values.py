"""Strict accessors for JSON values stored as `variant`.

A variant preserves distinctions that `from_json` loses: a missing key is SQL null while a JSON null
is a value, and `5`, `5.0` and `"5"` remain distinct. The `as_...` functions return null instead of
raising when a value cannot be converted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    create_map,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from obsmart.model import DECIMAL

# Tokens of the JSON grammar (RFC 8259), as Java regular expressions.
WHITESPACE = r"[ \t\r\n]*+"
INTEGER = r"-?+(?!0[0-9])[0-9]++"
NUMBER = INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# Spark's parser rejects documents with a longer key, so such keys are replaced with a placeholder.
_MAX_KEY_LENGTH = 50_000
_LONG_KEY_PATTERN = rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"|{STRING}(?!{WHITESPACE}:))*+)({STRING})'

# The parser may also read a number as a double, which preserves only 15 digits. Longer numbers are
# parsed as strings, wrapped in an object with this single key.
_NUMBER_KEY = "(exact number 6f1d0c9a52b7)"
_LONG_NUMBER = r"-?+(?=[0-9.]{16})(?=[0.]*+[1-9])"
_LONG_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{STRING}|{INTEGER}(?![.eE])|(?!{_LONG_NUMBER}){NUMBER})*+)({NUMBER})'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def parse_object(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text
    is parsed as the first element of an array whose second element must equal the text's checksum.
    """
    checksum = xxhash64(text)
    with_quoted_numbers = regexp_replace(
        text, _LONG_NUMBER_PATTERN, f'$1{{"{_NUMBER_KEY}":"$2"}}'
    )
    sanitized = evaluate_once(
        when(text.rlike("[0-9.]{16}"), with_quoted_numbers).otherwise(text),
        _replace_long_keys,
    )
    wrapped = concat(lit("["), sanitized, lit(","), checksum.cast("string"), lit("]"))

    def verify_and_unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == checksum, json_field(pair, "[0]")
        )

    starts_with_brace = text.rlike(rf"\A{WHITESPACE}\{{")
    return when(
        starts_with_brace, evaluate_once(try_parse_json(wrapped), verify_and_unwrap)
    )


def long_key_mapping(text: Column) -> Column:
    """Map the placeholders that `parse_object` uses for oversized keys to the original keys.

    Returns null in the common case where the text is too short to contain such a key.
    """
    quoted_keys = regexp_extract_all(text, lit(_LONG_KEY_PATTERN), 2)
    keys = array_distinct(array_compact(transform(quoted_keys, _unescape_string)))
    return when(
        _exceeds_max_key_length(text),
        map_from_entries(
            transform(keys, lambda key: struct(_key_placeholder(key), key))
        ),
    )


def json_field(value: Column, path: str) -> Column:
    """Return the variant at a path such as `main.temp`, or null if a segment is missing or has the wrong type."""
    return try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", "variant"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: `object`, `array`, `string`, `number`, `boolean` or `null`."""
    type_names = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_by_first_char = create_map(
        *[lit(item) for pair in type_names.items() for item in pair]
    )
    type_name = try_element_at(type_by_first_char, substring(to_json(value), 1, 1))
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def primary_condition(conditions: Column) -> Column:
    """Return the first weather condition in a response, which is the one the warehouse stores."""
    return json_field(conditions, "[0]")


def gust_or_zero(wind: Column) -> Column:
    """Return the gust speed, defaulting to 0 because the service omits the key when there are no gusts."""
    return coalesce(json_field(wind, "gust"), _zero_variant())


def precipitation_or_zero(precipitation: Column) -> Column:
    """Return the last hour's amount from a `rain` or `snow` value, or 0 if the value is missing or a scalar 0."""
    is_missing_or_zero = precipitation.isNull() | to_json(precipitation).isin(
        "0", "0.0", "-0.0"
    )
    return when(is_missing_or_zero, _zero_variant()).otherwise(
        json_field(precipitation, "1h")
    )


def as_decimal(value: Column) -> Column:
    """Convert a number or numeric string to the warehouse's four-place decimal, rounding half away from zero."""

    def cast_to_decimal(text: Column) -> Column:
        # A direct decimal cast would expand 1e-999999999 digit by digit and overflow on 0e99.
        return (
            when(~text.rlike(rf"\A{NUMBER}\z"), None)
            .when(
                text.rlike(r"[eE][+-]?0*+[0-9]{6}|\A[-0.]++[eE]"),
                text.try_cast("double").try_cast(DECIMAL),
            )
            .otherwise(text.try_cast(DECIMAL))
        )

    long_number = try_variant_get(value, f'$["{_NUMBER_KEY}"]', "string")
    return evaluate_once(
        coalesce(long_number, value.try_cast("string")), cast_to_decimal
    )


def as_bigint(value: Column) -> Column:
    """Convert a number or numeric string to a bigint, provided it has no fraction or exponent."""
    digits = regexp_extract(value.try_cast("string"), rf"\A{INTEGER}\z", 0)
    return when(
        schema_of_variant(value).isin("BIGINT", "STRING"), digits.try_cast("bigint")
    )


def as_text(value: Column) -> Column:
    """Return the unescaped value of a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _replace_long_keys(text: Column) -> Column:
    def replace_key(prefix: Column, key: Column) -> Column:
        return concat(
            prefix, lit('"'), _key_placeholder(_unescape_string(key)), lit('"')
        )

    parts = [
        regexp_extract_all(text, lit(_LONG_KEY_PATTERN), group) for group in (1, 2)
    ]
    suffix = regexp_replace(text, _LONG_KEY_PATTERN, "")
    return when(
        _exceeds_max_key_length(text),
        concat(array_join(zip_with(*parts, replace_key), ""), suffix),
    ).otherwise(text)


def _exceeds_max_key_length(text: Column) -> Column:
    return octet_length(text) > _MAX_KEY_LENGTH


def _key_placeholder(key: Column) -> Column:
    return sha2(key, 256)


def _unescape_string(quoted: Column) -> Column:
    return try_parse_json(quoted).cast("string")


def _zero_variant() -> Column:
    return lit(0).cast("variant")
