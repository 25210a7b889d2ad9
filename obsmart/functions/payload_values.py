"""Parse a response payload into a struct of validated values.

Decoding dominates the cost of ingestion, so there are two paths. The fast path uses `from_json` with
the declared schema. It is lenient, so its result is used only when that leniency cannot have affected
it. The few remaining payloads are re-parsed as variants, which is exact but several times slower.

Both paths return the same struct: one field per staging column, null if the value is missing or
invalid, plus `faults`, the comma-separated names of those null fields. Decimals are stored as doubles,
which hold ten digits without loss, so a job only has to cast the measures it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    from_json,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from obsmart.functions import json_values as J
from obsmart.model import BIGINT, DECIMAL, FIELDS, TEXT, Field

_DECIMAL_FIELDS = [f for f in FIELDS if f.type == DECIMAL]
_INTEGER_FIELDS = [f for f in FIELDS if f.type not in (DECIMAL, TEXT)]
_TEXT_FIELDS = [f for f in FIELDS if f.type == TEXT]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# `from_json` coerces a non-string value in a string field to its JSON text.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.0-9eE]++)\z)'


def payload_schema() -> StructType:
    """Build the nested schema of a response payload from `FIELDS`."""
    schema = StructType()
    read_types = {DECIMAL: DoubleType(), TEXT: TEXT}
    for parent, fields in groupby(FIELDS, lambda f: f.parent):
        leaf_schema = StructType(
            [StructField(f.key, read_types.get(f.type, BIGINT)) for f in fields]
        )
        if not parent:
            schema = StructType(schema.fields + leaf_schema.fields)
        elif parent == "weather[0]":
            schema.add("weather", ArrayType(leaf_schema))
        else:
            schema.add(parent, leaf_schema)
    return schema


def fast_parse(payload: Column) -> Column:
    """Parse a payload with `from_json`. As in `parse_object`, a checksum element detects trailing content."""
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(lit('{"pair":['), payload, lit(',{"id":'), checksum, lit("}]}"))
    schema = StructType().add("pair", ArrayType(payload_schema())).add("corrupt", TEXT)
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def is_fast_parse_valid(payload_col: str, parsed_col: str) -> Column:
    """Check whether the `fast_parse` result in `parsed_col` guarantees that the payload is well-formed."""
    conditions = [
        f"{parsed_col}.corrupt is null",
        f"get({parsed_col}.pair, 1).id = xxhash64({payload_col})",
        # `from_json` cannot distinguish a JSON null from a missing key.
        f"not contains({payload_col}, 'null')",
        *[_within_limits_sql(_fast_value_sql(parsed_col, f), f) for f in FIELDS],
    ]
    return expr(" and ".join(conditions))


def extract_fast_values(parsed_col: str) -> Column:
    """Extract the values from a `fast_parse` result that has passed `is_fast_parse_valid`."""
    field_exprs = [f"{_fast_value_sql(parsed_col, f)} as {f.column}" for f in FIELDS]
    return expr(f"struct({', '.join(field_exprs)}, '' as faults)")


def extract_exact_values(payload: Column) -> Column:
    """Extract the values from any payload, returning null unless it is one complete JSON object."""

    def extract_values(document: Column) -> Column:
        def convert_fields(
            fields: Sequence[Field], convert: Callable[[Column], Column]
        ) -> Column:
            return transform(
                array(*[_extract_exact_value(document, f) for f in fields]), convert
            )

        values_by_type = struct(
            convert_fields(_DECIMAL_FIELDS, J.as_decimal)
            .cast("array<double>")
            .alias("decimals"),
            _nullify_out_of_range(
                convert_fields(_INTEGER_FIELDS, J.as_bigint), _INTEGER_FIELDS
            ).alias("whole_numbers"),
            _nullify_out_of_range(
                convert_fields(_TEXT_FIELDS, J.as_text), _TEXT_FIELDS, length
            ).alias("texts"),
        )
        return when(
            document.isNotNull(), J.evaluate_once(values_by_type, flatten_values)
        )

    def flatten_values(values_by_type: Column) -> Column:
        fields_by_type = {
            "decimals": _DECIMAL_FIELDS,
            "whole_numbers": _INTEGER_FIELDS,
            "texts": _TEXT_FIELDS,
        }
        values = {
            f: values_by_type[name][i]
            for name, fields in fields_by_type.items()
            for i, f in enumerate(fields)
        }
        faults = concat_ws(",", *[when(values[f].isNull(), f.column) for f in FIELDS])
        return struct(
            *[values[f].alias(f.column) for f in FIELDS], faults.alias("faults")
        )

    return J.evaluate_once(J.parse_object(payload), extract_values)


def _fast_value_sql(parsed_col: str, field: Field) -> str:
    response_sql = f"get({parsed_col}.pair, 0)"
    if field.parent == "weather[0]":
        return f"get({response_sql}.weather, 0).{field.key}"
    if field.path == "wind.gust":
        return f"coalesce({response_sql}.wind.gust, 0d)"
    if field.parent in ("rain", "snow"):
        return f"if({response_sql}.{field.parent} is null, 0d, {response_sql}.{field.parent}.`{field.key}`)"
    return ".".join(
        [response_sql, *[f"`{segment}`" for segment in field.path.split(".")]]
    )


def _within_limits_sql(value_sql: str, field: Field) -> str:
    if field.type == DECIMAL:
        # With this margin from overflow and rounding ties, the double rounds the same way as the original text.
        return f"(abs({value_sql}) < 999999d and abs({value_sql} * 1e4 - rint({value_sql} * 1e4)) < 0.499d)"
    if field.type == TEXT:
        return f"(length({value_sql}) <= {field.limits[1]} and {value_sql} not rlike r'{_MAYBE_NON_STRING_PATTERN}')"
    return f"({value_sql} >= {field.limits[0]} and {value_sql} <= {field.limits[1]})"


def _extract_exact_value(document: Column, field: Field) -> Column:
    if field.parent == "weather[0]":
        return J.json_field(
            J.primary_condition(J.json_field(document, "weather")), field.key
        )
    if field.path == "wind.gust":
        return J.gust_or_zero(J.json_field(document, "wind"))
    if field.parent in ("rain", "snow"):
        return J.precipitation_or_zero(J.json_field(document, field.parent))
    return J.json_field(document, field.path)


def _nullify_out_of_range(
    values: Column,
    fields: Sequence[Field],
    size_func: Callable[[Column], Column] = lambda value: value,
) -> Column:
    limits = array(*[lit(list(f.limits)).cast("array<bigint>") for f in fields])
    return zip_with(
        values,
        limits,
        lambda v, limit: when(size_func(v).between(limit[0], limit[1]), v),
    )
