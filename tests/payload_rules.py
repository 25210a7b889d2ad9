"""Pure Python reference implementation of payload validation, used to verify the Spark decoder."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from obsmart.model import DECIMAL, FIELDS, TEXT

MISSING = object()


class JsonNumber(str):
    """A JSON number stored as its original text."""


def parse_json_object(text):
    """Parse `text` as a JSON object, returning None if it is not one."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            text or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def decode(text) -> dict:
    """Decode a payload into its staging column values, `reason` and `bad_columns`."""
    document = parse_json_object(text)
    if document is None:
        return {
            **{f.column: None for f in FIELDS},
            "reason": "not_object" if text else "no_body",
            "bad_columns": None,
        }
    record = {
        field.column: _cast_to_field_type(_extract_field_value(document, field), field)
        for field in FIELDS
    }
    bad_columns = ",".join(column for column, value in record.items() if value is None)
    return {
        **record,
        "reason": "bad_fields" if bad_columns else None,
        "bad_columns": bad_columns or None,
    }


def _extract_field_value(document, field):
    container = document
    if field.parent == "weather[0]":
        conditions = document.get("weather")
        container = (
            conditions[0] if isinstance(conditions, list) and conditions else MISSING
        )
    elif field.parent:
        container = document.get(field.parent, MISSING)
    if field.parent in ("rain", "snow") and (
        container is MISSING
        or isinstance(container, JsonNumber)
        and float(container) == 0
    ):
        return JsonNumber("0")
    value = (
        container.get(field.key, MISSING) if isinstance(container, dict) else MISSING
    )
    return JsonNumber("0") if value is MISSING and field.path == "wind.gust" else value


def _cast_to_field_type(value, field):
    if not isinstance(value, str):
        return None
    if field.type == TEXT:
        return (
            value
            if not isinstance(value, JsonNumber) and len(value) <= field.limits[1]
            else None
        )
    if field.type != DECIMAL:
        is_valid_int = (
            re.fullmatch(r"-?(0|[1-9][0-9]{0,18})", value)
            and field.limits[0] <= int(value) <= field.limits[1]
        )
        return int(value) if is_valid_int else None
    if (
        not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value)
        or abs(float(value)) > 1e7
    ):
        return None
    rounded = Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 1_000_000 else None
