"""Helpers for building test data and comparing results. All locations and observations are synthetic."""

import copy
import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from obsmart.model import DECIMAL, RESPONSES

ABSENT = object()
POLLED_AT = datetime(2025, 6, 1, 12, 30)

BASE_PAYLOAD = {
    "coord": {"lon": 41.25, "lat": 50.5},
    "weather": [
        {"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}
    ],
    "main": {
        "temp": 18.25,
        "feels_like": 17.9,
        "temp_min": 17.0,
        "temp_max": 19.5,
        "pressure": 1012,
        "humidity": 71,
        "sea_level": 1013,
        "grnd_level": 1001,
    },
    "visibility": 10000,
    "wind": {"speed": 3.4, "deg": 350, "gust": 6.1},
    "clouds": {"all": 75},
    "rain": {"1h": 0.42},
    "dt": 1748779200,
    "sys": {"country": "XA", "sunrise": 1748738640, "sunset": 1748797200},
    "timezone": 14400,
    "id": 1,
    "name": "Tel'mar",
}


class RawJson(str):
    """JSON text that is inserted into a payload verbatim."""


def make_payload(overrides=None, **top_level_overrides) -> str:
    """A well-formed payload with the values at some paths, such as `weather.0.id`, changed or `ABSENT`."""
    document = copy.deepcopy(BASE_PAYLOAD)
    for path, value in {**(overrides or {}), **top_level_overrides}.items():
        *parents, key = [
            int(segment) if segment.isdigit() else segment
            for segment in path.split(".")
        ]
        container = document
        for segment in parents:
            container = container[segment]
        if value is ABSENT:
            container.pop(key, None)
        else:
            container[key] = value
    return _to_json(document)


def _to_json(value) -> str:
    if isinstance(value, RawJson):
        return value
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_to_json(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def epoch(text: str) -> int:
    return (datetime.fromisoformat(text) - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_arrow_table(table, rows) -> pa.Table:
    """Build an Arrow table from dict rows using the schema of `table`. Omitted columns are null."""

    def cast_decimals(row):
        return {
            k: Decimal(str(v)) if table.types[k] == DECIMAL and v is not None else v
            for k, v in row.items()
        }

    return pa.Table.from_pylist(
        [cast_decimals(row) for row in rows], to_arrow_schema(table.schema)
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def export(data_dir: Path, table, rows) -> str:
    """Write rows to `data_dir` as a Parquet table export and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def make_response_row(
    response_id, text, polled_at=POLLED_AT, q="Tel'mar", http_status=200
) -> dict:
    polled_at = (
        datetime.fromisoformat(polled_at) if isinstance(polled_at, str) else polled_at
    )
    return {
        "response_id": response_id,
        "polled_at": polled_at,
        "q": q,
        "http_status": http_status,
        "payload": text,
    }


def make_responses_df(spark, payloads, first_id=0):
    """Build a responses DataFrame for a single poll, with one row per payload."""
    return make_df(
        spark,
        RESPONSES,
        [make_response_row(first_id + n, text) for n, text in enumerate(payloads)],
    )


def to_multiset(df, *columns) -> Counter:
    """Collect a DataFrame, or the given columns, into a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df, column) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql: str, data_dir) -> None:
    columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = to_multiset(df)
    expected = Counter(expected_rows)
    assert (
        not actual - expected
    ), f"unexpected rows such as {next(iter(actual - expected))}"
    assert (
        not expected - actual
    ), f"missing rows such as {next(iter(expected - actual))}"
