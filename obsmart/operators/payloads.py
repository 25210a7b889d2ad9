"""Parse raw responses into typed staging rows and validate each response.

A response is well-formed if its payload is one complete JSON object in which every declared field
has a valid value. Numbers may be quoted. Only gust, rain and snow are optional, defaulting to 0;
a JSON null is never treated as an absent field. The HTTP status is ignored.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode_outer,
    last,
    when,
    zeroifnull,
)

from obsmart.functions.json_values import allow_duplicate_keys
from obsmart.functions.payload_values import (
    extract_exact_values,
    is_fast_parse_valid,
    fast_parse,
    extract_fast_values,
)
from obsmart.model import ARRIVAL_ORDER, FIELDS, FIRST_RESPONSES, QUARANTINE, STAGING
from obsmart.operators.relational import (
    deduplicate_sparse,
    first_per_key,
    join_dimension,
)
from obsmart.operators.sizing import is_large

_DECODED_COLUMNS = (
    *[
        f"cast(_answer.{f.column} as {f.type.simpleString()}) as {f.column}"
        for f in FIELDS
    ],
    "_answer.faults <=> '' as well_formed",
    """case when coalesce(payload, '') = '' then 'no_body'
            when _answer.faults is null then 'not_object'
            when _answer.faults != '' then 'bad_fields' end as reason""",
    "nullif(_answer.faults, '') as bad_columns",
)


def decode_payloads(responses_df: DataFrame) -> DataFrame:
    """Parse `payload` and add the staging and validation columns. Never fails on a malformed payload.

    A staging column is null if its value is missing or invalid. The validation columns are `well_formed`,
    a `reason` for malformed rows (`no_body`, `not_object` or `bad_fields`), and the comma-separated
    `bad_columns` for invalid fields. Supports streaming DataFrames.
    """
    allow_duplicate_keys(responses_df.sparkSession)
    parsed, values = _build_parse_tiers()
    return (
        responses_df.withColumn("_parsed", parsed)
        .withColumn("_values", array(values))
        # The generator blocks predicate pushdown. Otherwise each filter would parse the payload again.
        .withColumn("_answer", explode_outer("_values"))
        .selectExpr(
            *[f"`{column}`" for column in responses_df.columns], *_DECODED_COLUMNS
        )
    )


def flatten_observations(decoded_df: DataFrame, is_cached: bool = False) -> DataFrame:
    """Return one staging row per distinct well-formed response.

    Cached input is cheap to rescan, so if it is large, only rows whose id may be duplicated are shuffled.
    """
    valid_df = decoded_df.filter("well_formed").select(STAGING.columns)
    return (
        deduplicate_sparse(valid_df, "response_id")
        if is_cached and is_large(valid_df)
        else valid_df.distinct()
    )


def deduplicate_readings(decoded_df: DataFrame) -> DataFrame:
    """Return one staging row per reading, keeping the first well-formed response for each city and time."""
    return first_per_key(
        decoded_df.filter("well_formed").select(STAGING.columns),
        FIRST_RESPONSES.natural_key,
        ARRIVAL_ORDER,
    )


def get_rejected_responses(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct malformed responses, with their raw payloads and rejection reasons."""
    return decoded_df.filter("not well_formed").select(QUARANTINE.columns).distinct()


def filter_valid_polls(decoded_df: DataFrame) -> DataFrame:
    """Keep responses from polls in which every response is well-formed."""
    polls_df = decoded_df.groupBy("polled_at").agg(
        bool_and("well_formed").alias("clean")
    )
    return join_dimension(
        decoded_df,
        polls_df.filter("clean").select("polled_at"),
        "polled_at",
        spread_by="response_id",
    )


def validate_polls(decoded_df: DataFrame) -> DataFrame:
    """Accept or reject each poll as a whole, and report which poll is in staging afterwards.

    A poll is accepted only if all of its responses are well-formed, in which case it overwrites staging.
    """
    malformed_id = when(~col("well_formed"), col("response_id"))
    polls_df = (
        decoded_df.select("polled_at", "response_id", "well_formed")
        .distinct()
        .groupBy("polled_at")
        .agg(
            count("*").alias("responses"),
            count(malformed_id).alias("malformed"),
            F.min(malformed_id).alias("first_malformed_id"),
        )
        .withColumn("accepted", col("malformed") == 0)
    )

    def last_accepted(column: str) -> Column:
        # The unpartitioned window sees only one row per poll, regardless of the number of responses.
        running_window = Window.orderBy("polled_at").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return last(when(col("accepted"), col(column)), ignorenulls=True).over(
            running_window
        )

    return polls_df.withColumns(
        {
            "staged_poll": last_accepted("polled_at"),
            "staged_rows": zeroifnull(last_accepted("responses")),
        }
    )


@cache
def _build_parse_tiers() -> tuple[Column, Column]:
    payload = col("payload")
    values = when(
        is_fast_parse_valid("payload", "_parsed"), extract_fast_values("_parsed")
    ).otherwise(extract_exact_values(payload))
    return fast_parse(payload), values
