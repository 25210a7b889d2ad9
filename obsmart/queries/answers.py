"""Queries for inspecting raw API responses at each decoding step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    split,
)

from obsmart.functions import json_values as J
from obsmart.model import FIELDS, RESPONSES, STAGING_COLUMNS
from obsmart.operators.payloads import decode_payloads, flatten_observations
from obsmart.queries import fragments as sql
from obsmart.sources.exports import scan_table

_FIELD_SQL = {
    field.column: f"{sql.field_value(field)} as {field.column}" for field in FIELDS
}


def decoded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw response row with its staging columns and validation result."""
    return decode_payloads(scan_table(spark, data_dir, RESPONSES))


def answer_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each raw response row is well-formed, with the failure reason if it is not."""
    return decoded_answers(spark, data_dir).select(
        "response_id", "http_status", "well_formed", "reason"
    )


ANSWER_VERDICTS_SQL = f"""
    {sql.WITH_RESPONSES}
    select response_id, http_status, well_formed,
           case when coalesce(payload, '') = '' then 'no_body' when doc is null then 'not_object'
                when not well_formed then 'bad_fields' end as reason
    from decoded
"""


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each JSON object's values to the staging schema, rounding decimals and setting invalid values to null."""
    json_objects = decoded_answers(spark, data_dir).filter(
        "well_formed or reason = 'bad_fields'"
    )
    return json_objects.select("response_id", *STAGING_COLUMNS)


TYPED_VALUES_SQL = f"{sql.WITH_RESPONSES} select response_id, {sql.STAGING_SELECT_LIST} from decoded where doc is not null"


def flat_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staging row per distinct well-formed response."""
    return flatten_observations(decoded_answers(spark, data_dir))


FLAT_OBSERVATIONS_SQL = f"""
    {sql.WITH_RESPONSES} select {sql.STAGING_SELECT_LIST}, polled_at, response_id from answers where well_formed
"""


def field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct responses with a missing or invalid value per staging column, with the lowest response ID."""
    field_errors = decoded_answers(spark, data_dir).select(
        "response_id", explode(split("bad_columns", ",")).alias("staging_column")
    )
    return field_errors.groupBy("staging_column").agg(
        count_distinct("response_id").alias("answers"),
        F.min("response_id").alias("first_response_id"),
    )


FIELD_FAULTS_SQL = f"""
    {sql.WITH_RESPONSES}
    select staging_column, count(*) as answers, min(response_id) as first_response_id
    from (select response_id, unnest(split(faults, ',')) as staging_column
          from answers where doc is not null and not well_formed)
    group by all
"""


def service_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the code, message and country from each JSON object, including error responses."""
    return _parse_json_objects(spark, data_dir).select(
        "response_id",
        J.as_bigint(_extract_field("cod")).alias("code"),
        J.as_text(_extract_field("message")).alias("message"),
        J.as_text(_extract_field("sys.country")).alias("country"),
    )


SERVICE_MESSAGES_SQL = f"""
    select response_id, {sql.json_bigint("cod")} as code, {sql.json_text("message")} as message,
           {sql.json_text("sys.country")} as country
    from {sql.DOCUMENTS} where doc is not null
"""


def primary_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weather condition from each JSON object, or null if there is none."""
    condition = J.primary_condition(_extract_field("weather"))
    return _parse_json_objects(spark, data_dir).select(
        "response_id",
        J.as_bigint(J.json_field(condition, "id")).alias("condition_id"),
        J.as_text(J.json_field(condition, "description")).alias("description"),
    )


PRIMARY_CONDITIONS_SQL = f"""
    select response_id, {sql.json_bigint("weather[0].id")} as condition_id,
           {sql.json_text("weather[0].description")} as description
    from {sql.DOCUMENTS} where doc is not null
"""


def gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the gust speed from each JSON object: 0 if missing, null if invalid."""
    gust = J.as_decimal(J.gust_or_zero(_extract_field("wind")))
    return _parse_json_objects(spark, data_dir).select(
        "response_id", gust.alias("wind_gust")
    )


GUSTS_SQL = f"select response_id, {_FIELD_SQL['wind_gust']} from {sql.DOCUMENTS} where doc is not null"


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last hour's rain and snow from each JSON object: 0 if missing, null if invalid."""
    amounts = [
        J.as_decimal(J.precipitation_or_zero(_extract_field(kind))).alias(f"{kind}_1h")
        for kind in ("rain", "snow")
    ]
    return _parse_json_objects(spark, data_dir).select("response_id", *amounts)


PRECIPITATION_SQL = f"""
    select response_id, {_FIELD_SQL["rain_1h"]}, {_FIELD_SQL["snow_1h"]} from {sql.DOCUMENTS} where doc is not null
"""


def _parse_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    J.allow_duplicate_keys(spark)
    object_or_empty = array_compact(array(J.parse_object(col("payload"))))
    responses = scan_table(spark, data_dir, RESPONSES)
    return responses.select("response_id", explode(object_or_empty).alias("document"))


def _extract_field(path: str) -> Column:
    return J.json_field(col("document"), path)
