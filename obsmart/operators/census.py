"""Profile the JSON paths in API responses to detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    md5,
    regexp_replace,
    struct,
    unhex,
)

from obsmart.functions import json_values as J

# Matches keys and punctuation followed by one string or number, anchored at the end of the previous
# match. The text is therefore scanned token by token, and matching stops at the first invalid JSON token.
_SCALAR_VALUE_PATTERN = (
    rf'\G((?:[^"0-9-]++|{J.STRING}{J.WHITESPACE}:)*+)'
    rf'(?:(?=(")){J.STRING}|{J.NUMBER}(?![-+.0-9eE]))'
)

# The parser rejects documents nested deeper than 1,000 levels, which bounds the recursion.
_FLATTEN_JSON_SQL = """
    with recursive walk(shape, long_keys, json_path, value) max recursion level 1002 as (
        select shape, long_keys, cast(null as string), document from {shapes}
        union all
        select shape, long_keys,
               if(child.key is null, concat(json_path, '[]'),
                  concat_ws('.', json_path, coalesce(try_element_at(long_keys, child.key), child.key))),
               child.value
        from walk, lateral variant_explode(walk.value) as child
    )
    select shape.*, json_path, value from walk limit all
"""


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the distinct response count and first and last seen times per `json_path` and `json_type`.

    Every payload that is a single JSON object is included, even if it fails validation. Paths join keys
    with dots and mark array elements with `[]`. Responses are first grouped by shape (the payload with
    its strings and numbers normalized). There are few shapes, and only one document per shape is flattened.
    """
    spark = responses.sparkSession
    J.allow_duplicate_keys(spark)
    shapes = _group_by_shape(responses).select(
        struct("shape_id", "responses", "first_seen", "last_seen").alias("shape"),
        J.long_key_mapping(col("text")).alias("long_keys"),
        J.parse_object(col("text")).alias("document"),
    )
    flattened = spark.sql(_FLATTEN_JSON_SQL, shapes=shapes).filter(
        isnotnull("json_path")
    )
    return (
        flattened.withColumn("json_type", J.json_type(col("value")))
        .drop("value")
        .distinct()
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _group_by_shape(responses: DataFrame) -> DataFrame:
    """Return each shape's `text`, distinct response count, and first and last seen times.

    To keep the shuffle small, each response carries only its shape hash, and each task emits each text once.
    """
    with_shape = responses.select(
        "response_id", "polled_at", _payload_shape(col("payload")).alias("text")
    )
    with_shape = with_shape.withColumn("shape_id", unhex(md5("text")))
    grouping_sets = [["shape_id", "response_id", "polled_at"], ["shape_id", "text"]]
    deduplicated = with_shape.groupingSets(grouping_sets, *with_shape.columns).count()
    return deduplicated.groupBy("shape_id").agg(
        count("response_id").alias("responses"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.max("text").alias("text"),
    )


def _payload_shape(payload: Column) -> Column:
    """Replace string and number values with placeholders. The result is valid JSON if and only if the input is."""
    # For strings, the captured quote wraps the 0. The spaces prevent the 0 from merging with adjacent tokens.
    return regexp_replace(payload, _SCALAR_VALUE_PATTERN, "$1$2 0 $2")
