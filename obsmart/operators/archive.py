"""Queries over archived API responses that recover information the loads overwrite or drop.

Every function expects responses in the format returned by `decode_payloads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from obsmart.functions import json_values as J
from obsmart.functions.localtime import DAY, HOUR, epoch_seconds, local_date
from obsmart.model import ARRIVAL_ORDER, CITIES, MEASURES
from obsmart.operators.core import select_core_columns
from obsmart.operators.relational import first_per_key, join_dimension
from obsmart.sources.scratch import materialize


def city_versions(decoded: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each city's attributes, with validity ranges based on poll time.

    Responses are first deduplicated by city and poll, keeping the highest response id. The window
    functions therefore see one row per city and poll, however often a city was requested.
    """
    city_rows = select_core_columns(
        decoded.filter("well_formed"), CITIES.columns, *ARRIVAL_ORDER
    )
    latest_per_poll = first_per_key(
        city_rows, ["city_id", "polled_at"], [desc("response_id")]
    )

    city_window = Window.partitionBy("city_id").orderBy("polled_at")
    attributes = struct(*CITIES.attributes)
    versions = (
        latest_per_poll.withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(city_window))
        )
        .withColumn("version_no", count_if("changed").over(city_window).cast("int"))
        .groupBy(*CITIES.columns, "version_no")
        .agg(F.min("polled_at").alias("valid_from"), count("*").alias("polls"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("city_id").orderBy("version_no")
    )
    return versions.select(
        *CITIES.columns, "version_no", "valid_from", valid_to.alias("valid_to"), "polls"
    )


def resolve_locations(locations: DataFrame, decoded: DataFrame) -> DataFrame:
    """Summarize the response counts and resolved cities for each listed or polled location name.

    `other_listed_names` counts the other listed names that currently resolve to the same city.
    """
    city_id = when(col("well_formed"), col("city_id")).alias("city_id")
    counts_by_name_and_city = (
        decoded.select("q", city_id, *ARRIVAL_ORDER)
        .distinct()
        .groupBy("q", "city_id")
        .agg(
            count("*").alias("answers"), F.max(struct(*ARRIVAL_ORDER)).alias("arrival")
        )
    )
    is_resolved = isnotnull("city_id")
    name_stats = materialize(
        counts_by_name_and_city.unionByName(
            locations.select("q", lit(True).alias("listed")), allowMissingColumns=True
        )
        .groupBy("q")
        .agg(
            count("listed").alias("times_listed"),
            zeroifnull(F.sum("answers")).alias("responses"),
            zeroifnull(F.sum(when(is_resolved, col("answers")))).alias("well_formed"),
            count("city_id").alias("cities"),
            max_by("city_id", when(is_resolved, col("arrival"))).alias(
                "current_city_id"
            ),
        ),
        "location-names",
    )

    is_listed = (col("times_listed") > 0) & isnotnull("current_city_id")
    listed_per_city = (
        name_stats.filter(is_listed)
        .groupBy("current_city_id")
        .agg(count("*").alias("listed_names"))
    )
    other_name_count = zeroifnull("listed_names") - is_listed.cast("bigint")
    joined = join_dimension(
        name_stats, listed_per_city, "current_city_id", spread_by="q", how="left"
    )
    return joined.select(
        *name_stats.columns, other_name_count.alias("other_listed_names")
    )


def condition_pairs(decoded: DataFrame) -> DataFrame:
    """Count the readings for each pair of primary and secondary weather conditions.

    Only the first response per reading is used. `primary_readings` is the total for that primary condition.
    """
    payload = col("payload")
    conditions = try_variant_get(J.parse_object(payload), "$.weather", "array<variant>")
    condition_ids = transform(
        conditions, lambda condition: J.as_bigint(J.json_field(condition, "id"))
    )
    # An object can follow a comma only inside an array, so this check avoids re-parsing most payloads.
    secondary_ids = when(
        payload.rlike(rf",{J.WHITESPACE}\{{"),
        array_compact(array_except(condition_ids, array("weather_id"))),
    )
    responses = decoded.filter("well_formed").select(
        "city_id",
        "dt",
        *ARRIVAL_ORDER,
        col("weather_id").alias("primary_id"),
        secondary_ids.alias("further"),
    )
    readings = first_per_key(responses, ["city_id", "dt"], ARRIVAL_ORDER)

    # Append a null secondary id to every reading, so the null group holds the total per primary condition.
    secondary_id = explode(
        array_append(coalesce("further", array()), lit(None).cast("bigint"))
    )
    pairs = readings.select("primary_id", secondary_id.alias("secondary_id"))
    counts = pairs.groupBy("primary_id", "secondary_id").agg(
        count("*").alias("readings")
    )
    primary_total = F.max("readings").over(Window.partitionBy("primary_id"))
    return counts.withColumn("primary_readings", primary_total).filter(
        isnotnull("secondary_id")
    )


def ignored_corrections(decoded: DataFrame) -> DataFrame:
    """Return the measures that differ between a reading's first (stored) response and its latest response."""
    responses = select_core_columns(
        decoded.filter("well_formed"),
        ["city_id", "datetime_unix", *MEASURES],
        *ARRIVAL_ORDER,
    )
    version = struct(*ARRIVAL_ORDER, *MEASURES)
    readings = responses.groupBy("city_id", "datetime_unix").agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    stack_args = ", ".join(
        f"'{measure}', first.{measure}, last.{measure}" for measure in MEASURES
    )
    return (
        readings.filter("first.response_id != last.response_id")
        .selectExpr(
            "city_id",
            "datetime_unix",
            f"stack({len(MEASURES)}, {stack_args}) as (measure, stored_value, corrected_value)",
            "last.polled_at as last_polled_at",
        )
        .filter("stored_value != corrected_value")
    )


def arrival_delays(decoded: DataFrame) -> DataFrame:
    """Count new readings per poll date and summarize the delay between event time and first arrival."""
    readings = (
        decoded.filter("well_formed")
        .groupBy("city_id", "dt")
        .agg(F.min("polled_at").alias("polled_at"))
    )
    delay_seconds = epoch_seconds(col("polled_at")) - col("dt")
    return readings.groupBy(local_date(col("polled_at")).alias("poll_date")).agg(
        count("*").alias("readings"),
        count_if(delay_seconds > HOUR).alias("over_an_hour_old"),
        count_if(delay_seconds > DAY).alias("over_a_day_old"),
        F.max(delay_seconds).alias("oldest_seconds"),
    )
