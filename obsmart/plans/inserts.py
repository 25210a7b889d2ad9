"""Inserts that enforce primary and foreign key constraints: each row is written or rejected with a reason."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from obsmart.model import (
    ARRIVAL_ORDER,
    DIM_CITY,
    DIM_CONDITION,
    KEYED_READINGS,
    REJECTED_ROWS_LOG,
    Table,
)
from obsmart.operators import core, marts
from obsmart.operators.integrity import has_null
from obsmart.operators.payloads import decode_payloads, flatten_observations
from obsmart.operators.relational import join_dimension, filter_new_rows
from obsmart.sources.scratch import materialize
from obsmart.sources.warehouse import Warehouse, partition_date

_FOREIGN_KEY_ERRORS = {
    DIM_CITY.primary_key: "unknown_city",
    DIM_CONDITION.primary_key: "unknown_condition",
}


def insert_responses(
    warehouse: Warehouse, cities_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Insert the core's cities into the marts, then the conditions and readings of well-formed responses.

    Returns the `target`, `row_id` (the city or response id) and `outcome` of each attempted insert.
    """
    observations_df = materialize(
        flatten_observations(decode_payloads(responses_df)), "answers"
    )
    conditions_df = core.select_core_columns(
        observations_df, DIM_CONDITION.columns, *ARRIVAL_ORDER
    )
    outcomes = {
        "city": insert_rows(
            warehouse, DIM_CITY, marts.project_dim_city(cities_df), ["city_id"]
        ),
        "condition": insert_rows(
            warehouse, DIM_CONDITION, conditions_df, ARRIVAL_ORDER
        ),
        "reading": insert_rows(
            warehouse,
            KEYED_READINGS,
            marts.convert_staging_to_readings(observations_df),
            ARRIVAL_ORDER,
        ),
    }
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("target"), "*") for name, df in outcomes.items()),
    )


def insert_rows(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Insert rows as if one at a time, sorted by `order_by`, and return the `outcome` of each.

    The last `order_by` column is the unique `row_id`. The outcome is the first that applies: `null_key`;
    `duplicate_key`, if the table or an earlier written row has the key; `unknown_city` or
    `unknown_condition`; or `written`. The key is the table's natural key if it has one, otherwise its
    primary key. Rejected rows are logged once in the rejects table. Existing rows are never modified.
    """
    keys = table.natural_key or [table.primary_key]
    existing_df = warehouse.read(table)
    if table.dated_by in keys:
        existing_df = warehouse.read(
            table, days=incoming_df.agg(collect_set(partition_date(table))).first()[0]
        )
    classified_df = materialize(
        _classify_inserts(
            incoming_df, table, keys, existing_df, warehouse.read, order_by
        ),
        "outcomes",
    )

    accepted_df = classified_df.filter("outcome = 'written'").select("row.*")
    if table.dated_by:
        warehouse.append(table, accepted_df, many_days=True, check_keys=True)
    elif not accepted_df.isEmpty():
        warehouse.replace(table, existing_df.unionByName(accepted_df))

    rejected_df = classified_df.filter("outcome != 'written'").select(
        lit(table.name).alias("table_name"),
        "row_id",
        "polled_at",
        "outcome",
        to_json("row").alias("row"),
    )
    logged_df = warehouse.read(
        REJECTED_ROWS_LOG,
        days=rejected_df.agg(collect_set(partition_date(REJECTED_ROWS_LOG))).first()[0],
    )
    warehouse.append(
        REJECTED_ROWS_LOG,
        filter_new_rows(rejected_df, logged_df, REJECTED_ROWS_LOG.natural_key),
        many_days=True,
    )
    return classified_df.select("row_id", "outcome")


def _classify_inserts(
    incoming_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    existing_df: DataFrame,
    read_table: Callable[[Table], DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    key = struct(*keys).alias("key")
    df = incoming_df.withColumns(
        {"row_id": col(order_by[-1]), "fault": lit(None).cast("string")}
    )
    for parent in table.parents:
        parent_keys_df = read_table(parent).select(
            parent.primary_key, lit(True).alias("known")
        )
        is_orphan = isnotnull(parent.primary_key) & isnull("known")
        df = join_dimension(
            df, parent_keys_df, parent.primary_key, spread_by="row_id", how="left"
        )
        df = df.withColumn(
            "fault",
            coalesce("fault", when(is_orphan, _FOREIGN_KEY_ERRORS[parent.primary_key])),
        )
        df = df.drop("known")
    polled_at = (
        col("polled_at")
        if "polled_at" in incoming_df.columns
        else lit(None).cast("timestamp_ntz")
    )
    sort_key = struct(*order_by).alias("turn")
    row_struct = struct(*table.columns).alias("row")
    df = df.select(
        key, sort_key, "row_id", polled_at.alias("polled_at"), "fault", row_struct
    )

    # Unless a key already exists, its first row with valid foreign keys is written. Aggregating avoids sorting hot keys.
    candidates_df = (
        df.filter("fault is null")
        .select("key", "turn")
        .unionByName(existing_df.select(key), allowMissingColumns=True)
    )
    first_seen_df = candidates_df.groupBy("key").agg(
        F.min("turn").alias("taken_at"), bool_or(isnull("turn")).alias("is_stored")
    )
    outcome = (
        when(has_null([f"key.{name}" for name in keys]), "null_key")
        .when(col("is_stored") | (col("taken_at") < col("turn")), "duplicate_key")
        .otherwise(coalesce("fault", lit("written")))
    )
    df = join_dimension(
        df,
        materialize(first_seen_df, "key-holders"),
        "key",
        spread_by="row_id",
        how="left",
    )
    return df.select("row_id", "polled_at", "row", outcome.alias("outcome"))
