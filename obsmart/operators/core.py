"""Load a staging batch into the core tables: current cities and conditions, and the UTC history.

A batch may span many polls and contain duplicates. It loads as if its responses had been processed
in arrival order: the latest record wins for cities and conditions, and the first record wins for
readings. If a flat batch has no arrival order, city attributes come from the latest reading.
Remaining ties are broken by the greatest values, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, when, xxhash64

from obsmart.functions.localtime import epoch_to_utc
from obsmart.model import ARRIVAL_ORDER, CITIES, CONDITIONS, FIELDS, HISTORY, Table
from obsmart.operators.keys import assign_surrogate_keys
from obsmart.operators.relational import (
    first_per_key,
    join_sparse,
    upsert,
    filter_to_batch_range,
    filter_new_rows,
)
from obsmart.operators.sizing import is_large
from obsmart.sources.scratch import materialize

_CORE_TO_STAGING_COLUMN = {f.core_column: f.column for f in FIELDS if f.core_column}
_UTC_TO_EPOCH_COLUMN = {
    name: name.replace("_utc", "_unix")
    for name in HISTORY.columns
    if name.endswith("_utc")
}
_READING_COLUMNS = [
    name for name in HISTORY.attributes if name not in _UTC_TO_EPOCH_COLUMN
]


def select_core_columns(
    staging_df: DataFrame, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the core `columns` from their staging equivalents, passing `extra_columns` through."""
    return staging_df.selectExpr(
        *[f"{_CORE_TO_STAGING_COLUMN[name]} as {name}" for name in columns],
        *extra_columns,
    )


def project_cities(staging_df: DataFrame) -> DataFrame:
    """Project staging rows onto the cities schema."""
    return select_core_columns(staging_df, CITIES.columns)


def project_conditions(staging_df: DataFrame) -> DataFrame:
    """Project staging rows onto the conditions schema."""
    return select_core_columns(staging_df, CONDITIONS.columns)


def project_observations(staging_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project staging rows onto the history attributes and `extra_columns`, deriving UTC times from epochs."""
    return _with_utc_times(
        select_core_columns(staging_df, _READING_COLUMNS, *extra_columns),
        *extra_columns,
    )


def distinct_conditions(staging_df: DataFrame) -> DataFrame:
    """Return every distinct version of each condition in the batch."""
    return project_conditions(staging_df).distinct()


def upsert_cities(cities_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Upsert the batch's latest record for each city into `cities_df`."""
    return upsert(
        cities_df, _get_latest_records(staging_df, CITIES), CITIES.primary_key
    )


def upsert_conditions(conditions_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Upsert the batch's latest record for each condition into `conditions_df`."""
    return upsert(
        conditions_df,
        _get_latest_records(staging_df, CONDITIONS),
        CONDITIONS.primary_key,
    )


def has_natural_key() -> Column:
    """Return whether a staging row has the city and time required to identify a reading."""
    return isnotnull("city_id") & isnotnull("dt")


def get_rows_missing_key(staging_df: DataFrame) -> DataFrame:
    """Return staging rows with an incomplete natural key, with a `reason`: `no_city`, otherwise `no_time`."""
    reason = when(isnull("city_id"), "no_city").otherwise("no_time")
    return staging_df.filter(~has_natural_key()).withColumn("reason", reason)


def deduplicate_readings(staging_df: DataFrame) -> DataFrame:
    """Return the first record of each reading, with the history attributes and arrival-order columns."""
    readings_df = select_core_columns(
        staging_df.filter(has_natural_key()), _READING_COLUMNS, *ARRIVAL_ORDER
    )
    tiebreakers = [
        desc(name) for name in _READING_COLUMNS if name not in HISTORY.natural_key
    ]
    return _with_utc_times(
        first_per_key(readings_df, HISTORY.natural_key, [*ARRIVAL_ORDER, *tiebreakers]),
        *ARRIVAL_ORDER,
    )


def get_new_observations(staging_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one row per reading that is not yet in the history. Existing readings are never updated.

    All other staging rows are either duplicates or returned by `get_rows_missing_key`.
    """
    pruned_history_df = filter_to_batch_range(
        history_df, select_core_columns(staging_df, ["datetime_unix"]), "datetime_unix"
    )
    return filter_new_rows(
        deduplicate_readings(staging_df), pruned_history_df, HISTORY.natural_key
    ).select(HISTORY.attributes)


def load_observations(
    staging_df: DataFrame, history_df: DataFrame, key_block: int
) -> DataFrame:
    """Return the new readings to append to the history, with surrogate keys from `key_block`."""
    new_df = get_new_observations(staging_df, history_df)
    return assign_surrogate_keys(
        new_df, HISTORY.primary_key, HISTORY.natural_key, key_block
    )


def _get_latest_records(staging_df: DataFrame, table: Table) -> DataFrame:
    records_df = select_core_columns(
        staging_df, table.columns, *ARRIVAL_ORDER, "dt"
    ).filter(isnotnull(table.primary_key))
    if is_large(records_df):
        records_df = _prefilter_latest_polls(records_df, table.primary_key)
    latest_first = [desc(name) for name in (*ARRIVAL_ORDER, "dt", *table.attributes)]
    return first_per_key(records_df, [table.primary_key], latest_first).select(
        table.columns
    )


def _prefilter_latest_polls(records_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows in each key's latest poll, without sorting or shuffling the rest."""
    poll_hash = xxhash64(key, "polled_at").alias("_poll")
    latest_df = materialize(
        records_df.groupBy(key)
        .agg(F.max("polled_at").alias("polled_at"))
        .select(poll_hash),
        "last-polls",
    )
    return join_sparse(
        records_df.select("*", poll_hash), latest_df, "_poll", "left_semi"
    ).drop("_poll")


def _with_utc_times(readings_df: DataFrame, *extra_columns: str) -> DataFrame:
    utc_columns = {
        utc: epoch_to_utc(col(unix)) for utc, unix in _UTC_TO_EPOCH_COLUMN.items()
    }
    return readings_df.withColumns(utc_columns).select(
        *HISTORY.attributes, *extra_columns
    )
