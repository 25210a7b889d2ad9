"""Delete duplicate readings and recompute daily rows that no longer match their readings.

This is the only job that modifies stored facts. It logs its changes first, then swaps the tables one
at a time. The history table goes last, so its duplicates stay detectable and a rerun can finish an
interrupted repair. Each swap is atomic, so retained rows are never missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, lit, min_by, struct

from obsmart.model import (
    DAILY,
    DAILY_MEASURES,
    FACT,
    HISTORY,
    REPAIRS_LOG,
    SUN_TIMES,
    Table,
)
from obsmart.operators import marts
from obsmart.operators.relational import join_dimension
from obsmart.operators.sizing import bounded_tasks, estimated_bytes
from obsmart.sources.scratch import materialize
from obsmart.sources.warehouse import Warehouse

_LOG_TARGET_NAMES = {DAILY: "day", FACT: "reading", HISTORY: "history"}
_DAILY_VALUE_COLUMNS = (*DAILY_MEASURES, *SUN_TIMES)


def repair_warehouse(
    warehouse: Warehouse, arrivals: DataFrame | None = None
) -> DataFrame:
    """Repair the history and both fact tables, record the changes in the repair log, and return them.

    Readings are deduplicated by city and time, keeping the one with the earliest `polled_at` in
    `arrivals` (joined on the history's primary key) and falling back to the lowest key. Duplicates are
    deleted from the history and the fact table. A daily row that has readings is restated under its
    existing key if any of its values differs from the recomputed aggregates.
    """
    with bounded_tasks(
        max(map(warehouse.read, _LOG_TARGET_NAMES), key=estimated_bytes)
    ):
        return _repair_warehouse(warehouse, arrivals)


def _repair_warehouse(warehouse: Warehouse, arrivals: DataFrame | None) -> DataFrame:
    key = HISTORY.primary_key
    daily, fact, history = (warehouse.read(table) for table in _LOG_TARGET_NAMES)
    duplicates = materialize(_find_duplicate_readings(history, arrivals), "doubles")
    restated = _recompute_stale_daily_rows(
        daily, fact.join(duplicates, key, "left_anti")
    )
    changes = [
        _to_log_entries(HISTORY, duplicates, "deleted"),
        _to_log_entries(
            FACT,
            fact.join(duplicates, key, "left_semi").select(key, "city_id"),
            "deleted",
        ),
        _to_log_entries(DAILY, restated, "restated"),
    ]
    changes = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), changes
    ).select(REPAIRS_LOG.columns)
    changes = materialize(changes, "repairs")
    warehouse.append(
        REPAIRS_LOG,
        _filter_unlogged_changes(changes, warehouse.read(REPAIRS_LOG)),
        many_days=True,
    )

    daily_updates = changes.filter(
        col("target") == _LOG_TARGET_NAMES[DAILY]
    ).withColumnRenamed("row_id", DAILY.primary_key)
    repaired = {
        DAILY: daily.join(daily_updates, DAILY.primary_key, "left_anti").unionByName(
            daily_updates.select(DAILY.columns)
        ),
        FACT: fact.join(duplicates, key, "left_anti"),
        HISTORY: history.join(duplicates, key, "left_anti"),
    }
    changed_targets = changes.agg(collect_set("target")).first()[0]
    warehouse.replace_all(
        {
            table: df
            for table, df in repaired.items()
            if _LOG_TARGET_NAMES[table] in changed_targets
        }
    )
    return changes


def _filter_unlogged_changes(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Return the changes not yet logged. Deletions are compared without their null value columns to save memory."""
    is_deletion = col("action") == "deleted"
    deletion_columns = ["target", "row_id", "action", "city_id"]
    deletions = (
        changes.filter(is_deletion)
        .select(deletion_columns)
        .subtract(log.select(deletion_columns))
    )
    return (
        changes.filter(~is_deletion)
        .subtract(log)
        .unionByName(deletions, allowMissingColumns=True)
    )


def _find_duplicate_readings(
    history: DataFrame, arrivals: DataFrame | None
) -> DataFrame:
    key = HISTORY.primary_key
    readings = history.dropna(subset=list(HISTORY.natural_key))
    readings = readings.select(
        key, "city_id", struct(*HISTORY.natural_key).alias("reading")
    )
    sort_key = col(key)
    if arrivals is not None:
        readings = readings.join(
            arrivals.groupBy(key).agg(F.min("polled_at").alias("polled_at")),
            key,
            "left",
        )
        sort_key = struct(isnull("polled_at"), "polled_at", key)
    groups = readings.groupBy("reading").agg(
        min_by(key, sort_key).alias("first"), count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter("copies > 1"), "doubled-readings")
    return (
        join_dimension(readings, duplicate_groups, "reading", spread_by=key)
        .filter(f"{key} != first")
        .select(key, "city_id")
    )


def _recompute_stale_daily_rows(daily: DataFrame, fact: DataFrame) -> DataFrame:
    stored = daily.select(
        DAILY.primary_key,
        *DAILY.natural_key,
        struct(*_DAILY_VALUE_COLUMNS).alias("stored"),
    )
    joined = stored.join(marts.summarize_days(fact), list(DAILY.natural_key))
    return joined.filter(col("stored") != struct(*_DAILY_VALUE_COLUMNS)).select(
        DAILY.columns
    )


def _to_log_entries(table: Table, df: DataFrame, action: str) -> DataFrame:
    entries = df.withColumns(
        {"target": lit(_LOG_TARGET_NAMES[table]), "action": lit(action)}
    )
    return entries.withColumnRenamed(table.primary_key, "row_id")
