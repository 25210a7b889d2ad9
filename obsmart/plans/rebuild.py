"""Rebuild the core and marts from archived API responses, matching the result of the incremental jobs.

Polls and publish runs are not replayed. Each run's output is derived from the cities' UTC offsets at
run time and each reading's first arrival time, so all runs are computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    col,
    collect_list,
    explode,
    inline,
    last,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)

from obsmart.functions import localtime as L
from obsmart.functions.bands import BANDS, Band, closing_epoch, possible_dates
from obsmart.functions.measures import daily_means, daily_sun_times
from obsmart.model import (
    ARRIVAL_ORDER,
    CITIES,
    CONDITIONS,
    CORE_TABLES,
    DAILY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    HISTORY,
    MART_TABLES,
    STAGING,
    Table,
)
from obsmart.operators import core, marts
from obsmart.operators.integrity import enforce_key_constraints
from obsmart.operators.keys import assign_surrogate_keys
from obsmart.operators.relational import first_per_key, join_dimension
from obsmart.operators.sizing import bounded_tasks, is_large
from obsmart.plans.ingest import ingest_batch
from obsmart.sources.files import MAX_OPEN_FILES
from obsmart.sources.scratch import materialize
from obsmart.sources.warehouse import Warehouse, partition_date


def rebuild(
    warehouse: Warehouse, responses: DataFrame, bands: Sequence[Band] = BANDS
) -> tuple[DataFrame, DataFrame]:
    """Backfill an empty warehouse and return its fact rows and daily rows, each with its run's `published_at`.

    Every band runs on each date from the first poll date to the last, and sees only earlier polls.
    Malformed responses are quarantined. Key constraints are validated before each fact table is
    written. After a failure, reset the warehouse before retrying.
    """
    if not all(
        warehouse.read(table).isEmpty() for table in (*CORE_TABLES, *MART_TABLES)
    ):
        raise ValueError("only an empty warehouse can be rebuilt")
    with bounded_tasks(responses):
        return _rebuild_warehouse(warehouse, responses, bands)


def _rebuild_warehouse(
    warehouse: Warehouse, responses: DataFrame, bands: Sequence[Band]
) -> tuple[DataFrame, DataFrame]:
    ingest_batch(warehouse, responses, on_error="quarantine")
    staged = warehouse.read(STAGING)
    poll_day_start = unix_date(L.local_date(col("polled_at"))).cast("bigint") * L.DAY
    first_day, last_day = responses.agg(
        zeroifnull(F.min(poll_day_start)), zeroifnull(F.max(poll_day_start))
    ).first()
    first_run = first_day + min(band.time for band in bands)
    last_run = last_day + max(band.time for band in bands)

    staged_before_last_run = staged.filter(
        col("polled_at") < L.epoch_to_utc(lit(last_run))
    )
    cities = warehouse.read(CITIES)
    conditions = warehouse.read(CONDITIONS)
    dimensions = {
        CITIES: core.upsert_cities(cities, staged),
        CONDITIONS: core.upsert_conditions(conditions, staged),
        DIM_CITY: marts.project_dim_city(
            core.upsert_cities(cities, staged_before_last_run)
        ),
        DIM_CONDITION: core.upsert_conditions(conditions, staged_before_last_run),
    }
    warehouse.replace_all(dimensions, check_keys=True)

    key_block = warehouse.reserve_key_block(HISTORY)
    readings = assign_surrogate_keys(
        core.deduplicate_readings(staged),
        HISTORY.primary_key,
        HISTORY.natural_key,
        key_block,
    )
    readings = materialize(readings, "readings")
    _append_rows(warehouse, HISTORY, readings)

    facts = materialize(
        _get_published_readings(readings, staged, first_run, last_run, bands), "facts"
    )
    _append_rows(warehouse, FACT, facts)

    # Each city-day is aggregated by the first run that publishes any of its readings, using only that run's rows.
    daily_per_run = facts.groupBy("city_id", "date_local", "published_at").agg(
        *daily_means(), *daily_sun_times()
    )
    daily = first_per_key(daily_per_run, DAILY.natural_key, ["published_at"])
    daily = assign_surrogate_keys(
        daily, DAILY.primary_key, DAILY.natural_key, warehouse.reserve_key_block(DAILY)
    )
    daily = materialize(daily, "days")
    _append_rows(warehouse, DAILY, daily)
    return facts.drop("date_local"), daily


def _append_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    enforce_key_constraints(df, table, warehouse.read)
    # A large input with few date partitions produces well-sized files without repartitioning.
    is_dense = (
        is_large(df)
        and df.select(partition_date(table)).distinct().count() < MAX_OPEN_FILES
    )
    warehouse.append(table, df, many_days=not is_dense)


def _first_run_after_poll(bands: Sequence[Band]) -> Column:
    poll_epoch = L.epoch_seconds(col("polled_at"))
    return array_min(
        array(
            *(
                poll_epoch - pmod(poll_epoch - band.time, lit(L.DAY)) + L.DAY
                for band in bands
            )
        )
    )


def _get_published_readings(
    readings: DataFrame,
    staged: DataFrame,
    first_run: int,
    last_run: int,
    bands: Sequence[Band],
) -> DataFrame:
    """Return each published reading, localized with the UTC offset of the first run that publishes it."""
    reading_epoch = col("datetime_unix")
    city_days = readings.select(
        "city_id", explode(possible_dates(reading_epoch, bands)).alias("date_local")
    ).distinct()
    publish_runs = _find_publish_runs(city_days, staged, bands).filter(
        col("run").between(first_run, last_run)
    )

    # Key each run by both UTC dates its local day overlaps, so a reading joins to one row with all its candidate runs.
    day_start = unix_date("date_local").cast("bigint") * L.DAY - col("timezone")
    exploded_runs = publish_runs.withColumn(
        "date_utc",
        explode(array(L.epoch_date(day_start), L.epoch_date(day_start + L.DAY - 1))),
    )
    join_key = struct("city_id", "date_utc").alias("city_day")
    sorted_runs = sort_array(
        collect_list(struct("run", "timezone", "date_local", day_start.alias("start")))
    )
    runs_by_city_day = materialize(
        exploded_runs.groupBy(join_key).agg(sorted_runs.alias("runs")), "runs"
    )

    def is_eligible_run(run: Column) -> Column:
        return (reading_epoch - run["start"]).between(0, L.DAY - 1) & (
            col("first_chance") <= run["run"]
        )

    dated_readings = readings.withColumns(
        {
            "date_utc": L.epoch_date(reading_epoch),
            "first_chance": _first_run_after_poll(bands),
        }
    )
    joined = join_dimension(
        dated_readings.select("*", join_key),
        runs_by_city_day,
        "city_day",
        spread_by=HISTORY.primary_key,
    )
    localized = marts.localize_observations(
        joined.select("*", inline(F.slice(F.filter("runs", is_eligible_run), 1, 1)))
    )
    return localized.select(
        *FACT.columns, "date_local", L.epoch_to_utc(col("run")).alias("published_at")
    )


def _find_publish_runs(
    city_days: DataFrame, staged: DataFrame, bands: Sequence[Band]
) -> DataFrame:
    """Return the epoch of each `run` that publishes a city-day, with the city's `timezone` at that time.

    This is an as-of join. Staged responses are first reduced to the latest one before each run, so a
    city's window partition holds only a few rows per day.
    """
    latest_timezone = max_by("timezone", struct(*ARRIVAL_ORDER)).alias("timezone")
    offsets = staged.groupBy("city_id", _first_run_after_poll(bands).alias("run")).agg(
        latest_timezone
    )
    delays = sorted(
        {band.closing_delay(offset) for band in bands for offset in band.offsets}
    )
    run_epoch = unix_date("date_local").cast("bigint") * L.DAY + col("delay")
    candidate_runs = city_days.withColumn("delay", explode(lit(delays))).select(
        "city_id", "date_local", run_epoch.alias("run")
    )

    as_of_window = Window.partitionBy("city_id").orderBy(
        "run", asc_nulls_first("date_local")
    )
    combined = candidate_runs.unionByName(offsets, allowMissingColumns=True)
    forward_filled = combined.withColumn(
        "timezone", last("timezone", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter(
        closing_epoch(col("date_local"), L.offset_hours(col("timezone")), bands)
        == col("run")
    )
