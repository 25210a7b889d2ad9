"""Jobs that populate the marts from the core.

There are no cross-table transactions. Parent tables are written before their children and readings
before their summaries, so the job never exposes a dangling foreign key of its own making. Rerunning
it with the same `as_of` completes an interrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obsmart.functions.bands import BANDS, Band, served_dates
from obsmart.functions.localtime import local_date, to_naive_utc
from obsmart.model import (
    CITIES,
    CONDITIONS,
    DAILY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    HISTORY,
)
from obsmart.operators import marts
from obsmart.operators.relational import filter_to_batch_range
from obsmart.sources.warehouse import Warehouse

# A reading's UTC date differs from its local date by at most one day.
_UTC_MARGIN_DAYS = 1

_log = logging.getLogger(__name__)


def refresh_dimensions(warehouse: Warehouse) -> None:
    """Upsert the core's cities and conditions into the mart dimensions."""
    read = warehouse.read
    warehouse.replace_all(
        {
            DIM_CITY: marts.upsert_dim_city(read(DIM_CITY), read(CITIES)),
            DIM_CONDITION: marts.upsert_dim_condition(
                read(DIM_CONDITION), read(CONDITIONS)
            ),
        }
    )


def publish_marts(
    warehouse: Warehouse,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
    strict: bool = False,
) -> None:
    """Refresh the dimensions, then publish readings and daily rows for the band scheduled at UTC time `as_of`.

    If no band is scheduled at that hour, only the dimensions change. With `strict`, rows that would violate
    a primary or foreign key, such as a reading whose condition is missing from the marts, raise
    `IntegrityError` before their table is modified.
    """
    refresh_dimensions(warehouse)
    dates = served_dates(as_of, bands)
    if not dates:
        _log.warning(
            "no band is served at %s UTC, so only the dimensions were refreshed",
            to_naive_utc(as_of),
        )
        return

    history_df = warehouse.read(
        HISTORY, _padded_date_range(dates[0], dates[-1], _UTC_MARGIN_DAYS)
    )
    readings_df = marts.build_new_fact_rows(
        history_df, warehouse.read(CITIES), warehouse.read(FACT), as_of, bands
    )
    warehouse.append(FACT, readings_df, check_keys=strict)

    fact_df = warehouse.read_since(FACT, dates[0])
    daily_df = warehouse.read_since(DAILY, dates[0])
    summaries_df = marts.build_new_daily_rows(
        fact_df, warehouse.read(DIM_CITY), daily_df, as_of, bands
    )
    warehouse.append(
        DAILY,
        marts.with_daily_keys(summaries_df, warehouse.reserve_key_block(DAILY)),
        check_keys=strict,
    )


def backfill_marts(
    warehouse: Warehouse,
    as_of: datetime,
    since: date | None = None,
    bands: Sequence[Band] = BANDS,
) -> None:
    """Backfill all runs missed up to `as_of` in one pass, starting from the local date `since`.

    Late-arriving readings for closed days are also published. Existing daily summaries are not recomputed.
    """
    refresh_dimensions(warehouse)

    def get_partition_dates(padding_days: int) -> list[date] | None:
        return (
            None
            if since is None
            else _padded_date_range(since, to_naive_utc(as_of).date(), padding_days)
        )

    def filter_since(readings_df: DataFrame) -> DataFrame:
        return (
            readings_df
            if since is None
            else readings_df.filter(local_date(col("datetime_local")) >= since)
        )

    history_df = warehouse.read(HISTORY, get_partition_dates(_UTC_MARGIN_DAYS))
    overdue_df = filter_since(
        marts.get_overdue_readings(history_df, warehouse.read(CITIES), as_of, bands)
    )
    published_df = filter_to_batch_range(
        warehouse.read(FACT), history_df, FACT.primary_key
    )
    warehouse.append(
        FACT,
        marts.filter_unpublished_readings(overdue_df, published_df),
        many_days=True,
    )

    fact_df = filter_since(warehouse.read(FACT, get_partition_dates(0)))
    daily_df = warehouse.read(DAILY, get_partition_dates(0))
    summaries_df = marts.get_overdue_days(
        fact_df, warehouse.read(DIM_CITY), daily_df, as_of, bands
    )
    warehouse.append(
        DAILY,
        marts.with_daily_keys(summaries_df, warehouse.reserve_key_block(DAILY)),
        many_days=True,
    )


def _padded_date_range(
    start_date: date, end_date: date, padding_days: int
) -> list[date]:
    return [
        start_date + timedelta(days=n)
        for n in range(-padding_days, (end_date - start_date).days + padding_days + 1)
    ]
