"""Build the marts from the core tables: a star schema in each city's local time, and daily summaries.

A run at UTC time `as_of` serves one band of UTC offsets and publishes the previous local day for
the cities in that band. Readings are localized with the city's exact current offset, while the band
and the current local date use that offset in whole hours. Facts are append-only and never restated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from obsmart.functions import localtime as L
from obsmart.functions.bands import (
    BANDS,
    Band,
    closing_epoch,
    publish_hour,
    served_dates,
    served_offsets,
)
from obsmart.functions.measures import daily_means, daily_sun_times
from obsmart.model import ARRIVAL_ORDER, DAILY, DIM_CITY, DIM_CONDITION, FACT
from obsmart.operators.core import project_observations
from obsmart.operators.keys import assign_surrogate_keys
from obsmart.operators.relational import (
    split_by_bloom_filter,
    join_dimension,
    upsert,
    filter_to_batch_range,
    filter_new_rows,
)

_LOCAL_TO_UNIX_COLUMNS = {
    name: name.replace("_local", "_unix")
    for name in FACT.columns
    if name.endswith("_local")
}


def with_offset_hours(df: DataFrame) -> DataFrame:
    """Add `utc_offset`, the `timezone` in whole hours."""
    return df.withColumn("utc_offset", L.offset_hours(col("timezone")))


def project_dim_city(cities_df: DataFrame) -> DataFrame:
    """Project core cities onto the city dimension schema."""
    return with_offset_hours(cities_df).select(DIM_CITY.columns)


def upsert_dim_city(dim_city_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Upsert core cities into the city dimension."""
    return upsert(dim_city_df, project_dim_city(cities_df), DIM_CITY.primary_key)


def upsert_dim_condition(
    dim_condition_df: DataFrame, conditions_df: DataFrame
) -> DataFrame:
    """Upsert core conditions into the condition dimension."""
    return upsert(dim_condition_df, conditions_df, DIM_CONDITION.primary_key)


def compute_publish_windows(
    cities_df: DataFrame, as_of: datetime, bands: Sequence[Band] = BANDS
) -> DataFrame:
    """Return each city's time zone and publish hour, plus its local time and previous-day window at `as_of`."""
    utc_offset = col("utc_offset")
    start, end = _previous_local_day_bounds(as_of, utc_offset)
    return with_offset_hours(cities_df).select(
        "city_id",
        "utc_offset",
        L.offset_zone_name(utc_offset).alias("zone_name"),
        publish_hour(utc_offset, bands).alias("publish_hour_utc"),
        L.local_now(as_of, utc_offset).alias("local_now"),
        start.alias("window_start_local"),
        end.alias("window_end_local"),
        (L.epoch_seconds(start) - col("timezone")).alias("window_start_unix"),
    )


def filter_offset_band(
    df: DataFrame, as_of: datetime, bands: Sequence[Band] = BANDS
) -> DataFrame:
    """Keep rows whose `utc_offset` is in the band scheduled at `as_of`, or none if no band is scheduled."""
    return df.filter(col("utc_offset").isin(served_offsets(as_of, bands)))


def filter_previous_local_day(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows whose `datetime_local` falls on the day before `as_of`, using each row's `utc_offset`."""
    start, end = _previous_local_day_bounds(as_of, col("utc_offset"))
    return df.filter((col("datetime_local") >= start) & (col("datetime_local") < end))


def filter_since_previous_local_day(
    df: DataFrame, as_of: datetime, column: str = "datetime_local"
) -> DataFrame:
    """Keep rows whose local timestamp or date falls on or after the day before `as_of`."""
    start, _ = _previous_local_day_bounds(as_of, col("utc_offset"))
    return df.filter(col(column).cast("timestamp_ntz") >= start)


def join_city_timezone(readings_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add the city's current `timezone` and `utc_offset` to readings, dropping those of unknown cities."""
    timezones_df = cities_df.select("city_id", "timezone")
    return with_offset_hours(
        join_dimension(readings_df, timezones_df, "city_id", spread_by="weather_id")
    )


def join_city_offset(fact_df: DataFrame, dim_city_df: DataFrame) -> DataFrame:
    """Add the city's `utc_offset` to fact rows, dropping those of unknown cities."""
    return join_dimension(
        fact_df,
        dim_city_df.select("city_id", "utc_offset"),
        "city_id",
        spread_by=FACT.primary_key,
    )


def localize_observations(readings_df: DataFrame) -> DataFrame:
    """Add the local reading, sunrise and sunset times to readings that have a `timezone`."""
    offset = col("timezone")
    return readings_df.withColumns(
        {
            name: L.epoch_to_local(col(unix), offset)
            for name, unix in _LOCAL_TO_UNIX_COLUMNS.items()
        }
    )


def convert_staging_to_readings(staging_df: DataFrame) -> DataFrame:
    """Map staging rows to history and fact columns, keyed by `response_id` and localized by their own offset."""
    readings_df = project_observations(staging_df, "timezone", *ARRIVAL_ORDER)
    return localize_observations(readings_df).withColumn(
        FACT.primary_key, col("response_id")
    )


def get_previous_day_readings(
    history_df: DataFrame, cities_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the localized readings from each city's day before `as_of`, regardless of its offset band."""
    as_of_epoch = _to_epoch_seconds(as_of)
    # The exact filter needs each city's offset, so only these coarse bounds can be pushed down to the scan.
    candidates_df = history_df.filter(
        col("datetime_unix").between(
            as_of_epoch - 2 * L.DAY - L.HOUR, as_of_epoch + L.HOUR
        )
    )
    return filter_previous_local_day(
        localize_observations(join_city_timezone(candidates_df, cities_df)), as_of
    )


def get_facts_since_previous_day(
    fact_df: DataFrame, dim_city_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return fact rows on or after each city's local day before `as_of`, with the city's `utc_offset`."""
    min_offset = dim_city_df.agg(zeroifnull(F.min("utc_offset"))).first()[0]
    earliest_start, _ = _previous_local_day_bounds(as_of, lit(min_offset))
    recent_df = fact_df.filter(col("datetime_local") >= earliest_start)
    return filter_since_previous_local_day(
        join_city_offset(recent_df, dim_city_df), as_of
    )


def get_due_readings(
    history_df: DataFrame,
    cities_df: DataFrame,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
) -> DataFrame:
    """Return the previous local day's readings, as fact rows, for cities in the band scheduled at `as_of`."""
    band_cities_df = filter_offset_band(with_offset_hours(cities_df), as_of, bands)
    return get_previous_day_readings(
        _filter_due_epoch_range(history_df, as_of, bands), band_cities_df, as_of
    ).select(FACT.columns)


def get_due_epoch_range(
    as_of: datetime, bands: Sequence[Band] = BANDS
) -> tuple[int, int]:
    """Return inclusive bounds on the epochs a run can publish, or an empty range if no band is scheduled."""
    as_of_epoch = _to_epoch_seconds(as_of)
    day_ends = [
        as_of_epoch - (as_of_epoch + utc_offset * L.HOUR) % L.DAY
        for utc_offset in served_offsets(as_of, bands)
    ]
    if not day_ends:
        return as_of_epoch, as_of_epoch - 1
    # Pad by an hour, since an exact offset differs from its whole-hour value by less than that.
    return min(day_ends) - L.DAY - L.HOUR, max(day_ends) + L.HOUR


def get_overdue_readings(
    history_df: DataFrame,
    cities_df: DataFrame,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
) -> DataFrame:
    """Return, as fact rows, all readings whose local day was due for publishing at or before `as_of`."""
    localized_df = localize_observations(join_city_timezone(history_df, cities_df))
    return localized_df.filter(
        _is_day_closed(L.local_date(col("datetime_local")), as_of, bands)
    ).select(FACT.columns)


def filter_unpublished_readings(
    readings_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Keep readings whose key is not in the fact table."""
    return readings_df.join(
        fact_df.select(FACT.primary_key), FACT.primary_key, "left_anti"
    )


def build_new_fact_rows(
    history_df: DataFrame,
    cities_df: DataFrame,
    fact_df: DataFrame,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
) -> DataFrame:
    """Build the rows that the run at `as_of` appends to the fact table.

    A key counts as published regardless of the date it is stored under. Each load has its own key
    block, so filtering on one day's key range lets the scan skip the other days' files. Imported keys
    may be scattered, so a Bloom filter keeps those out of the shuffle.
    """
    candidates_df = _filter_due_epoch_range(history_df, as_of, bands)
    published_df, _ = split_by_bloom_filter(
        filter_to_batch_range(fact_df, candidates_df, FACT.primary_key),
        candidates_df,
        FACT.primary_key,
    )
    return filter_unpublished_readings(
        get_due_readings(history_df, cities_df, as_of, bands), published_df
    )


def aggregate_by_city_day(fact_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate readings by city and local date."""
    return fact_df.groupBy(
        "city_id", L.local_date(col("datetime_local")).alias("date_local")
    ).agg(*aggregates)


def summarize_days(fact_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the daily means, sun times and any `extra_aggregates` for each city and local date."""
    return aggregate_by_city_day(
        fact_df, *daily_means(), *daily_sun_times(), *extra_aggregates
    )


def filter_unsummarized_days(summaries_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Keep the city-days that are not in the daily table."""
    return filter_new_rows(summaries_df, daily_df, DAILY.natural_key)


def with_daily_keys(summaries_df: DataFrame, key_block: int) -> DataFrame:
    """Project summaries onto the daily table schema, with surrogate keys from `key_block`."""
    return assign_surrogate_keys(
        summaries_df.select(DAILY.attributes),
        DAILY.primary_key,
        DAILY.natural_key,
        key_block,
    )


def build_new_daily_rows(
    fact_df: DataFrame,
    dim_city_df: DataFrame,
    daily_df: DataFrame,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
) -> DataFrame:
    """Build the rows that the run at `as_of` appends to the daily table, without surrogate keys.

    Covers unsummarized days from the previous local day onward for cities in the scheduled band.
    There is no upper bound because the fact table should only contain complete days. Readings are
    aggregated before both joins, so cities with many readings do not cause skew.
    """
    earliest_date = min(
        served_dates(as_of, bands), default=L.to_naive_utc(as_of).date()
    )
    recent_df = fact_df.filter(
        col("datetime_local")
        >= L.timestamp_ntz_literal(datetime.combine(earliest_date, time()))
    )
    band_cities_df = filter_offset_band(dim_city_df, as_of, bands)
    summaries_df = summarize_days(recent_df).join(band_cities_df, "city_id")
    due_df = filter_since_previous_local_day(summaries_df, as_of, "date_local").select(
        DAILY.attributes
    )
    return filter_unsummarized_days(
        due_df, daily_df.filter(col("date_local") >= earliest_date)
    )


def get_overdue_days(
    fact_df: DataFrame,
    dim_city_df: DataFrame,
    daily_df: DataFrame,
    as_of: datetime,
    bands: Sequence[Band] = BANDS,
) -> DataFrame:
    """Return all missing daily summaries that were due at or before `as_of`, without surrogate keys."""
    summaries_df = summarize_days(fact_df).join(dim_city_df, "city_id")
    closed_days_df = summaries_df.filter(
        _is_day_closed(col("date_local"), as_of, bands)
    )
    return filter_unsummarized_days(closed_days_df.select(DAILY.attributes), daily_df)


def _is_day_closed(day: Column, as_of: datetime, bands: Sequence[Band]) -> Column:
    return closing_epoch(day, col("utc_offset"), bands) <= L.epoch_seconds(
        L.timestamp_ntz_literal(as_of)
    )


def _filter_due_epoch_range(
    history_df: DataFrame, as_of: datetime, bands: Sequence[Band]
) -> DataFrame:
    return history_df.filter(
        col("datetime_unix").between(*get_due_epoch_range(as_of, bands))
    )


def _to_epoch_seconds(timestamp: datetime) -> int:
    return (L.to_naive_utc(timestamp) - L.EPOCH) // timedelta(seconds=1)


def _previous_local_day_bounds(
    as_of: datetime, utc_offset: Column
) -> tuple[Column, Column]:
    end = L.local_midnight(L.local_now(as_of, utc_offset))
    return L.previous_day(end), end
