"""Conversions between Unix epoch seconds, UTC offsets and local dates.

Every wall-clock time, UTC or local, is a `timestamp_ntz`. None of these expressions depends on the
session time zone, so results are the same on any cluster, including across DST transitions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1)
HOUR = 3600
DAY = 24 * HOUR


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. `lit(dt)` would interpret it in the system time zone."""
    return lit(to_naive_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def epoch_to_utc(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC wall-clock time."""
    return timestamp_add("SECOND", seconds, timestamp_ntz_literal(EPOCH))


def epoch_to_local(seconds: Column, offset_seconds: Column) -> Column:
    """Convert epoch seconds to the wall-clock time at an exact offset east of UTC."""
    return epoch_to_utc(seconds.cast("bigint") + offset_seconds)


def epoch_seconds(timestamp: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock time; the inverse of `epoch_to_utc`."""
    return (timestamp - timestamp_ntz_literal(EPOCH)).cast("bigint")


def to_instant(utc_timestamp: Column) -> Column:
    """Convert a UTC wall-clock time to the time-zone-aware `timestamp` that watermarks require."""
    return timestamp_seconds(
        (utc_timestamp - timestamp_ntz_literal(EPOCH)).cast("decimal(19,6)")
    )


def offset_hours(offset_seconds: Column) -> Column:
    """Convert an offset to whole hours, truncating toward zero: +5:30 gives 5 and -3:30 gives -3."""
    return call_function("div", offset_seconds, lit(HOUR)).cast("int")


def offset_zone_name(hours: Column) -> Column:
    """Return the time zone name for a fixed whole-hour offset. The sign is inverted: +7 is `Etc/GMT-7`."""
    return concat(
        when(hours > 0, "Etc/GMT-").otherwise("Etc/GMT+"), F.abs(hours).cast("string")
    )


def local_now(as_of: datetime, hours: Column) -> Column:
    """Convert the UTC time `as_of` to local time at an offset of `hours` east of UTC."""
    return timestamp_add("HOUR", hours, timestamp_ntz_literal(as_of))


def local_date(timestamp: Column) -> Column:
    """Return the calendar date of a wall-clock time."""
    return timestamp.cast("date")


def local_midnight(timestamp: Column) -> Column:
    """Truncate a wall-clock time to the start of its day."""
    return local_date(timestamp).cast("timestamp_ntz")


def previous_day(timestamp: Column) -> Column:
    """Return the same wall-clock time one day earlier."""
    return timestamp - expr("INTERVAL 1 DAY")


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC calendar date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))
