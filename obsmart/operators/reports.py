"""Star schema reports that go beyond the daily table's simple means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    degrees,
    floor,
    greatest,
    lit,
    min_by,
    pmod,
    radians,
    sin,
    try_divide,
    unix_date,
    when,
)

from obsmart.functions.measures import exact_mean
from obsmart.model import DAILY, DECIMAL
from obsmart.operators.marts import aggregate_by_city_day
from obsmart.operators.relational import salted_join
from obsmart.sources.scratch import materialize

# Wind directions are summed as fixed-point unit vectors, so the result is independent of row order.
_FIXED_POINT_SCALE = 1_000_000
# Shards are small because each neighbour pair fans out to one row per stored day of the neighbour.
_PAIRS_PER_SHARD = 2_000


def compute_daily_extremes(fact_df: DataFrame) -> DataFrame:
    """Compute the true minimum and maximum temperature, peak gust and prevailing wind per city-day.

    The prevailing direction is the circular mean in whole degrees: 350 and 10 give 0, whereas the
    daily table has 180. It is null if the directions cancel out.
    """
    angle = radians("wind_direction")
    east, north = [
        F.sum(floor(component * _FIXED_POINT_SCALE + 0.5))
        for component in (sin(angle), cos(angle))
    ]
    bearing = pmod(floor(degrees(atan2(east, north)) + 0.5), lit(360))
    exceeds_rounding_error = greatest(F.abs(east), F.abs(north)) > count(
        "wind_direction"
    )
    return aggregate_by_city_day(
        fact_df.dropna(subset=["city_id", "datetime_local"]),
        count("*").alias("readings"),
        F.min("temperature_min").alias("lowest_temperature"),
        F.max("temperature_max").alias("highest_temperature"),
        F.max("wind_gust").alias("peak_gust"),
        when(exceeds_rounding_error, bearing)
        .cast("int")
        .alias("prevailing_wind_direction"),
    )


def deduplicate_daily_temperatures(daily_df: DataFrame) -> DataFrame:
    """Return one non-null mean temperature per city and date, from the row with the lowest primary key."""
    non_null_df = daily_df.dropna(subset=[*DAILY.natural_key, "temperature_daily"])
    first_temperature = min_by("temperature_daily", DAILY.primary_key)
    return non_null_df.groupBy(*DAILY.natural_key).agg(
        first_temperature.alias("temperature_daily")
    )


def aggregate_country_temperatures(
    daily_df: DataFrame, dim_city_df: DataFrame
) -> DataFrame:
    """Compute the mean, min and max city temperature per country and date. Unknown cities get a null country."""
    city_days_df = deduplicate_daily_temperatures(daily_df).join(
        dim_city_df, "city_id", "left"
    )
    return city_days_df.groupBy("country_code", "date_local").agg(
        count("*").alias("cities"),
        exact_mean("temperature_daily").alias("mean_temperature"),
        F.min("temperature_daily").alias("coldest_temperature"),
        F.max("temperature_daily").alias("warmest_temperature"),
    )


def compute_temperature_anomalies(
    daily_df: DataFrame, days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute each city-day's deviation from the mean temperature of the preceding `days` calendar days.

    `baseline` and `anomaly` are null unless at least `min_days` of those days have a temperature.
    """
    trailing_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("date_local"))
        .rangeBetween(-days, -1)
    )
    day_count = count("*").over(trailing_window)
    baseline = when(
        day_count >= min_days,
        try_divide(F.sum("temperature_daily").over(trailing_window), day_count).cast(
            DECIMAL
        ),
    )
    return (
        deduplicate_daily_temperatures(daily_df)
        .withColumns({"baseline_days": day_count, "baseline": baseline})
        .withColumn("anomaly", col("temperature_daily") - col("baseline"))
    )


def compute_neighbour_deviations(
    daily_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Compute each city-day's deviation from the mean temperature of its `find_nearest_cities` neighbours.

    A persistent deviation suggests a badly placed or miscalibrated thermometer.
    """
    temperatures_df = deduplicate_daily_temperatures(daily_df)
    # Cities that share coordinates all get the same few neighbours, which skews the join key.
    pairs_df = materialize(
        neighbours_df.select("city_id", "neighbour_id"), "neighbour-pairs"
    )
    neighbour_days_df = temperatures_df.withColumnRenamed("city_id", "neighbour_id")
    joined_df = salted_join(
        pairs_df,
        neighbour_days_df,
        "neighbour_id",
        spread_by="city_id",
        rows_per_shard=_PAIRS_PER_SHARD,
    )
    neighbour_means_df = joined_df.groupBy(*DAILY.natural_key).agg(
        count("*").alias("neighbours"),
        exact_mean("temperature_daily").alias("neighbour_temperature"),
    )
    deviation = col("temperature_daily") - col("neighbour_temperature")
    return temperatures_df.join(neighbour_means_df, list(DAILY.natural_key)).withColumn(
        "deviation", deviation
    )
