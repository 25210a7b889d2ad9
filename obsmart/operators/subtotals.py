"""Cube of readings by country, condition group and local date, including all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, struct, when

from obsmart.functions.localtime import epoch_date
from obsmart.functions.measures import rounded_quotient
from obsmart.operators.relational import join_dimension
from obsmart.sources.scratch import materialize

_GROUPING_FLAGS = {
    "country_code": "all_countries",
    "condition_group": "all_groups",
    "date_local": "all_dates",
}


def build_condition_cube(readings_df: DataFrame, dim_city_df: DataFrame) -> DataFrame:
    """Compute the reading count, distinct city count, and exact mean and lower median temperature per cube cell.

    `readings_df` holds one staging row per reading. Each cell groups by a subset of the three dimensions
    and rolls up the others, which are set to null and flagged. Unknown cities get a null country.

    Medians come from per-temperature counts, so even the grand total never sorts individual readings.
    """
    local_date = epoch_date(col("dt") + col("timezone")).alias("date_local")
    projected_df = readings_df.select(
        "city_id",
        "dt",
        col("weather_main").alias("condition_group"),
        local_date,
        "main_temp",
    )
    countries_df = dim_city_df.select("city_id", "country_code")
    joined_df = join_dimension(
        materialize(projected_df, "readings"),
        countries_df,
        "city_id",
        spread_by="dt",
        how="left",
    )

    cumulative_window = Window.partitionBy("cell").orderBy("main_temp")
    cell_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_median = 2 * F.sum("readings").over(cumulative_window) >= F.sum(
        "readings"
    ).over(cell_window)
    temperatures = (
        _count_readings_by(joined_df, "main_temp")
        .withColumn("reaches_middle", reaches_median)
        .groupBy("cell")
    )
    temperatures = temperatures.agg(
        F.sum("readings").alias("readings"),
        rounded_quotient(
            F.sum(col("main_temp") * col("readings")), F.sum("readings")
        ).alias("mean_temperature"),
        F.min(when(col("reaches_middle"), col("main_temp"))).alias(
            "median_temperature"
        ),
    )
    city_counts_df = (
        _count_readings_by(joined_df, "city_id")
        .groupBy("cell")
        .agg(count("*").alias("cities"))
    )
    cube_df = temperatures.join(city_counts_df, "cell")
    return cube_df.select(
        "cell.*", "readings", "cities", "mean_temperature", "median_temperature"
    )


def _count_readings_by(df: DataFrame, column: str) -> DataFrame:
    """Count readings per cube `cell` and value of `column`."""
    base_counts_df = df.groupBy(*_GROUPING_FLAGS, column).count()
    grouping_sets = [
        [*dims, column]
        for size in range(len(_GROUPING_FLAGS) + 1)
        for dims in combinations(_GROUPING_FLAGS, size)
    ]
    flags = [
        (grouping(name) == 1).alias(flag) for name, flag in _GROUPING_FLAGS.items()
    ]
    counts_df = base_counts_df.groupingSets(
        grouping_sets, *_GROUPING_FLAGS, column
    ).agg(*flags, F.sum("count").alias("readings"))
    return counts_df.select(
        struct(*_GROUPING_FLAGS, *_GROUPING_FLAGS.values()).alias("cell"),
        column,
        "readings",
    )
