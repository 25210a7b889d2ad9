"""Forecast each city's mean temperature over the next six hours.

The period-over-period change is regressed on the city's average change at that time of day and on
the previous period's temperature anomaly. Each time of day has its own coefficients, shared by all
cities. Spark aggregates the normal equations, so only a few dozen numbers are collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from obsmart.functions.localtime import DAY, HOUR, epoch_to_utc, timestamp_ntz_literal
from obsmart.functions.measures import exact_mean
from obsmart.sources.scratch import materialize

PERIOD_SECONDS = 6 * HOUR
_PERIODS_PER_DAY = DAY // PERIOD_SECONDS
_LOOKBACK_DAYS = 14
# In degrees. Larger changes come from faulty sensors and are clipped so they do not distort the fit.
_MAX_CHANGE = 15.0
_RIDGE_PENALTY = 1.0
_NUM_FEATURES = 4


def forecast_temperatures(readings_df: DataFrame, split: datetime) -> DataFrame:
    """Train on the local periods before `split` and forecast each later period whose previous period has data.

    `readings_df` holds staging rows, one per reading. A forecast only uses readings from before its period.
    """
    periods_df = materialize(
        _with_features(_aggregate_period_means(readings_df)), "periods"
    )
    is_forecast_period = col("period_local") >= timestamp_ntz_literal(split)
    is_training_period = epoch_to_utc(
        (col("period") + 1) * PERIOD_SECONDS
    ) <= timestamp_ntz_literal(split)
    coefficient_matrix = array(
        *map(lit, _fit_ridge(periods_df.filter(is_training_period)).tolist())
    )
    coefficients = get(coefficient_matrix, "time_of_day")
    predicted_change = sum(
        coefficients[index] * col("features")[index] for index in range(_NUM_FEATURES)
    )
    return periods_df.filter(is_forecast_period).select(
        "city_id",
        "period_local",
        col("temperature").alias("actual_temperature"),
        col("previous").alias("previous_temperature"),
        (col("previous") + predicted_change).alias("forecast_temperature"),
    )


def _aggregate_period_means(readings_df: DataFrame) -> DataFrame:
    period = floor((col("dt") + col("timezone")) / PERIOD_SECONDS).alias("period")
    return readings_df.groupBy("city_id", period).agg(
        exact_mean("main_temp").alias("temperature")
    )


def _with_features(periods_df: DataFrame) -> DataFrame:
    """Keep periods whose previous period has data, adding the target `change` and the lagged `features`."""
    lag_window = Window.partitionBy("city_id").orderBy("period").rangeBetween(-1, -1)
    lagged_df = periods_df.withColumn(
        "previous", F.max("temperature").over(lag_window)
    ).filter("previous is not null")
    lagged_df = lagged_df.withColumns(
        {
            "period_local": epoch_to_utc(col("period") * PERIOD_SECONDS),
            "time_of_day": pmod("period", lit(_PERIODS_PER_DAY)).cast("int"),
            "change": _clip_change(col("temperature") - col("previous")),
        }
    )
    time_of_day_window = Window.partitionBy("city_id", "time_of_day").orderBy("period")
    lookback_window = time_of_day_window.rangeBetween(
        -_LOOKBACK_DAYS * _PERIODS_PER_DAY, -1
    )
    avg_change = avg("change").over(lookback_window)
    anomaly = _clip_change(col("previous") - avg("previous").over(lookback_window))
    # Cold start: a city with no lookback history gets the mean change of all such cities.
    features = when(avg_change.isNull(), lit([1.0, 0.0, 0.0, 0.0]))
    return lagged_df.withColumn(
        "features", features.otherwise(array(lit(1.0), lit(1.0), avg_change, anomaly))
    )


def _fit_ridge(periods_df: DataFrame) -> np.ndarray:
    """Fit ridge coefficients for each time of day. With no training data they are zero, predicting no change."""
    features = [col("features")[index] for index in range(_NUM_FEATURES)]
    cross_products = array(
        *(F.sum(a * b) for a in features for b in (*features, col("change")))
    )
    coefficients = np.zeros((_PERIODS_PER_DAY, _NUM_FEATURES))
    for time_of_day, sums in (
        periods_df.groupBy("time_of_day").agg(cross_products).collect()
    ):
        equations = np.reshape(sums, (_NUM_FEATURES, _NUM_FEATURES + 1))
        coefficients[time_of_day] = np.linalg.solve(
            equations[:, :-1] + _RIDGE_PENALTY * np.eye(_NUM_FEATURES), equations[:, -1]
        )
    return coefficients


def _clip_change(change: Column) -> Column:
    return least(greatest(change.cast("double"), lit(-_MAX_CHANGE)), lit(_MAX_CHANGE))
