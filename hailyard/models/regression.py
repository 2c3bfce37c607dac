"""A linear regression forecast of citywide next-hour demand."""

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hailyard.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    day_and_hour_columns,
    day_of_week,
    in_hour_range,
)
from hailyard.models.holdout import split
from hailyard.operators.demand import get_hour_range, trips_per_hour
from hailyard.plans.scratch import materialize


def demand_regression(trips: DataFrame) -> DataFrame:
    """Forecast each of the last 336 hours from the previous hour's trip count, the hour of day and the weekday.

    Fits ordinary least squares on all earlier hours, treating hours without trips as 0. Forecasts may be negative.
    """
    series = materialize(
        trips_per_hour(trips).select("*", *day_and_hour_columns(), day_of_week())
    )
    train_hours, holdout_hours = split(get_hour_range(series)[1:])

    group_stats = (
        series.filter(in_hour_range(train_hours))
        .groupBy("hour", "day_of_week")
        .agg(
            F.count("*").alias("hours"),
            F.avg("prev_hour_trips").alias("mean_x"),
            F.avg("trips").alias("mean_y"),
            F.regr_sxx("trips", "prev_hour_trips").alias("sxx"),
            F.regr_sxy("trips", "prev_hour_trips").alias("sxy"),
        )
    )
    slope, hour_coefs, dow_coefs = _solve_least_squares(group_stats.collect())
    predicted = (
        slope * F.col("prev_hour_trips")
        + F.lit(hour_coefs)[F.col("hour")]
        + F.lit(dow_coefs)[F.col("day_of_week") - 1]
    )
    return series.filter(in_hour_range(holdout_hours)).select(
        "day", "hour", "trips", "prev_hour_trips", predicted.alias("predicted_trips")
    )


def _solve_least_squares(groups: list[Row]) -> tuple[float, list[float], list[float]]:
    """Solve for the slope, 24 hour effects and 7 weekday effects from the moments of the 168 hour-of-week groups.

    The previous hour's trip count is the only feature that varies within a group, so the squared error decomposes into
    the error of the group means, weighted by group size, plus one equation for the within-group slope. The hour
    effects absorb the intercept.
    """
    design = np.zeros((len(groups) + 1, 1 + HOURS_PER_DAY + DAYS_PER_WEEK))
    target = np.zeros(len(groups) + 1)
    for row, group in enumerate(groups):
        weight = math.sqrt(group.hours)
        design[row, [0, 1 + group.hour, HOURS_PER_DAY + group.day_of_week]] = (
            weight * group.mean_x,
            weight,
            weight,
        )
        target[row] = weight * group.mean_y
    if sqrt_sxx := math.sqrt(sum(group.sxx for group in groups)):
        design[-1, 0], target[-1] = (
            sqrt_sxx,
            sum(group.sxy for group in groups) / sqrt_sxx,
        )
    slope, *effects = np.linalg.lstsq(design, target, rcond=None)[0].tolist()
    return slope, effects[:HOURS_PER_DAY], effects[HOURS_PER_DAY:]
