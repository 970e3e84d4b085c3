"""Forecasts of next-day hourly load and of the time until a disk is full."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from fleetgauge.functions.clock import (
    DAY,
    HOUR,
    TimeRange,
    bucket_start,
    seconds_between,
    bucket_start_from_number,
)
from fleetgauge.functions.numbers import zero_if_tiny
from fleetgauge.models.profiles import HOURS, hourly_totals

# Each hourly forecast is smoothed with the adjacent hours and shrunk towards the host's overall
# mean, which is weighted as PRIOR_POINTS observations.
NEIGHBOUR_WEIGHT = 0.5
PRIOR_POINTS = 0.5


def forecast_day(
    history: DataFrame, start: datetime, min_points: int = 24
) -> DataFrame:
    """Forecast each host's load for the 24 hours from ``start``, using its daily seasonality.

    ``flat_value``, the host's overall mean, is the naive baseline forecast.
    """
    overall_mean = col("sum") / col("points")

    def smoothed_total(field: str) -> Column:
        previous, current, following = (
            col("hours")[pmod(col("hour") + offset, lit(HOURS))][field]
            for offset in (-1, 0, 1)
        )
        return current + NEIGHBOUR_WEIGHT * (previous + following)

    host_totals = hourly_totals(history).filter(col("points") >= min_points)
    hour_buckets = TimeRange.after(start, DAY).buckets(HOUR)
    return host_totals.withColumn(
        "hour", explode(sequence(lit(hour_buckets[0]), lit(hour_buckets[-1])))
    ).select(
        "host",
        bucket_start_from_number(col("hour"), HOUR).alias("hour_start"),
        (
            (smoothed_total("sum") + PRIOR_POINTS * overall_mean)
            / (smoothed_total("points") + PRIOR_POINTS)
        ).alias("forecast_value"),
        overall_mean.alias("flat_value"),
    )


def with_actuals(forecasts: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the actual mean load for each forecast hour, or null if the hour has no data points."""
    actuals = loads.groupBy(
        "host", bucket_start("point_time", HOUR).alias("hour_start")
    ).agg(avg("avg_value").alias("actual_value"))
    return forecasts.join(actuals, ["host", "hour_start"], "left")


def forecast_errors(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the naive baseline."""
    actual = col("actual_value")
    return forecasts_with_actuals.agg(
        count(actual).alias("tested_rows"),
        avg(F.abs(col("forecast_value") - actual)).alias("model_error"),
        avg(F.abs(col("flat_value") - actual)).alias("baseline_error"),
    )


def capacity_trends(
    samples: DataFrame,
    now: datetime,
    history_seconds: int = DAY,
    capacity: float = 100.0,
) -> DataFrame:
    """Fit a linear trend to each host's recent samples and estimate the hours until it reaches ``capacity``."""
    hours_from_now = seconds_between(lit(now), "sample_time") / HOUR
    recent_samples = samples.filter(
        TimeRange.before(now, history_seconds).holds("sample_time")
    )
    trends = recent_samples.groupBy("host").agg(
        count_distinct("sample_time").alias("instants"),
        count("*").alias("sample_count"),
        zero_if_tiny(regr_slope("metric_value", hours_from_now)).alias(
            "slope_per_hour"
        ),
        regr_intercept("metric_value", hours_from_now).alias("level_now"),
    )
    level = col("level_now")
    slope = col("slope_per_hour")
    hours_to_full = when(level >= capacity, 0.0).when(
        slope > 0, try_divide(capacity - level, slope)
    )
    return (
        trends.filter(col("instants") >= 3)
        .drop("instants")
        .withColumn("hours_to_full", hours_to_full)
    )
