"""Per-host baselines fitted on historical data, and anomaly scoring against them."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    lit,
    pandas_udf,
    size,
    sort_array,
    stddev_pop,
    transform,
    try_divide,
    var_pop,
    when,
)

from fleetgauge.config import CPU, MEMORY
from fleetgauge.functions.clock import MINUTE, bucket_start, utc_hour_of_day
from fleetgauge.functions.numbers import TOLERANCE, clamp
from fleetgauge.operators.ordered import MergeableAggregate
from fleetgauge.operators.percentiles import (
    compute_hot_group_percentiles,
    nearest_rank_percentile,
)
from fleetgauge.operators.skew import HotGroups, find_hot_groups, skew_aware_join
from fleetgauge.sources.workspace import checkpoint_reliably

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_STDDEV = 1.4826

_CLIPPED_SCHEMA = "sample_count bigint, kept_count bigint, round_count int, baseline double, spread double"


def clipped_baselines(samples: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each host's mean and standard deviation, sigma clipping until no outliers remain.

    Non-skewed hosts fit in a single array and are clipped in memory without further shuffles. Hot
    hosts are clipped by iterative aggregation instead.
    """

    @pandas_udf(_CLIPPED_SCHEMA)
    def sigma_clip_udf(host_values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_values(values, num_stddevs) for values in host_values]
        )

    def clip_in_memory(df: DataFrame) -> DataFrame:
        per_host = df.groupBy("host").agg(collect_list("metric_value").alias("values"))
        return per_host.select(
            "host", sigma_clip_udf("values").alias("clipped")
        ).select("host", "clipped.*")

    values = samples.select("host", "metric_value")
    hot_groups = find_hot_groups(values, ["host"])
    if hot_groups is None:
        clipped = clip_in_memory(values)
    else:
        hot_values, other_values = hot_groups.split(values)
        clipped = clip_in_memory(other_values).unionByName(
            _clip_by_aggregation(hot_values, hot_groups, num_stddevs)
        )
    return clipped.withColumn(
        "suggested_threshold", col("baseline") + num_stddevs * col("spread")
    )


def _clip_values(
    values: np.ndarray, num_stddevs: float
) -> tuple[int, int, int, float, float]:
    inliers, iterations = np.sort(values), 0
    while True:
        mean = np.clip(inliers.mean(), inliers[0], inliers[-1])
        stddev = np.sqrt(np.mean((inliers - mean) ** 2))
        is_outlier = np.abs(inliers - mean) > num_stddevs * stddev + TOLERANCE
        if not is_outlier.any():
            return len(values), len(inliers), iterations, mean, stddev
        inliers = inliers[~is_outlier]
        iterations = iterations + 1


def _clip_by_aggregation(
    values: DataFrame, hot_groups: HotGroups, num_stddevs: float
) -> DataFrame:
    """Sigma-clip hot hosts. Inliers always form an interval, so an iteration needs only one state row per host."""
    value = col("metric_value")

    def is_outlier(col_name: str) -> Column:
        return (
            F.abs(col(col_name) - col("baseline"))
            > num_stddevs * col("spread") + TOLERANCE
        )

    values = checkpoint_reliably(values)
    inliers = values.withColumn("sample_count", lit(None).cast("long"))
    converged_dfs = []
    while True:
        state = checkpoint_reliably(
            inliers.groupBy("host").agg(
                coalesce(F.max("sample_count"), count("*")).alias("sample_count"),
                count("*").alias("kept_count"),
                lit(len(converged_dfs)).alias("round_count"),
                clamp(avg(value), F.min(value), F.max(value)).alias("baseline"),
                stddev_pop(value).alias("spread"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        has_outliers = is_outlier("low") | is_outlier("high")
        converged_dfs.append(state.where(~has_outliers).drop("low", "high"))
        if state.where(has_outliers).isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        unconverged = hot_groups.look_up(values, state.where(has_outliers), "inner")
        inliers = unconverged.where(
            value.between(col("low"), col("high")) & ~is_outlier("metric_value")
        )


def fit_hourly_baselines(loads: DataFrame, min_points: int = 5) -> DataFrame:
    """Compute the median load and scaled MAD (floored at 1) per host and UTC hour of day."""
    keys = ["host", "hour_of_day"]
    history = loads.select(
        "host", utc_hour_of_day("point_time").alias("hour_of_day"), "avg_value"
    )

    def fit_small_groups(df: DataFrame) -> DataFrame:
        groups = df.groupBy(*keys).agg(
            sort_array(collect_list("avg_value")).alias("loads")
        )
        deviations = sort_array(
            transform("loads", lambda load: F.abs(load - col("expected_value")))
        )
        return groups.withColumn(
            "expected_value", nearest_rank_percentile(col("loads"), 50)
        ).select(
            *keys,
            size("loads").alias("sample_count"),
            "expected_value",
            nearest_rank_percentile(deviations, 50).alias("mad"),
        )

    def fit_hot_groups(df: DataFrame, hot_groups: HotGroups) -> DataFrame:
        medians = checkpoint_reliably(
            compute_hot_group_percentiles(
                df, hot_groups, "avg_value", {"expected_value": 50}
            ).drop("sample_count")
        )
        deviation = F.abs(col("avg_value") - col("expected_value"))
        deviations = hot_groups.look_up(df, medians, "inner").withColumn(
            "deviation", deviation
        )
        return compute_hot_group_percentiles(
            deviations,
            hot_groups,
            "deviation",
            {"mad": 50},
            {"expected_value": MergeableAggregate.min("expected_value")},
        )

    hot_groups = find_hot_groups(history, keys)
    if hot_groups is None:
        baselines = fit_small_groups(history)
    else:
        hot_rows, other_rows = hot_groups.split(history)
        baselines = fit_small_groups(other_rows).unionByName(
            fit_hot_groups(hot_rows, hot_groups)
        )
    spread = greatest(MAD_TO_STDDEV * col("mad"), lit(1.0))
    return baselines.where(col("sample_count") >= min_points).select(
        *keys, "expected_value", spread.alias("spread")
    )


def score_against_hourly_baselines(
    loads: DataFrame, baselines: DataFrame, score_threshold: float = 3.5
) -> DataFrame:
    """Compute each point's robust z-score against its host's hourly baseline, or null if there is none."""
    points = loads.withColumn("hour_of_day", utc_hour_of_day("point_time"))
    z_score = (col("avg_value") - col("expected_value")) / col("spread")
    return (
        skew_aware_join(points, baselines, ["host", "hour_of_day"], "left")
        .select(*loads.columns, "expected_value", "spread", z_score.alias("score"))
        .withColumn(
            "is_anomaly",
            coalesce(F.abs("score") > score_threshold + TOLERANCE, lit(False)),
        )
    )


def cpu_memory_minutes(samples: DataFrame) -> DataFrame:
    """Return mean CPU and memory usage per host and minute, for minutes that have both metrics."""

    def metric_mean(metric_name: str) -> Column:
        return avg(when(col("metric_name") == metric_name, col("metric_value")))

    by_minute = samples.groupBy(
        "host", bucket_start("sample_time", MINUTE).alias("minute_start")
    )
    return by_minute.agg(
        metric_mean(CPU).alias("cpu_avg"), metric_mean(MEMORY).alias("mem_avg")
    ).where(col("cpu_avg").isNotNull() & col("mem_avg").isNotNull())


def fit_joint_baselines(minute_means: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Fit each host's CPU/memory means and covariance. Adding 1 to both variances keeps the matrix invertible."""
    baselines = minute_means.groupBy("host").agg(
        count("*").alias("minute_count"),
        avg("cpu_avg").alias("cpu_mean"),
        avg("mem_avg").alias("mem_mean"),
        (var_pop("cpu_avg") + 1).alias("cpu_variance"),
        (var_pop("mem_avg") + 1).alias("mem_variance"),
        covar_pop("cpu_avg", "mem_avg").alias("covariance"),
    )
    return baselines.where(col("minute_count") >= min_minutes)


def score_against_joint_baselines(
    minute_means: DataFrame, baselines: DataFrame, score_threshold: float = 13.8
) -> DataFrame:
    """Score each minute by squared Mahalanobis distance. About 0.1% of scores exceed 13.8 by chance."""
    cpu_delta = col("cpu_avg") - col("cpu_mean")
    mem_delta = col("mem_avg") - col("mem_mean")
    cpu_variance, mem_variance, covariance = map(
        col, ("cpu_variance", "mem_variance", "covariance")
    )
    score = try_divide(
        mem_variance * cpu_delta * cpu_delta
        - 2 * covariance * cpu_delta * mem_delta
        + cpu_variance * mem_delta * mem_delta,
        cpu_variance * mem_variance - covariance * covariance,
    )
    scored = minute_means.join(baselines, "host").select(
        *minute_means.columns, score.alias("score")
    )
    return scored.withColumn("is_anomaly", col("score") > score_threshold)
