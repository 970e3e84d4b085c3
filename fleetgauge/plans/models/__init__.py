"""Models fitted on history and evaluated on later data: baselines, anomaly scores, clusters and forecasts."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgauge.config import CPU, DEFAULT_RULES, DISK, MEMORY, Rules
from fleetgauge.functions.clock import DAY, TimeRange
from fleetgauge.models import baselines, breach_risk, forecasts, profiles
from fleetgauge.operators.points import select_host_loads
from fleetgauge.plans import inputs
from fleetgauge.plans.inputs import AS_OF
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.workspace import checkpoint_reliably, make_unique_path

_log = logging.getLogger(__name__)

# Minute-level models hold out the last 30 minutes from training for evaluation.
_HOLDOUT_PERIOD = timedelta(minutes=30)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a CPU baseline and threshold for each host, excluding outliers."""
    return baselines.clipped_baselines(inputs.read_cpu_samples(spark, data_dir))


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Fit and save hour-of-day load baselines per host, then score points since the start of yesterday."""
    loads_df = select_host_loads(inputs.points(spark, data_dir))
    is_training = col("point_time") < lit(inputs.start_of_day(now, days_back=1))
    baselines_df = save_parquet(
        baselines.fit_hourly_baselines(loads_df.filter(is_training)),
        output or make_unique_path(spark, "baselines"),
    )
    return baselines.score_against_hourly_baselines(
        loads_df.filter(~is_training), baselines_df
    )


def multimetric_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Fit and save joint CPU and memory baselines per host, then score the last 30 minutes."""
    samples_df = inputs.samples(spark, data_dir, CPU, MEMORY)
    is_training = col("sample_time") < lit(now - _HOLDOUT_PERIOD)
    fitted_df = baselines.fit_joint_baselines(
        baselines.cpu_memory_minutes(samples_df.filter(is_training))
    )
    baselines_df = save_parquet(
        fitted_df, output or make_unique_path(spark, "joint-baselines")
    )
    return baselines.score_against_joint_baselines(
        baselines.cpu_memory_minutes(samples_df.filter(~is_training)), baselines_df
    )


def host_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign hosts to four clusters by daily load profile, and save the centroids."""
    assignments_df, centroids_df = profiles.cluster_profiles(
        profiles.daily_profiles(select_host_loads(inputs.points(spark, data_dir)))
    )
    save_parquet(
        centroids_df.coalesce(1), output or make_unique_path(spark, "profiles")
    )
    return assignments_df


def breach_prediction(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts breaches within five minutes; evaluate it on the last 30 minutes."""
    output = output or make_unique_path(spark, "breach-risk")
    holdout_range = TimeRange(
        now - _HOLDOUT_PERIOD, now - timedelta(minutes=breach_risk.HORIZON_MINUTES)
    )
    examples_df = checkpoint_reliably(
        breach_risk.build_examples(inputs.read_cpu_samples(spark, data_dir), rules)
    )
    model_path = f"{output}/model"
    is_trained = breach_risk.train(examples_df, holdout_range.start, model_path)
    scored_df = breach_risk.score(
        examples_df.filter(holdout_range.holds("minute_start")),
        model_path if is_trained else None,
    )
    _report(breach_risk.prediction_errors(scored_df), f"{output}/errors")
    return scored_df


def load_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Forecast each host's hourly load for yesterday from earlier days, and evaluate against actuals."""
    output = output or make_unique_path(spark, "forecast")
    loads_df = select_host_loads(inputs.points(spark, data_dir))
    forecast_range = TimeRange.after(inputs.start_of_day(now, days_back=1), DAY)
    forecast_df = forecasts.forecast_day(
        loads_df.filter(col("point_time") < lit(forecast_range.start)),
        forecast_range.start,
    )
    evaluation_df = save_parquet(
        forecasts.with_actuals(
            forecast_df, loads_df.filter(forecast_range.holds("point_time"))
        ),
        f"{output}/forecasts",
    )
    _report(forecasts.forecast_errors(evaluation_df), f"{output}/errors")
    return evaluation_df.select("host", "hour_start", "actual_value", "forecast_value")


def capacity_trend(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each host's disk usage growth over the last day and the hours until its disk is full."""
    return forecasts.capacity_trends(inputs.samples(spark, data_dir, DISK), now)


def _report(errors: DataFrame, path: str) -> None:
    _log.info(
        "Held-out errors, saved in %s: %s",
        path,
        save_parquet(errors, path).first().asDict(),
    )
