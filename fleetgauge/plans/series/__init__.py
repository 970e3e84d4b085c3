"""Per-host time series analysis: percentiles, resampling, rates, smoothing, breach episodes and change points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import DEFAULT_RULES, NETWORK_BYTES, Rules
from fleetgauge.functions.clock import HOUR, bucket_start
from fleetgauge.operators import breaches, segments, series
from fleetgauge.operators.percentiles import compute_exact_percentiles
from fleetgauge.operators.samples import SERIES_KEY
from fleetgauge.plans import inputs
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.workspace import make_unique_path


def host_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact hourly p50, p95 and p99 per host and metric."""
    hourly_df = inputs.samples(spark, data_dir).select(
        *SERIES_KEY,
        bucket_start("sample_time", HOUR).alias("hour_start"),
        "metric_value",
    )
    return compute_exact_percentiles(
        hourly_df,
        [*SERIES_KEY, "hour_start"],
        "metric_value",
        {"p50": 50, "p95": 95, "p99": 99},
    )


def chart_decimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for charting, preserving spikes."""
    return series.decimate(inputs.samples(spark, data_dir))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one-minute intervals, filling short gaps and leaving outages unfilled."""
    return series.fill_gaps(inputs.samples(spark, data_dir))


def time_weighted_avg(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute time-weighted CPU averages to avoid bias from irregular sampling and duplicate samples."""
    return series.compute_time_weighted_averages(
        inputs.read_cpu_samples(spark, data_dir), rules=rules
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network bytes per second from the cumulative counter, handling counter resets."""
    return series.counter_rates(inputs.samples(spark, data_dir, NETWORK_BYTES))


def smoothed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average of each host's CPU load with a five-minute time constant."""
    return series.compute_ema(inputs.read_cpu_samples(spark, data_dir))


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each host's metrics."""
    return series.compute_correlations(inputs.samples(spark, data_dir))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes when a host's CPU deviates sharply from the prior 15 minutes, even below the threshold."""
    return breaches.detect_anomalies(inputs.read_cpu_samples(spark, data_dir))


def breach_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group consecutive minutes of CPU breach into episodes with a duration, peak and severity."""
    return breaches.find_breach_episodes(
        inputs.read_cpu_samples(spark, data_dir), rules
    )


def status_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per host and hour to detect flapping around the threshold."""
    return breaches.detect_flapping(inputs.points(spark, data_dir))


def daily_breach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed time and time in breach per host and day."""
    return breaches.time_in_breach(inputs.points(spark, data_dir))


def series_compression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compress and archive CPU series as piecewise-constant segments with a maximum error of 2.5 points."""
    return save_parquet(
        segments.compress_series(inputs.read_cpu_samples(spark, data_dir)),
        output or make_unique_path(spark, "archive"),
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each host's CPU history at persistent level shifts, such as those after a deployment."""
    return segments.segment_by_change_points(inputs.read_cpu_samples(spark, data_dir))
