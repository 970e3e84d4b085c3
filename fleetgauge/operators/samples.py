"""Sample validity filters, plus the deduplication and per-minute means that most series analyses start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by

from fleetgauge.functions.clock import MINUTE, bucket_number, bucket_start_from_number
from fleetgauge.functions.numbers import clamp, is_finite
from fleetgauge.functions.text import is_blank
from fleetgauge.operators.ordered import aggregate_by_timestamp

SERIES_KEY = ("host", "metric_name")


def filter_named_samples(samples_df: DataFrame) -> DataFrame:
    return samples_df.filter(~is_blank("host") & ~is_blank("metric_name"))


def filter_valid_samples(samples_df: DataFrame) -> DataFrame:
    """Keep samples with a host, a metric name and a finite value. Values are not range-checked."""
    return filter_named_samples(samples_df).filter(is_finite("metric_value"))


def filter_timestamped_samples(samples_df: DataFrame, *metric_names: str) -> DataFrame:
    """Keep valid samples with a non-null timestamp, optionally restricted to ``metric_names``."""
    if metric_names:
        samples_df = samples_df.filter(col("metric_name").isin(*metric_names))
    return filter_valid_samples(samples_df).filter(col("sample_time").isNotNull())


def deduplicate_by_timestamp(samples_df: DataFrame) -> DataFrame:
    """Keep the last received value per host and timestamp, partitioned into time blocks."""
    return aggregate_by_timestamp(
        samples_df,
        ["host"],
        "sample_time",
        max_by("metric_value", "sample_id").alias("metric_value"),
    )


def compute_minute_means(
    samples_df: DataFrame, keys: Sequence[str] = ("host",)
) -> DataFrame:
    """Compute the mean value per key and epoch ``minute``, as ``avg_value``.

    The result has at most 1,440 rows per key per day regardless of sample volume, so window
    functions partitioned by key are safe.
    """
    # Clamp so that floating-point summation error can't make a constant series' means differ.
    mean = clamp(avg("metric_value"), F.min("metric_value"), F.max("metric_value"))
    return samples_df.groupBy(
        *keys, bucket_number("sample_time", MINUTE).alias("minute")
    ).agg(mean.alias("avg_value"))


def minute_start(minute: Column | str = "minute") -> Column:
    """Convert an epoch minute from ``compute_minute_means`` to its start timestamp."""
    return bucket_start_from_number(
        col(minute) if isinstance(minute, str) else minute, MINUTE
    ).alias("minute_start")
