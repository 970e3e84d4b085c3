"""Backtesting of candidate window and threshold settings on historical samples before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import bucket_number
from fleetgauge.functions.numbers import DECIMAL_PATTERN
from fleetgauge.functions.text import full_match_or_null, is_blank, strip

# Distinct settings are collected to the driver, so their number is capped.
MAX_CANDIDATES = 10_000


def validate_settings(
    settings: DataFrame, defaults: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse each deployment's ``window_size`` and ``threshold``. Both are null if either is invalid."""
    parsed_size = full_match_or_null(col("window_seconds"), "0*[1-9][0-9]*").try_cast(
        "int"
    )
    parsed_threshold = full_match_or_null(
        strip(col("alert_threshold")), DECIMAL_PATTERN
    ).try_cast("double")
    window_size = when(is_blank("window_seconds"), defaults.window_seconds).otherwise(
        parsed_size
    )
    threshold = when(is_blank("alert_threshold"), float(defaults.threshold)).otherwise(
        parsed_threshold
    )
    is_valid = window_size.isNotNull() & threshold.isNotNull()
    return settings.select(
        "application_id",
        is_valid.alias("is_valid"),
        when(is_valid, window_size).alias("window_size"),
        when(is_valid, threshold).alias("threshold"),
    )


def backtest(
    settings: DataFrame, samples: DataFrame, defaults: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the windows and alerts each deployment would have produced, in one scan of the samples.

    Settings are a small configuration table, so their distinct values are inlined as literals in the
    query plan. Deployments with the same window size share one aggregation.
    """
    validated = validate_settings(settings, defaults)
    distinct_settings = (
        validated.filter("is_valid")
        .select("window_size", "threshold")
        .distinct()
        .take(MAX_CANDIDATES + 1)
    )
    if len(distinct_settings) > MAX_CANDIDATES:
        raise ValueError(
            f"a backtest compares at most {MAX_CANDIDATES} distinct settings at a time"
        )
    candidates: dict[int, list[float]] = {}
    for window_size, threshold in distinct_settings:
        candidates.setdefault(window_size, []).append(threshold)
    candidates = candidates or {defaults.window_seconds: [float(defaults.threshold)]}
    thresholds_by_size = map_from_arrays(
        lit(list(candidates)), lit(list(candidates.values()))
    )

    windows = (
        samples.withColumn("window_size", explode(lit(list(candidates))))
        .groupBy(
            "window_size", "host", bucket_number("sample_time", col("window_size"))
        )
        .agg(avg("metric_value").alias("mean"))
        .withColumn("threshold", explode(thresholds_by_size[col("window_size")]))
    )
    is_alert = col("mean") > col("threshold")
    per_host = windows.groupBy("window_size", "threshold", "host").agg(
        F.count("*").alias("windows"),
        count_if(is_alert).alias("alerts"),
        count_if(is_alert & (col("mean") > defaults.critical_above)).alias("critical"),
    )
    counts = {
        "window_count": F.sum("windows"),
        "alert_count": F.sum("alerts"),
        "critical_count": F.sum("critical"),
        "alerted_hosts": count_if(col("alerts") > 0),
    }
    results = per_host.groupBy("window_size", "threshold").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return validated.join(results, ["window_size", "threshold"], "left").select(
        *validated.columns,
        *[when(col("is_valid"), coalesce(name, lit(0))).alias(name) for name in counts],
    )
