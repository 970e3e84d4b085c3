"""Time series transformations: downsampling, gap filling, time weighting, rates and smoothing.

Every function takes the output of ``samples.filter_timestamped_samples``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
)

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import (
    MICROS,
    MINUTE,
    bucket_number,
    bucket_start,
    floor_div,
    seconds_between,
)
from fleetgauge.functions.numbers import clamp, zero_if_tiny
from fleetgauge.operators.ordered import TIME_BLOCK_SECONDS, with_previous
from fleetgauge.operators.samples import (
    SERIES_KEY,
    deduplicate_by_timestamp,
    compute_minute_means,
    minute_start,
)
from fleetgauge.operators.spans import compute_hold_durations

# The EMA weights blocks relative to the end of a fixed-length era. An era is short enough that its
# smallest weight is still a normal double, while weights older than three eras underflow to zero.
_TIME_CONSTANTS_PER_ERA = 256
_LOOKBACK_ERAS = 3
# Approximate number of metrics that one task pairs with all other metrics, per host and minute.
METRICS_PER_BLOCK = 64


def decimate(samples: DataFrame, period_seconds: int = 10 * MINUTE) -> DataFrame:
    """Downsample for charting by keeping the first, last, min and max sample per series and period."""
    sample = struct("sample_time", "sample_id", "metric_value")

    def first_sample_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key.alias("rank"), sample.alias("sample")))["sample"]

    value = col("metric_value")
    selected_samples = samples.groupBy(
        *SERIES_KEY, bucket_number("sample_time", period_seconds)
    ).agg(
        array_distinct(
            array(
                F.min(sample),
                F.max(sample),
                first_sample_by(value),
                first_sample_by(-value),
            )
        ).alias("kept")
    )
    return selected_samples.select(*SERIES_KEY, inline("kept")).select(*samples.columns)


def fill_gaps(samples: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Resample each series to one minute, linearly interpolating short gaps and leaving longer ones unfilled."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("minute")
    means = compute_minute_means(samples, SERIES_KEY).withColumns(
        {
            "distance": lead("minute").over(series_window) - col("minute"),
            "next_value": lead("avg_value").over(series_window),
        }
    )
    minutes_to_fill = when(
        col("distance") <= max_gap_minutes + 1, col("distance") - 1
    ).otherwise(0)
    step, value = col("step"), col("avg_value")
    interpolated = value + (col("next_value") - value) * step / col("distance")
    return means.withColumn("step", explode(sequence(lit(0), minutes_to_fill))).select(
        *SERIES_KEY,
        minute_start(col("minute") + step),
        when(step > 0, interpolated).otherwise(value).alias("grid_value"),
        (step > 0).alias("is_filled"),
    )


def compute_time_weighted_averages(
    samples: DataFrame,
    window_seconds: int = 5 * MINUTE,
    hold_seconds: int = MINUTE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Average per host and window, weighting each value by its hold duration, capped at ``hold_seconds``."""
    intervals = compute_hold_durations(
        deduplicate_by_timestamp(samples), "sample_time", hold_seconds, window_seconds
    )
    duration = col("held_micros")
    value = col("metric_value")
    return intervals.groupBy("host", "window_start").agg(
        (F.sum(duration) / MICROS).alias("covered_seconds"),
        (F.sum(value * duration) / F.sum(duration)).alias("weighted_avg"),
        (F.sum(when(value > rules.threshold, duration).otherwise(0)) / MICROS).alias(
            "seconds_above"
        ),
    )


def counter_rates(samples: DataFrame, window_seconds: int = 10 * MINUTE) -> DataFrame:
    """Compute per-second rates of a cumulative counter, treating any decrease as a reset to zero."""
    lagged = with_previous(deduplicate_by_timestamp(samples), ["host"], "sample_time")
    current = col("metric_value")
    previous = col("previous_metric_value")
    increase = F.sum(when(current < previous, current).otherwise(current - previous))
    elapsed = seconds_between(F.min("previous_sample_time"), F.max("sample_time"))
    return (
        lagged.filter(previous.isNotNull())
        .groupBy(
            "host", bucket_start("sample_time", window_seconds).alias("window_start")
        )
        .agg(
            increase.alias("total_increase"),
            elapsed.alias("elapsed_seconds"),
            (increase / elapsed).alias("rate_per_second"),
            count_if(current < previous).alias("restart_count"),
        )
    )


def compute_ema(samples: DataFrame, time_constant: int = 5 * MINUTE) -> DataFrame:
    """Compute an exponential moving average over irregularly spaced samples.

    The recurrence unrolls into a sum in which each sample's term decays with its age. Decaying the
    terms to the end of their time block reduces this to a running sum. The sum starts from ``base``,
    the contribution of the block's first sample and all earlier samples.
    """

    def decay_factor(time_col: str) -> Column:
        return exp(
            seconds_between(
                timestamp_seconds(col("block") + TIME_BLOCK_SECONDS), time_col
            )
            / time_constant
        )

    def weighted_term(value: str, time_col: str, previous_time: Column) -> Column:
        return (
            -expm1(seconds_between(time_col, previous_time) / time_constant)
            * decay_factor(time_col)
            * col(value)
        )

    block_window = Window.partitionBy("host", "block").orderBy("sample_time")
    terms = deduplicate_by_timestamp(samples).withColumn(
        "term",
        coalesce(
            weighted_term(
                "metric_value", "sample_time", F.lag("sample_time").over(block_window)
            ),
            lit(0.0),
        ),
    )
    agg_exprs = {
        "sum": F.sum("term"),
        "low": F.min("metric_value"),
        "high": F.max("metric_value"),
    }
    blocks = terms.groupBy("host", "block").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.min("sample_time").alias("first_time"),
        F.max("sample_time").alias("last_time"),
        min_by("metric_value", "sample_time").alias("first_value"),
    )

    host_window = Window.partitionBy("host").orderBy("block")
    preceding_window = host_window.rowsBetween(Window.unboundedPreceding, -1)
    first_term = weighted_term(
        "first_value", "first_time", F.lag("last_time").over(host_window)
    )
    blocks_with_history = blocks.withColumns(
        {
            "first_term": coalesce(
                first_term, decay_factor("first_time") * col("first_value")
            ),
            "earlier_low": F.min("low").over(preceding_window),
            "earlier_high": F.max("high").over(preceding_window),
        }
    )
    block_bases = _with_decayed_sum(
        blocks_with_history, col("first_term") + col("sum"), time_constant
    ).select(
        "host",
        "block",
        (col("decayed_sum") + col("first_term")).alias("base"),
        "earlier_low",
        "earlier_high",
    )

    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = terms.withColumns(
        {name: expr.over(cumulative_window) for name, expr in agg_exprs.items()}
    )
    smoothed = (col("base") + col("sum")) / decay_factor("sample_time")
    # Clamping only removes rounding error, so that a constant series stays exactly constant.
    clamped = clamp(
        smoothed, least("earlier_low", "low"), greatest("earlier_high", "high")
    )
    return running_totals.join(block_bases, ["host", "block"]).select(
        "host", "sample_time", "metric_value", clamped.alias("smoothed_value")
    )


def _with_decayed_sum(
    blocks: DataFrame, value: Column, time_constant: int
) -> DataFrame:
    """Add ``decayed_sum``, the exponentially decayed sum of ``value`` over the host's preceding blocks."""
    block_start = col("block")
    era_seconds = _TIME_CONSTANTS_PER_ERA * time_constant
    era_offset = pmod(block_start, lit(era_seconds)) / time_constant
    decay_to_era_end = exp(era_offset - _TIME_CONSTANTS_PER_ERA)
    scaled = blocks.withColumns(
        {
            "era": floor_div(block_start, era_seconds),
            "at_era_end": value * decay_to_era_end,
        }
    )

    def sum_over(window_spec: WindowSpec) -> Column:
        return coalesce(F.sum("at_era_end").over(window_spec), lit(0.0))

    current_era_sum = sum_over(
        Window.partitionBy("host", "era")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    era_window = Window.partitionBy("host").orderBy("era")
    previous_eras_sum = sum(
        sum_over(era_window.rangeBetween(-lag, -lag))
        * math.exp(_TIME_CONSTANTS_PER_ERA * (1 - lag))
        for lag in range(1, _LOOKBACK_ERAS + 1)
    )
    return scaled.withColumn(
        "decayed_sum",
        current_era_sum / decay_to_era_end + previous_eras_sum * exp(-era_offset),
    )


def compute_correlations(samples: DataFrame, min_shared_minutes: int = 10) -> DataFrame:
    """Compute the Pearson correlation of per-minute means for each pair of a host's metrics.

    The result is null if either metric is constant. Metrics with too few minutes are filtered out before
    the self-join, so sparse metrics add no join cost. Hosts with many metrics are joined in blocks.
    """
    means = compute_minute_means(samples, SERIES_KEY).withColumn(
        "minutes", count("*").over(Window.partitionBy(*SERIES_KEY))
    )
    num_blocks = ceil(
        count("*").over(Window.partitionBy("host", "minute")) / METRICS_PER_BLOCK
    )
    means = means.filter(col("minutes") >= min_shared_minutes).withColumn(
        "blocks", num_blocks
    )

    def select_join_side(alias: str, block: Column) -> DataFrame:
        metric = col("metric_name").alias(f"metric_{alias}")
        mean = col("avg_value").alias(alias)
        return means.select("host", "minute", block.alias("block"), metric, mean)

    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    assigned_block = pmod(xxhash64("metric_name"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    pairs = select_join_side("a", assigned_block).join(
        select_join_side("b", all_blocks), ["host", "minute", "block"]
    )
    return (
        pairs.filter(col("metric_a") < col("metric_b"))
        .groupBy("host", "metric_a", "metric_b")
        .agg(
            count("*").alias("shared_minutes"),
            when(both_vary, zero_if_tiny(clamp(coefficient, -1.0, 1.0))).alias(
                "correlation"
            ),
        )
        .filter(col("shared_minutes") >= min_shared_minutes)
    )
