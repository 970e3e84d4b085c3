"""Tumbling window aggregates (count, sum, min, max and average) per key, with status and severity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, try_divide

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions import levels
from fleetgauge.functions.clock import bucket_start
from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.operators.samples import SERIES_KEY, filter_named_samples

WINDOW_KEY = ("host", "window_start")
TOTAL_COLUMNS = ("sample_count", "sum_value", "min_value", "max_value")


def build_totals_exprs(value: Column | str = "metric_value") -> list[Column]:
    return [
        count(value).alias("sample_count"),
        F.sum(value).alias("sum_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def build_merge_totals_exprs() -> list[Column]:
    """Build the aggregate expressions that merge partial totals into one row."""
    return [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.sum, F.sum, F.min, F.max), TOTAL_COLUMNS)
    ]


def with_average(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_value", try_divide("sum_value", "sample_count"))


def with_status_and_severity(
    totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``avg_value``, and derive ``status`` and ``severity`` from the unrounded average."""
    average = col("avg_value")
    return with_average(totals).withColumns(
        {
            "status": levels.status(average, rules),
            "severity": levels.severity(average, rules),
        }
    )


def select_alerts(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter final or running totals to rows whose average exceeds the threshold, and add ``threshold``."""
    breaching = with_status_and_severity(totals, rules).filter(
        col("avg_value") > rules.threshold
    )
    return breaching.withColumn("threshold", lit(float(rules.threshold)))


def compute_series_stats(samples: DataFrame) -> DataFrame:
    """Compute all-time totals per host and metric. Series with no finite values get zeros."""
    totals = (
        filter_named_samples(samples)
        .groupBy(*SERIES_KEY)
        .agg(*build_totals_exprs(finite_or_null(col("metric_value"))))
    )
    double_cols = ("sum_value", "min_value", "max_value", "avg_value")
    return with_average(totals).withColumns(
        {name: coalesce(name, lit(0.0)) for name in double_cols}
    )


def aggregate_sample_windows(
    samples: DataFrame, window_seconds: int, keys: Sequence[str] = ("host",)
) -> DataFrame:
    """Aggregate typed samples per key and window."""
    return samples.groupBy(
        *keys, bucket_start("sample_time", window_seconds).alias("window_start")
    ).agg(*build_totals_exprs())


def aggregate_labelled_sample_windows(
    samples: DataFrame, window_seconds: int
) -> DataFrame:
    """Aggregate samples per host and window, taking ``metric`` from the first sample received.

    Selecting the name directly would force a sort aggregate over all samples, so they are hash-aggregated
    per metric first.
    """
    by_metric = samples.groupBy(
        *SERIES_KEY, bucket_start("sample_time", window_seconds).alias("window_start")
    )
    partials = by_metric.agg(
        *build_totals_exprs(), F.min("sample_id").alias("first_id")
    )
    return partials.groupBy(*WINDOW_KEY).agg(
        *build_merge_totals_exprs(), min_by("metric_name", "first_id").alias("metric")
    )


def aggregate_record_windows(
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = ("host",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate valid records per key and record-time window, including any ``extra`` aggregates.

    ``update_time`` is the window's latest record time, and ``first_offset`` is its minimum offset.
    """
    return records.groupBy(
        *keys, bucket_start("record_time", rules.window_seconds).alias("window_start")
    ).agg(
        *build_totals_exprs(),
        F.max("record_time").alias("update_time"),
        F.min("record_offset").alias("first_offset"),
        *extra,
    )


def compute_partial_aggregates(
    records: DataFrame,
    rules: Rules,
    labels: Sequence[str] = ("metric_name",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate per host, window, partition and labels, storing the first record's position and labels in ``first``.

    Selecting a label directly would force a sort aggregate over all records. Grouping by the labels allows
    a hash aggregate, so ``merge_partial_aggregates`` sorts only the partial aggregates.
    """
    partials = aggregate_record_windows(
        records, rules, ["host", "record_partition", *labels], extra
    )
    first_record = struct(
        "record_partition", col("first_offset").alias("record_offset"), *labels
    )
    return partials.withColumn("first", first_record).drop("first_offset", *labels)


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str] = WINDOW_KEY, *extra: Column
) -> DataFrame:
    """Merge the output of ``compute_partial_aggregates``, taking ``metric`` from each window's first record."""
    totals = partials.groupBy(*keys).agg(
        *build_merge_totals_exprs(),
        F.max("update_time").alias("update_time"),
        F.min("first").alias("first"),
        *extra,
    )
    return totals.withColumn("metric", col("first.metric_name"))


def roll_up_windows(
    totals: DataFrame, window_seconds: int, keys: Sequence[str]
) -> DataFrame:
    """Roll up totals into longer windows. ``window_seconds`` must be a multiple of the input window length."""
    return totals.groupBy(
        *keys, bucket_start("window_start", window_seconds).alias("window_start")
    ).agg(*build_merge_totals_exprs())
