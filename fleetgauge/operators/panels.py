"""Queries over the stored points for the six dashboard panels.

Panels are computed per *series*, that is, per tag set. ``status`` is a tag, so a host that has been both
normal and in breach has two series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    try_sum,
    when,
)

from fleetgauge.functions.clock import (
    MINUTE,
    TimeRange,
    bucket_number,
    bucket_start_from_number,
)
from fleetgauge.functions.levels import BREACH
from fleetgauge.functions.numbers import is_finite
from fleetgauge.operators.points import (
    finite_field_value,
    select_points,
    unpivot_points,
    drop_empty_points,
)
from fleetgauge.schemas import POINT_FIELDS

TAGS = ("host", "status")

# Panel lookback windows, the chart downsampling period, and the per-series row limit for recent points.
CHART_SECONDS = 15 * MINUTE
RECENT_SECONDS = 5 * MINUTE
CURRENT_SECONDS = MINUTE
PERIOD_SECONDS = 80
RECENT_ROWS = 20


def downsample(
    points_df: DataFrame,
    fields: Sequence[str],
    time_range: TimeRange,
    period_seconds: int = PERIOD_SECONDS,
    tags: Sequence[str] = TAGS,
) -> DataFrame:
    """Compute the unweighted mean of each field per series and period, with null for empty periods.

    Periods are aligned to the epoch, clipped to the range and labelled with their end time.
    """
    periods = time_range.buckets(period_seconds)
    means_df = (
        unpivot_points(select_points(points_df, time_range), fields)
        .groupBy(
            *tags,
            "field_name",
            bucket_number("point_time", period_seconds).alias("filled"),
        )
        .agg(avg("field_value").alias("mean"))
    )
    # Fill gaps: each non-empty period generates the empty ones after it, and the first also the leading ones.
    series_window = Window.partitionBy(*tags, "field_name").orderBy("filled")
    period_ranges_df = means_df.withColumns(
        {
            "first": when(
                row_number().over(series_window) == 1, periods.start
            ).otherwise(col("filled")),
            "last": coalesce(lead("filled").over(series_window), lit(periods.stop)) - 1,
        }
    )
    return period_ranges_df.withColumn(
        "period", explode(sequence("first", "last"))
    ).select(
        *tags,
        "field_name",
        least(
            bucket_start_from_number(col("period") + 1, period_seconds),
            lit(time_range.stop),
        ).alias("period_end"),
        when(col("period") == col("filled"), col("mean")).alias("mean_value"),
    )


def get_latest_averages(
    points_df: DataFrame, tags: Sequence[str] = TAGS, *extra_aggs: Column
) -> DataFrame:
    """Return the time and value of each series' latest finite average, plus any ``extra_aggs``."""
    valid_df = points_df.filter(is_finite("avg_value"))
    return valid_df.groupBy(*tags).agg(
        F.max("point_time").alias("point_time"),
        max_by("avg_value", valid_df["point_time"]).alias("avg_value"),
        *extra_aggs,
    )


def current_status(
    points_df: DataFrame, now: datetime, tags: Sequence[str] = TAGS
) -> DataFrame:
    """Return the latest average of each series in the last minute."""
    return get_latest_averages(
        select_points(points_df, TimeRange.before(now, CURRENT_SECONDS)), tags
    )


def count_breaches(points_df: DataFrame, now: datetime) -> DataFrame:
    """Count breaching points per host and field in the last five minutes. This counts updates, not windows."""
    counts_df = (
        select_points(points_df, TimeRange.before(now, RECENT_SECONDS), status=BREACH)
        .groupBy("host")
        .agg(
            *[
                count(finite_field_value(column)).alias(name)
                for name, column in POINT_FIELDS.items()
            ]
        )
    )
    return counts_df.unpivot("host", None, "field_name", "breach_points").filter(
        col("breach_points") > 0
    )


def total_processed(
    points_df: DataFrame, now: datetime, tags: Sequence[str] = TAGS
) -> DataFrame:
    """Sum each series' sample counts over the last five minutes. Running counts are summed as is."""
    recent_df = select_points(points_df, TimeRange.before(now, RECENT_SECONDS)).filter(
        col("sample_count").isNotNull()
    )
    return recent_df.groupBy(*tags).agg(try_sum("sample_count").alias("total_count"))


def recent_points(
    points_df: DataFrame,
    now: datetime,
    rows: int = RECENT_ROWS,
    tags: Sequence[str] = TAGS,
) -> DataFrame:
    """Return the latest ``rows`` points of each series in the last five minutes, ranked by ``recency``.

    Spark also applies the limit before the shuffle, so even a high-volume series shuffles few rows.
    """
    recent_df = drop_empty_points(
        select_points(points_df, TimeRange.before(now, RECENT_SECONDS))
    )
    recency = row_number().over(Window.partitionBy(*tags).orderBy(desc("point_time")))
    return recent_df.withColumn("recency", recency).filter(col("recency") <= rows)


def refresh(
    points_df: DataFrame,
    now: datetime,
    chart_seconds: int = CHART_SECONDS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Return all six panels in one long-format table. They share a plan, so they see the same files and ``now``."""

    def format_panel(
        name: str, rows: DataFrame, field_col: Column, time_col: Column, value_col: str
    ) -> DataFrame:
        return rows.select(
            lit(name).alias("panel"),
            *TAGS,
            field_col.alias("field_name"),
            time_col.alias("row_time"),
            col(value_col).cast("double").alias("panel_value"),
        )

    def build_chart_panel(name: str, *fields: str) -> DataFrame:
        downsampled_df = downsample(
            points_df, fields, TimeRange.before(now, chart_seconds), period_seconds
        )
        return format_panel(
            name, downsampled_df, field_name, col("period_end"), "mean_value"
        )

    field_name = col("field_name")
    point_time = col("point_time")
    breaches_df = count_breaches(points_df, now).withColumn("status", lit(BREACH))
    panel_dfs = [
        build_chart_panel("downsample_avg", "avg"),
        build_chart_panel("downsample_min_max", "min", "max"),
        format_panel(
            "current_status",
            current_status(points_df, now),
            lit("avg"),
            point_time,
            "avg_value",
        ),
        format_panel(
            "breach_count", breaches_df, field_name, lit(now), "breach_points"
        ),
        format_panel(
            "total_processed",
            total_processed(points_df, now),
            lit("count"),
            lit(now),
            "total_count",
        ),
        format_panel(
            "recent_points",
            unpivot_points(recent_points(points_df, now)),
            field_name,
            point_time,
            "field_value",
        ),
    ]
    return reduce(DataFrame.unionByName, panel_dfs)
