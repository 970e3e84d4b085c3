"""Fleet-wide views: status board, overview, ranking and heat map."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    struct,
    try_sum,
    unix_micros,
)

from fleetgauge.functions.clock import MINUTE, TimeRange, bucket_start
from fleetgauge.functions.levels import BREACH, BREACH_COUNT_THRESHOLDS, threshold_level
from fleetgauge.functions.numbers import clamp, is_finite
from fleetgauge.operators.panels import (
    CURRENT_SECONDS,
    RECENT_SECONDS,
    TAGS,
    get_latest_averages,
)
from fleetgauge.operators.points import select_points
from fleetgauge.operators.samples import compute_minute_means, minute_start
from fleetgauge.operators.windows import aggregate_sample_windows, with_average


def status_board(points_df: DataFrame, now: datetime) -> DataFrame:
    """Return one row per host with its latest average, colour bands, recent breach count and stale flag."""
    history_df = select_points(points_df).filter(col("point_time") < lit(now))
    is_recent_breach = (col("status") == BREACH) & TimeRange.before(
        now, RECENT_SECONDS
    ).holds("point_time")
    series_df = get_latest_averages(
        history_df, TAGS, count_if(is_recent_breach).alias("breaches")
    )
    recency_sort_key = struct(
        (-unix_micros("point_time")).alias("age"), "status", "point_time", "avg_value"
    )
    hosts_df = series_df.groupBy("host").agg(
        F.min(recency_sort_key).alias("newest"),
        F.sum("breaches").alias("breach_points"),
    )
    return hosts_df.select(
        "host",
        col("newest.point_time").alias("last_time"),
        "newest.status",
        "newest.avg_value",
        threshold_level(col("newest.avg_value")).alias("avg_band"),
        (~TimeRange.before(now, CURRENT_SECONDS).holds("newest.point_time")).alias(
            "is_stale"
        ),
        "breach_points",
        threshold_level(col("breach_points"), BREACH_COUNT_THRESHOLDS).alias(
            "breach_band"
        ),
    )


def overview(points_df: DataFrame) -> DataFrame:
    """Aggregate fleet load per minute, using only the final update of each host's window."""
    valid_df = select_points(points_df).filter(
        is_finite("avg_value") & (col("sample_count") > 0)
    )
    update_sort_key = struct(
        (-col("sample_count")).alias("shortfall"),
        (-unix_micros("point_time")).alias("age"),
        "status",
        "avg_value",
    )
    final_updates_df = valid_df.groupBy(
        bucket_start("point_time", MINUTE).alias("minute_start"), "host"
    ).agg(F.min(update_sort_key).alias("final"))
    sample_count = -col("final.shortfall")
    avg_value = col("final.avg_value")
    return final_updates_df.groupBy("minute_start").agg(
        count("*").alias("host_count"),
        count_if(col("final.status") == BREACH).alias("breaching_hosts"),
        try_sum(sample_count).alias("true_samples"),
        (F.sum(avg_value * sample_count) / F.sum(sample_count.cast("double"))).alias(
            "fleet_avg"
        ),
        F.max(avg_value).alias("top_avg"),
    )


def get_busiest_hosts(
    samples_df: DataFrame, period_seconds: int = 5 * MINUTE, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hosts by average in each period. Spark also applies the rank limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("avg_value"), "host")
    )
    ranked_df = with_average(
        aggregate_sample_windows(samples_df, period_seconds)
    ).select(
        col("window_start").alias("period_start"),
        rank.alias("host_rank"),
        "host",
        "avg_value",
        "sample_count",
    )
    return ranked_df.filter(col("host_rank") <= top_n)


def build_heatmap(samples_df: DataFrame, bucket_width: int = 5) -> DataFrame:
    """Build a per-minute histogram of host means from 0 to 100, including empty buckets."""
    lower_bounds = range(0, 100, bucket_width)
    clamped_mean = clamp(col("avg_value"), 0.0, float(lower_bounds[-1]))
    bucketed_df = compute_minute_means(samples_df).withColumn(
        "level", clamped_mean - clamped_mean % bucket_width
    )
    histograms_df = bucketed_df.groupBy("minute").agg(
        count("*").alias("hosts"),
        array(*[count_if(col("level") == bound) for bound in lower_bounds]).alias(
            "counts"
        ),
    )
    return histograms_df.select(
        "minute", "hosts", posexplode("counts").alias("index", "host_count")
    ).select(
        minute_start(),
        (col("index") * bucket_width).alias("bucket_floor"),
        "host_count",
        (col("host_count") / col("hosts")).alias("host_share"),
    )
