"""Running window updates: the intermediate results a streaming job emits before a window closes.

``accepted_df`` always refers to the output of ``lateness.filter_accepted_records``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import TimeRange, bucket_start, truncate_to_millis
from fleetgauge.operators.lateness import filter_accepted_records
from fleetgauge.operators.ordered import (
    MergeableAggregate,
    repartition_by_block,
    offset_block_id,
    with_running_totals,
)
from fleetgauge.operators.panels import CURRENT_SECONDS, RECENT_SECONDS
from fleetgauge.operators.windows import WINDOW_KEY, with_status_and_severity
from fleetgauge.schemas import POSITION_COLUMNS


def window_totals() -> dict[str, MergeableAggregate]:
    """Return the aggregates that make up a window's state, named as in ``merge_partial_aggregates``."""
    return {
        "sample_count": MergeableAggregate.sum(lit(1)),
        "sum_value": MergeableAggregate.sum("metric_value"),
        "min_value": MergeableAggregate.min("metric_value"),
        "max_value": MergeableAggregate.max("metric_value"),
        "update_time": MergeableAggregate.max("record_time"),
        "first": MergeableAggregate.min(struct(*POSITION_COLUMNS, "metric_name")),
    }


def running_updates(accepted_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the window's running totals and status after each record, in partition and offset order."""
    block_cols = ["record_partition", "block"]
    blocks_df = repartition_by_block(
        accepted_df.drop("stream_time").withColumn("block", offset_block_id()),
        [*WINDOW_KEY, *block_cols],
    )
    return _with_verdict_and_metric(
        with_running_totals(
            blocks_df, WINDOW_KEY, block_cols, ["record_offset"], window_totals()
        ),
        rules,
    )


def running_updates_per_partition(
    accepted_df: DataFrame, rules: Rules, initial_totals_df: DataFrame | None = None
) -> DataFrame:
    """Compute running updates like ``running_updates``, but with separate totals for each partition.

    Totals resume from ``initial_totals_df`` if given. ``accepted_df`` is read twice.
    """
    keys = [*WINDOW_KEY, "record_partition"]
    blocks_df = accepted_df.withColumn("block", offset_block_id())
    return _with_verdict_and_metric(
        with_running_totals(
            blocks_df,
            keys,
            ["block"],
            ["record_offset"],
            window_totals(),
            initial_totals_df,
        ),
        rules,
    )


def _with_verdict_and_metric(totals_df: DataFrame, rules: Rules) -> DataFrame:
    return with_status_and_severity(totals_df, rules).withColumn(
        "metric", col("first.metric_name")
    )


def committed_updates(
    accepted_df: DataFrame, rules: Rules = DEFAULT_RULES, *per_commit_aggs: Column
) -> DataFrame:
    """Return each window's last running update per partition and stream-time commit interval.

    Records are pre-aggregated per commit. A window stays open for a limited number of commits, so
    the running totals sort a bounded number of rows regardless of record count. ``per_commit_aggs``
    are additional, non-cumulative aggregates over each commit's records.
    """
    aggs = window_totals()
    commit_tick = bucket_start("stream_time", rules.commit_seconds).alias("commit_tick")
    commits_df = accepted_df.groupBy(*WINDOW_KEY, "record_partition", commit_tick).agg(
        F.max("record_offset").alias("record_offset"),
        count("*").alias("merged_updates"),
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()],
        *per_commit_aggs,
    )
    cumulative_window = (
        Window.partitionBy(*WINDOW_KEY)
        .orderBy("record_partition", "commit_tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals_df = commits_df.withColumns(
        {
            name: agg.aggregate(name).over(cumulative_window)
            for name, agg in aggs.items()
        }
    )
    return with_status_and_severity(running_totals_df, rules)


def false_alarms(accepted_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find windows whose running average exceeded the threshold but whose final average did not."""
    is_alert = col("avg_value") > rules.threshold
    updates_df = running_updates(accepted_df, rules)
    windows_df = updates_df.groupBy(*WINDOW_KEY).agg(
        count("*").alias("sample_count"),
        count_if(is_alert).alias("alert_count"),
        F.min(when(is_alert, updates_df["sample_count"])).alias("first_alert_position"),
        F.max("avg_value").alias("peak_avg"),
        max_by("avg_value", updates_df["sample_count"]).alias("final_avg"),
    )
    return windows_df.filter(
        (col("alert_count") > 0) & (col("final_avg") <= rules.threshold)
    )


def replayed_figures(
    valid_df: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute dashboard metrics as if every committed update were stored, plus the actual sample count.

    ``total_processed`` sums running counts, so it overstates ``true_samples``. A record's stream time is
    never earlier than its event time, so records older than the first window can safely be skipped.
    """
    recent_range = TimeRange.before(now, RECENT_SECONDS)
    current_range = TimeRange.before(now, CURRENT_SECONDS)
    first_window_start = bucket_start(lit(recent_range.start), rules.window_seconds)
    accepted_df = filter_accepted_records(
        valid_df.filter(col("record_time") >= first_window_start), rules
    )
    updates_df = committed_updates(
        accepted_df,
        rules,
        count_if(recent_range.holds("record_time")).alias("recent_records"),
    )
    points_df = updates_df.groupBy(
        *WINDOW_KEY, "status", truncate_to_millis("update_time").alias("point_time")
    ).agg(
        F.max("sample_count").alias("stored_count"),
        max_by("avg_value", "sample_count").alias("avg_value"),
        F.sum("recent_records").alias("recent_records"),
    )
    current_point_time = when(current_range.holds("point_time"), col("point_time"))
    series_df = points_df.groupBy("host", "status").agg(
        count_if(recent_range.holds("point_time")).alias("point_count"),
        F.sum(when(recent_range.holds("point_time"), col("stored_count"))).alias(
            "total_processed"
        ),
        F.round(max_by("avg_value", current_point_time), 2).alias("current_avg"),
        F.sum("recent_records").alias("true_samples"),
    )
    with_host_totals_df = series_df.withColumn(
        "true_samples", F.sum("true_samples").over(Window.partitionBy("host"))
    )
    return with_host_totals_df.filter(col("point_count") > 0)
