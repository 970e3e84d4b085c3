"""Alert log analysis: incidents, alert storms, enrichment, recovery and reconciliation.

``alerts`` always refers to the output of ``decoding.decode_alerts``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    sequence,
    some,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetgauge.functions.clock import (
    MICROS,
    MINUTE,
    bucket_number,
    bucket_start,
    add_seconds,
)
from fleetgauge.functions.levels import CRITICAL
from fleetgauge.operators.ordered import (
    MergeableAggregate,
    aggregate_by_timestamp,
    with_running_totals,
)
from fleetgauge.operators.samples import minute_start
from fleetgauge.operators.skew import find_hot_groups, skew_aware_join
from fleetgauge.operators.spans import merge_spans
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.workspace import checkpoint_reliably

# Session gap: an alert starts a new incident if its host has had no alerts for this long.
INCIDENT_GAP_SECONDS = 5 * MINUTE


def group_into_incidents(
    alerts: DataFrame,
    open_incidents: DataFrame | None = None,
    gap_seconds: int = INCIDENT_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each host's alerts into incidents, extending and merging any ``open_incidents``."""
    spans = alerts.select(
        "host",
        col("alert_time").alias("first_time"),
        col("alert_time").alias("last_time"),
        lit(1).alias("alert_count"),
        col("avg_value").alias("peak_avg"),
        when(col("severity") == CRITICAL, col("alert_time")).alias("critical_since"),
    )
    aggregates = [
        F.sum("alert_count").alias("alert_count"),
        F.max("peak_avg").alias("peak_avg"),
        F.min("critical_since").alias("critical_since"),
    ]
    return merge_spans(
        spans if open_incidents is None else spans.unionByName(open_incidents),
        gap_seconds * MICROS - 1,
        aggregates,
    )


def detect_alert_storms(
    alerts: DataFrame, history_minutes: int = 30, min_hosts: int = 3, factor: int = 2
) -> DataFrame:
    """Count alerting hosts per minute and flag storms, which exceed ``factor`` times the trailing average."""
    minute = col("minute")
    is_new = (
        ~lag(minute)
        .over(Window.partitionBy("host").orderBy(minute))
        .eqNullSafe(minute - 1)
    )
    per_minute = (
        alerts.groupBy("host", bucket_number("alert_time", MINUTE).alias("minute"))
        .count()
        .withColumn("is_new", is_new)
        .groupBy("minute")
        .agg(
            F.sum("count").alias("alerts"),
            count("*").alias("hosts"),
            count_if("is_new").alias("new"),
        )
    )
    # Explode each minute into every trailing window that contains it, to avoid a single-partition window.
    is_current_minute = col("age") == 0
    with_history = (
        per_minute.withColumn("age", explode(sequence(lit(0), lit(history_minutes))))
        .groupBy(minute_start(minute + col("age")))
        .agg(
            F.sum(when(is_current_minute, col("alerts"))).alias("alert_count"),
            F.sum(when(is_current_minute, col("hosts"))).alias("host_count"),
            F.sum(when(is_current_minute, col("new"))).alias("new_hosts"),
            (
                F.sum(when(~is_current_minute, col("hosts")).otherwise(0))
                / history_minutes
            ).alias("usual_hosts"),
        )
    )
    host_count = col("host_count")
    is_storm = (host_count >= min_hosts) & (host_count > factor * col("usual_hosts"))
    return with_history.filter(host_count.isNotNull()).withColumn("is_storm", is_storm)


def delivery_audit(alerts: DataFrame, breach_summaries: DataFrame) -> DataFrame:
    """Reconcile breach summary counts against alert counts per host and minute."""
    events = alerts.select("host", "alert_time").unionByName(
        breach_summaries, allowMissingColumns=True
    )
    by_minute = events.groupBy(
        "host",
        bucket_start(coalesce("alert_time", "summary_time"), MINUTE).alias(
            "minute_start"
        ),
    )
    summary_count = count("summary_time")
    alert_count = count("alert_time")
    outcome = (
        when(alert_count == 0, "no_alert")
        .when(summary_count == 0, "no_summary")
        .when(summary_count == alert_count, "matched")
        .otherwise("count_differs")
    )
    return by_minute.agg(
        summary_count.alias("summary_count"),
        alert_count.alias("alert_count"),
        outcome.alias("outcome"),
    )


def with_recent_readings(
    alerts: DataFrame, samples: DataFrame, lookback_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Add the count, mean and latest of the host's samples in the ``lookback_seconds`` up to each alert.

    A range join would produce a row for every alert and matching sample. Instead, time is bucketed
    into blocks of the lookback length, so each lookback covers a prefix of the alert's block and a
    suffix of the previous one. Each sample also emits an expiry event one block later, so both parts
    are running totals within a single block.
    """
    per_timestamp = samples.groupBy("host", "sample_time").agg(
        count("*").alias("count"),
        F.sum("metric_value").alias("sum"),
        max_by("metric_value", "sample_id").alias("value"),
    )
    is_expiry = col("expires")
    event_time = when(
        is_expiry, add_seconds("sample_time", lookback_seconds)
    ).otherwise(col("sample_time"))
    sample_events = per_timestamp.withColumn(
        "expires", explode(lit([False, True]))
    ).withColumn("time", event_time)
    alert_events = alerts.select("host", col("alert_time").alias("time"))
    block = bucket_number("time", lookback_seconds).alias("block")
    # The lookback is inclusive at both ends: on equal timestamps, arrivals sort first and expiries last.
    tiebreaker = when(~is_expiry, 0).when(is_expiry, 2).otherwise(1).alias("turn")
    events = sample_events.unionByName(
        alert_events.distinct(), allowMissingColumns=True
    ).select("*", block, tiebreaker)

    aggregates = {
        "readings": MergeableAggregate.sum("count"),
        "total": MergeableAggregate.sum("sum"),
        "newest": MergeableAggregate.max(struct("sample_time", "value")),
    }
    all_times = alert_events.union(samples.select("host", "sample_time"))
    is_skewed = (
        find_hot_groups(all_times.select("host", block), ["host", "block"]) is not None
    )
    for prefix, backwards, condition in (
        ("arrived", False, ~is_expiry),
        ("unexpired", True, is_expiry),
    ):
        partial_aggregates = {
            f"{prefix}_{name}": agg.only(condition) for name, agg in aggregates.items()
        }
        events = _with_totals_in_block(events, partial_aggregates, backwards, is_skewed)
    lookback_stats = events.filter(is_expiry.isNull()).select(
        "host",
        col("time").alias("alert_time"),
        *[
            agg.combine(col(f"unexpired_{name}"), col(f"arrived_{name}")).alias(name)
            for name, agg in aggregates.items()
        ],
    )
    return skew_aware_join(alerts, lookback_stats, ["host", "alert_time"]).select(
        *POSITION_COLUMNS,
        "host",
        "alert_time",
        coalesce("readings", lit(0)).alias("reading_count"),
        (col("total") / col("readings")).alias("reading_avg"),
        col("newest.value").alias("last_reading"),
        col("newest.sample_time").alias("last_reading_time"),
    )


def _with_totals_in_block(
    events: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    backwards: bool,
    is_skewed: bool,
) -> DataFrame:
    """Add forward or backward running totals per host and block, sub-partitioned by second if skewed."""
    keys = ["host", "block"]
    order_cols = ["time", "turn"]
    if is_skewed:
        bucketed = checkpoint_reliably(events).withColumn(
            "second", bucket_number("time", 1)
        )
        return with_running_totals(
            bucketed, keys, ["second"], order_cols, aggregates, backwards=backwards
        )
    block_window = Window.partitionBy(*keys).orderBy(
        *map(desc if backwards else asc, order_cols)
    )
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumns(
        {
            name: agg.aggregate(agg.value).over(cumulative_window)
            for name, agg in aggregates.items()
        }
    )


def with_recovery(
    alerts: DataFrame, normal_summaries: DataFrame, within_seconds: int
) -> DataFrame:
    """Add ``recovered_at``: the time of the host's first normal summary up to ``within_seconds`` after the alert.

    Summaries and alerts are unioned and scanned in reverse time order to avoid a range join. Summaries
    are shifted back one microsecond so they don't count as recovery for an alert with the same timestamp.
    """
    shifted_time = timestamp_micros(unix_micros("summary_time") - 1)
    events = alerts.select("host", "alert_time").unionByName(
        normal_summaries.withColumn("alert_time", shifted_time),
        allowMissingColumns=True,
    )
    per_timestamp = aggregate_by_timestamp(
        events,
        ["host"],
        "alert_time",
        F.min("summary_time").alias("normal_at"),
        some(col("summary_time").isNull()).alias("has_alert"),
    )
    next_normal = {"recovered_at": MergeableAggregate.min("normal_at")}
    with_next_normal = with_running_totals(
        per_timestamp, ["host"], ["block"], ["alert_time"], next_normal, backwards=True
    )
    is_within_limit = col("recovered_at") <= add_seconds("alert_time", within_seconds)
    recoveries = with_next_normal.filter(col("has_alert") & is_within_limit).select(
        "host", "alert_time", "recovered_at"
    )
    return skew_aware_join(alerts, recoveries, ["host", "alert_time"], "left")
