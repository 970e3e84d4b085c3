"""Window aggregations and derived outputs: breach statuses, alerts, messages and running updates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fleetgauge.config import CPU, DEFAULT_RULES, Rules
from fleetgauge.functions import messages
from fleetgauge.functions.clock import add_seconds
from fleetgauge.functions.levels import BREACH
from fleetgauge.operators import changelog, windows
from fleetgauge.operators.backtest import backtest
from fleetgauge.operators.encoding import alert_messages
from fleetgauge.operators.lateness import filter_accepted_records
from fleetgauge.operators.windows import TOTAL_COLUMNS, WINDOW_KEY
from fleetgauge.plans import inputs
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.logs import FolderLog
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.workspace import make_unique_path


def metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max and average per host and metric, with zeros for empty groups."""
    return windows.compute_series_stats(read_table(spark, data_dir, "metric_samples"))


def tumbling_stats(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the full raw log into tumbling windows per key, taking labels from each window's first record."""
    return windows.with_average(_build_labelled_windows(spark, data_dir, rules)).select(
        *WINDOW_KEY,
        add_seconds("window_start", rules.window_seconds).alias("window_end"),
        col("first.payload_host").alias("first_host"),
        "metric",
        *TOTAL_COLUMNS,
        "avg_value",
    )


def first_metadata(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the metadata of each window's first record by log position, which supplies the window's labels."""
    return _build_labelled_windows(spark, data_dir, rules).select(
        *WINDOW_KEY, "first.*"
    )


def breach_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the breach status and headroom below the threshold for each window of the raw log."""
    classified_df = windows.with_status_and_severity(
        windows.aggregate_record_windows(
            inputs.read_valid_records(spark, data_dir), rules
        ),
        rules,
    )
    return classified_df.select(
        *WINDOW_KEY,
        "avg_value",
        "status",
        (rules.threshold - col("avg_value")).alias("headroom"),
    )


def breach_severity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each host's one-minute CPU windows by breach status and severity."""
    return _build_cpu_windows(spark, data_dir, rules).select(
        *WINDOW_KEY, "sample_count", "avg_value", "status", "severity"
    )


def severity_levels(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the CPU window count and latest window start per host and severity."""
    return (
        _build_cpu_windows(spark, data_dir, rules)
        .groupBy("host", "severity")
        .agg(
            count("*").alias("window_count"),
            F.max("window_start").alias("last_window_start"),
        )
    )


def summary_json(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate across all metrics per host and window, and serialize to the summary JSON that consumers expect."""
    totals_df = windows.aggregate_labelled_sample_windows(
        inputs.samples(spark, data_dir), rules.window_seconds
    )
    return windows.with_status_and_severity(totals_df, rules).select(
        *WINDOW_KEY, messages.summary_payload().alias("payload")
    )


def alert_json(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Serialize each breaching CPU window of the typed samples to the alert JSON that consumers expect."""
    alerts_df = windows.select_alerts(
        _build_cpu_windows(spark, data_dir, rules).withColumn("metric", lit(CPU)), rules
    )
    return alerts_df.select(*WINDOW_KEY, messages.alert_payload().alias("payload"))


def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write windows whose final average breaches the threshold to a typed table and a JSON alert log."""
    output = output or make_unique_path(spark, "alerts")
    alerts_df = windows.select_alerts(
        windows.merge_partial_aggregates(
            windows.compute_partial_aggregates(
                inputs.read_valid_records(spark, data_dir), rules
            )
        ),
        rules,
    )
    columns = [*WINDOW_KEY, "metric", "avg_value", "threshold", "severity"]
    saved_alerts_df = save_parquet(
        alerts_df.select(*columns, "update_time"), f"{output}/table"
    )
    FolderLog(spark, f"{output}/log").append(
        alert_messages(saved_alerts_df), label=uuid.uuid4().hex
    )
    return saved_alerts_df.select(*columns, messages.alert_payload().alias("payload"))


def display_text(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Format each CPU window's average percentage, peak label and alarm message for logs and tables."""
    host, average = col("host"), col("avg_value")
    return _build_cpu_windows(spark, data_dir, rules).select(
        *WINDOW_KEY,
        messages.format_percent(average).alias("avg_percent"),
        messages.format_sample_label(host, lit(CPU), col("max_value")).alias(
            "peak_label"
        ),
        when(col("status") == BREACH, messages.format_alarm(host, average)).alias(
            "alarm_text"
        ),
    )


def window_changelog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the full window changelog, with one running update per accepted record."""
    updates_df = changelog.running_updates(
        filter_accepted_records(inputs.read_valid_records(spark, data_dir), rules),
        rules,
    )
    return updates_df.select(
        *POSITION_COLUMNS,
        *WINDOW_KEY,
        "metric",
        "update_time",
        *TOTAL_COLUMNS,
        "avg_value",
        "status",
    )


def coalesced_updates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the updates visible to consumers: the latest version of each window per commit."""
    return changelog.committed_updates(
        filter_accepted_records(inputs.read_valid_records(spark, data_dir), rules),
        rules,
    ).select(
        *WINDOW_KEY,
        "record_partition",
        "commit_tick",
        "record_offset",
        "update_time",
        "sample_count",
        "min_value",
        "max_value",
        "avg_value",
        "status",
        "merged_updates",
    )


def transient_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find false alarms: windows that alerted on a running average but ended with a normal status."""
    return changelog.false_alarms(
        filter_accepted_records(inputs.read_valid_records(spark, data_dir), rules),
        rules,
    )


def settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each deployment's settings and count the alerts they would have raised on historical CPU samples."""
    return backtest(
        read_table(spark, data_dir, "job_settings"),
        inputs.read_cpu_samples(spark, data_dir),
    )


def _build_labelled_windows(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    partials_df = windows.compute_partial_aggregates(
        inputs.read_valid_records(spark, data_dir),
        rules,
        labels=("metric_name", "payload_host"),
    )
    return windows.merge_partial_aggregates(partials_df)


def _build_cpu_windows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    totals_df = windows.aggregate_sample_windows(
        inputs.read_cpu_samples(spark, data_dir), rules.window_seconds
    )
    return windows.with_status_and_severity(totals_df, rules)
