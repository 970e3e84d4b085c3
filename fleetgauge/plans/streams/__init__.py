"""Streaming jobs that process the backlog in their source tables and then stop.

Each job stores its checkpoint, state and results in ``output``. When rerun with the same directory,
it reads only the files added to its source tables since the previous run. Files are processed
oldest first, in micro-batches of at most ``spark.fleetgauge.batchBytes``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import bucket_start
from fleetgauge.operators.lateness import find_cutoff_offsets, split_at_offsets
from fleetgauge.operators.panels import CHART_SECONDS
from fleetgauge.operators.windows import TOTAL_COLUMNS, WINDOW_KEY
from fleetgauge.plans import inputs
from fleetgauge.schemas import POINT_COLUMNS, RECORD_COLUMNS
from fleetgauge.sources.folders import CommitLog, save_parquet
from fleetgauge.sources.logs import FolderLog
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.remote import Sender, dry_run
from fleetgauge.sources.tables import read_table, stream_table
from fleetgauge.sources.workspace import make_unique_path, run_together
from fleetgauge.streaming import grace, monitors, statistics, storing
from fleetgauge.streaming.analysis import AnalysisJob
from fleetgauge.streaming.copies import DeduplicationJob
from fleetgauge.streaming.dashboard import REFRESH_SECONDS, LiveDashboard, make_clock
from fleetgauge.streaming.events import EventLog, LoggedAnalysisJob, LoggedPointStoreJob
from fleetgauge.streaming.runner import Job

# Restart 30 seconds into a window, so that there is open window state to restore.
_RESTART_AT = inputs.start_of_day(inputs.AS_OF) + timedelta(seconds=30)
_LAST_REFRESH_AT = inputs.AS_OF + timedelta(minutes=10)


def source_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log from the checkpoint or earliest offset, and archive each record exactly once."""
    job = _job(spark, output)
    job.append_to(
        stream_table(spark, data_dir, "raw_metrics"), job.folder("archive")
    ).awaitTermination()
    return FolderLog(spark, job.folder("archive")).read()


def stream_analyze_metrics(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Run the analysis job and return the latest summary and alert for each window."""
    return _run_analysis(spark, data_dir, _job(spark, output), rules).last_summaries()


def sink_fanout(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Run the analysis job and return the union of the JSON records in its summary and alert sinks."""
    analysis_job = _run_analysis(spark, data_dir, _job(spark, output), rules)
    summaries_df, alerts_df = (
        log.read().select(
            lit(name).alias("output"), "record_key", "record_time", "payload"
        )
        for name, log in (
            ("summaries", analysis_job.summaries),
            ("alerts", analysis_job.alerts),
        )
    )
    return summaries_df.unionByName(alerts_df)


def stream_end_to_end(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Process raw records into summaries, alerts and stored points, and return each window's final point."""
    job = _job(spark, output)
    store = PointStore(spark, job.folder("points"))
    _run_analysis(spark, data_dir, job, rules, store)
    points_by_window = store.points().groupBy(
        bucket_start("point_time", rules.window_seconds).alias("window_start"), "host"
    )
    final_point = max_by(struct(*POINT_COLUMNS), "sample_count").alias("final")
    return points_by_window.agg(final_point).select("window_start", "final.*")


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = _RESTART_AT,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Simulate a restart by processing the raw log in two runs, and return the window totals after each."""
    job = _job(spark, output)
    raw_stream = stream_table(spark, data_dir, "raw_metrics")
    commit_log = CommitLog(spark, job.path)
    if not commit_log.has("stop"):
        with commit_log.drafting("stop") as staging_dir:
            cutoff_offsets_df = save_parquet(
                find_cutoff_offsets(
                    read_table(spark, data_dir, "raw_metrics"), stop_at
                ),
                staging_dir / "cuts",
            )
            initial_job = grace.WindowTotals(spark, job, rules)
            initial_job.start(
                split_at_offsets(raw_stream, cutoff_offsets_df)[0]
            ).awaitTermination()
            staging_dir.write_text("batches", str(initial_job.ledger.batch_count()))
    initial_batch_count = int(commit_log.read_text("stop/batches"))
    resumed_job = grace.WindowTotals(
        spark, replace(job, first_batch=initial_batch_count), rules
    )
    resumed_job.start(
        split_at_offsets(raw_stream, spark.read.parquet(commit_log / "stop/cuts"))[1]
    ).awaitTermination()
    run_dfs = [
        totals_df.select(
            lit(run_number).alias("run_number"), *WINDOW_KEY, *TOTAL_COLUMNS
        )
        for run_number, totals_df in enumerate(
            (resumed_job.totals(initial_batch_count), resumed_job.totals()), start=1
        )
    ]
    return run_dfs[0].unionByName(run_dfs[1])


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Emit each window exactly once, after its grace period expires, for consumers that need final results."""
    windows_job = grace.ClosedWindowsJob(spark, _job(spark, output), rules)
    windows_job.start(stream_table(spark, data_dir, "raw_metrics")).awaitTermination()
    return windows_job.windows().select(
        "record_partition",
        *WINDOW_KEY,
        "sample_count",
        "min_value",
        "max_value",
        "avg_value",
        "status",
    )


def stream_running_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert after each record if its window's running average exceeds the threshold."""
    alerts_job = grace.RunningAlertsJob(spark, _job(spark, output), rules)
    alerts_job.start(stream_table(spark, data_dir, "raw_metrics")).awaitTermination()
    return alerts_job.alerts()


def stream_store_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary stream to a point store and return the stored points."""
    return _store(spark, data_dir, _job(spark, output)).points()


def sink_points_batched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the store job and return the point count, last stored offset and latest timestamp per log partition."""
    partition = col("write_order")[0].cast("int")
    offset = col("write_order")[1]
    points_df = _store(spark, data_dir, _job(spark, output)).read()
    return points_df.groupBy(partition.alias("record_partition")).agg(
        count("*").alias("stored_points"),
        F.max(offset).alias("last_offset"),
        F.max("point_time").alias("newest_point"),
    )


def remote_store_delivery(
    spark: SparkSession,
    data_dir: str,
    send: Sender = dry_run,
    output: str | None = None,
) -> DataFrame:
    """Send the summary stream in requests of at most 500 points and return the request log.

    Unless ``send`` is an ``InfluxSender`` or similar, this is a dry run that does not contact a database.
    """
    delivery_job = storing.PointDeliveryJob(
        spark, _job(spark, output), send, keep_bodies=True
    )
    delivery_job.start(
        stream_table(spark, data_dir, "analyzed_metrics")
    ).awaitTermination()
    return delivery_job.receipts()


def stream_operator_log(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Run the analysis and store jobs and return their rejected records, dropped late records and latest alarms."""
    job = _job(spark, output)
    summary_log = FolderLog(spark, job.folder("summaries"))
    alert_log = FolderLog(spark, job.folder("alerts"))
    consumers = {
        "raw_metrics": LoggedAnalysisJob(
            spark, job, summary_log, alert_log, rules=rules
        ),
        "analyzed_metrics": LoggedPointStoreJob(
            spark, Job(job.folder("store")), PointStore(spark, job.folder("points"))
        ),
    }
    queries = [
        consumer.start(stream_table(spark, data_dir, log_name))
        for log_name, consumer in consumers.items()
    ]
    run_together(spark, *[query.awaitTermination for query in queries])
    analysis_events_df, store_events_df = (
        EventLog(spark, consumer.job)
        .standing_events()
        .withColumn("log_name", lit(log_name))
        for log_name, consumer in consumers.items()
    )
    return analysis_events_df.unionByName(store_events_df).select(
        "log_name", *RECORD_COLUMNS, "event_kind", "detail"
    )


def stream_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    first_now: datetime = inputs.AS_OF,
    last_now: datetime = _LAST_REFRESH_AT,
    range_seconds: int = CHART_SECONDS,
    refresh_seconds: float = REFRESH_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the six dashboard panels while upserting points, and return the snapshot after the last write."""
    dashboard = LiveDashboard(
        spark, _job(spark, output), range_seconds, refresh_seconds
    )
    clock = make_clock(first_now)
    upsert_query = dashboard.start(
        inputs.points(spark, data_dir), stream_table(spark, data_dir, "point_writes")
    )
    dashboard.keep_current(upsert_query, lambda: min(clock(), last_now))
    dashboard.refresh(last_now)
    return dashboard.latest()


def stream_latest_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each host's latest summary from the summary stream."""
    status_job = storing.LatestStatus(spark, _job(spark, output))
    status_job.start(
        stream_table(spark, data_dir, "analyzed_metrics")
    ).awaitTermination()
    return status_job.hosts()


def stream_tumbling_stats(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Maintain one-minute tumbling window statistics per host and metric, so metrics aren't averaged together."""
    stats_job = statistics.TumblingStats(spark, _job(spark, output), rules)
    stats_job.start(stream_table(spark, data_dir, "raw_metrics")).awaitTermination()
    return stats_job.windows()


def stream_hopping_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain statistics per host and metric over five-minute windows that slide every minute."""
    stats_job = statistics.MovingStats(spark, _job(spark, output))
    stats_job.start(stream_table(spark, data_dir, "metric_samples")).awaitTermination()
    return stats_job.windows().drop("sum_value")


def stream_dedupe_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered records and write the result to a log for the analysis job."""
    job = _job(spark, output)
    deduplicated_log = FolderLog(spark, job.folder("records"))
    DeduplicationJob(spark, job, deduplicated_log).start(
        stream_table(spark, data_dir, "raw_metrics")
    ).awaitTermination()
    return deduplicated_log.read().select(
        "record_key", "record_time", "payload", "record_partition", "record_offset"
    )


def stream_sustained_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Fire an alert after three consecutive minutes of CPU breach, and resolve it when the status returns to OK."""
    sample_stream = stream_table(spark, data_dir, "metric_samples")
    return _run_monitor(
        monitors.SustainedAlerts(spark, _job(spark, output), rules=rules), sample_stream
    )


def stream_silent_hosts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = inputs.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Report hosts that send no records for more than two minutes, and when they resume."""
    return _run_monitor(
        monitors.Silences(spark, _job(spark, output), now=now),
        stream_table(spark, data_dir, "raw_metrics"),
    )


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group repeated alerts into incidents per host, recording when each escalated to critical."""
    return _run_monitor(
        monitors.Incidents(spark, _job(spark, output)),
        stream_table(spark, data_dir, "metric_alerts"),
    )


def stream_alert_throttle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle notifications to at most one per host every two minutes, and count suppressed alerts."""
    return _run_monitor(
        monitors.Throttle(spark, _job(spark, output)),
        stream_table(spark, data_dir, "metric_alerts"),
    )


def stream_alert_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each alert with its host's next normal summary to measure time to recovery."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("metric_alerts", "analyzed_metrics")
    ]
    return _run_monitor(monitors.Recoveries(spark, _job(spark, output)), *streams)


def _job(spark: SparkSession, output: str | None) -> Job:
    return Job(output or make_unique_path(spark, "stream"))


def _run_analysis(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    rules: Rules,
    store: PointStore | None = None,
) -> AnalysisJob:
    summary_log = FolderLog(spark, job.folder("summaries"))
    alert_log = FolderLog(spark, job.folder("alerts"))
    analysis_job = AnalysisJob(spark, job, summary_log, alert_log, store, rules)
    analysis_job.start(stream_table(spark, data_dir, "raw_metrics")).awaitTermination()
    return analysis_job


def _store(spark: SparkSession, data_dir: str, job: Job) -> PointStore:
    store = PointStore(spark, job.folder("points"))
    storing.PointStoreJob(spark, job, store).start(
        stream_table(spark, data_dir, "analyzed_metrics")
    ).awaitTermination()
    return store


def _run_monitor(monitor: monitors.Monitor, *streams: DataFrame) -> DataFrame:
    monitor.start(*streams).awaitTermination()
    return monitor.findings()
