"""Alert log analysis: context, storm detection, root causes, co-alerting hosts and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import MEMORY
from fleetgauge.functions.levels import BREACH
from fleetgauge.operators import alerts, co_alerts, root_cause
from fleetgauge.operators.decoding import summaries_with_status
from fleetgauge.plans import inputs
from fleetgauge.sources.workspace import checkpoint_reliably


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the host's memory readings from the preceding five minutes."""
    decoded_alerts = checkpoint_reliably(
        inputs.alerts(spark, data_dir).drop("avg_value", "severity")
    )
    return alerts.with_recent_readings(
        decoded_alerts, inputs.samples(spark, data_dir, MEMORY)
    ).withColumnsRenamed(
        {
            "reading_count": "mem_count",
            "reading_avg": "mem_avg",
            "last_reading": "last_mem",
            "last_reading_time": "last_mem_time",
        }
    )


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which far more hosts alert than in the preceding 30 minutes."""
    return alerts.detect_alert_storms(inputs.alerts(spark, data_dir))


def alert_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaching summaries without an alert, and alerts without a breaching summary."""
    breaching_summaries = summaries_with_status(
        inputs.records(spark, data_dir, "analyzed_metrics"), BREACH
    )
    return alerts.delivery_audit(inputs.alerts(spark, data_dir), breaching_summaries)


def co_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that repeatedly start alerting together, which suggests a common cause."""
    return co_alerts.co_alert_groups(inputs.alerts(spark, data_dir))


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts in each alert storm by root cause likelihood, with supporting evidence."""
    return root_cause.rank_root_causes(
        checkpoint_reliably(inputs.alerts(spark, data_dir)),
        inputs.read_cpu_history(spark, data_dir),
    )
