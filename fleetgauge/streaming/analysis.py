"""Streaming job that aggregates raw records into summaries, alerts and, optionally, stored points."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, max_by, when

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import bucket_start
from fleetgauge.functions.levels import BREACH
from fleetgauge.operators.encoding import alert_messages, summary_messages
from fleetgauge.operators.points import windows_to_points
from fleetgauge.operators.windows import WINDOW_KEY, select_alerts
from fleetgauge.sources.logs import RecordLog
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.workspace import run_together
from fleetgauge.streaming.grace import WindowTotals
from fleetgauge.streaming.runner import Batch, Job


class AnalysisJob(WindowTotals):
    """Writes a summary for each window updated by a batch, and an alert for each threshold breach.

    All outputs are derived from the batch's persisted aggregates, so they are mutually consistent,
    and replaying a batch after a failed write only fills in the missing outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        summaries: RecordLog,
        alerts: RecordLog,
        store: PointStore | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, job, rules)
        self.summaries = summaries
        self.alerts = alerts
        self.store = store

    def process(self, batch: Batch) -> None:
        super().process(batch)
        updates = self.updates_of(batch)
        if not updates.inputFiles():
            return
        writers = [
            self._write_summaries,
            self._write_alerts,
            *([self._write_points] if self.store else []),
        ]
        run_together(
            self.spark, *[partial(writer, updates, batch.label) for writer in writers]
        )
        batch.report(
            summaries=updates.count,
            alerts=lambda: select_alerts(updates, self.rules).count(),
        )

    def _write_summaries(self, updates: DataFrame, label: str) -> None:
        self.summaries.append(summary_messages(updates), label)

    def _write_alerts(self, updates: DataFrame, label: str) -> None:
        alerts = select_alerts(updates, self.rules)
        if not alerts.isEmpty():
            self.alerts.append(alert_messages(alerts), label)

    def _write_points(self, updates: DataFrame, label: str) -> None:
        self.store.write(
            windows_to_points(updates).withColumn("write_order", array("sample_count")),
            label,
        )

    def last_summaries(self) -> DataFrame:
        """Return the latest published summary for each window, joined with its alert severity."""

        def read_latest_payloads(log: RecordLog, alias: str, schema: str) -> DataFrame:
            window_start = bucket_start("record_time", self.rules.window_seconds).alias(
                "window_start"
            )
            by_window = log.read().groupBy(
                col("record_key").alias("host"), window_start
            )
            return by_window.agg(
                from_json(max_by("payload", "record_offset"), schema).alias(alias)
            )

        summary_schema = "metric string, count bigint, avg double, min double, max double, status string"
        joined_df = read_latest_payloads(
            self.summaries, "summary", summary_schema
        ).join(
            read_latest_payloads(self.alerts, "alert", "severity string"),
            list(WINDOW_KEY),
            "left",
        )
        return joined_df.select(
            *WINDOW_KEY,
            "summary.metric",
            col("summary.count").alias("sample_count"),
            *[
                col(f"summary.{stat}").alias(f"{stat}_value")
                for stat in ("avg", "min", "max")
            ],
            "summary.status",
            when(col("summary.status") == BREACH, col("alert.severity")).alias(
                "severity"
            ),
        )
