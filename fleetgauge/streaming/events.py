"""Analysis and point store jobs with an operational event log of rejected records, dropped late records and alarms.

Each batch's events and counts are committed with its ledger entry. They are readable as soon as the
batch completes, and are neither lost nor duplicated on restart or replay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from fleetgauge import schemas
from fleetgauge.functions.messages import format_alarm
from fleetgauge.operators.windows import select_alerts
from fleetgauge.streaming.analysis import AnalysisJob
from fleetgauge.streaming.ledger import LedgerEntry, Ledger
from fleetgauge.streaming.runner import Batch, Job
from fleetgauge.streaming.storing import PointStoreJob

REJECTED = "rejected"
LATE = "late"
ALARM = "alarm"
UNPARSABLE = "unparsable"

# Together with the host, these columns uniquely identify a window update.
_UPDATE_SCHEMA = "window_start timestamp, sample_count bigint"
_EVENT_SCHEMA = f"batch_number bigint, {schemas.RECORD_SCHEMA}, event_kind string, detail string, cause string, {_UPDATE_SCHEMA}"
_COUNTS_SCHEMA = "batch_number bigint, read_rows bigint, rejected_rows bigint, late_rows bigint, alarm_rows bigint"


class EventLog:
    """A snapshot of a running or stopped job's event log, taken when the instance is created."""

    def __init__(self, spark: SparkSession, job: Job):
        self._ledger = Ledger(spark, job.folder("ledger"))
        self.batches = self._ledger.batch_count()

    def events(self) -> DataFrame:
        """Return all events with their full records. Parse failures have a ``cause``; alarms have an update key."""
        return self._ledger.read(_EVENT_SCHEMA, "events", batches=self.batches)

    def standing_events(self) -> DataFrame:
        """Return all rejected and late events, plus only the alarms for each window's latest update."""
        updates = self._ledger.read(
            f"host string, {_UPDATE_SCHEMA}", "updates", batches=self.batches
        )
        by_window = updates.groupBy(col("host").alias("record_key"), "window_start")
        latest = by_window.agg(F.max("sample_count").alias("sample_count"))
        events = self.events()
        is_alarm = col("event_kind") == ALARM
        return events.filter(~is_alarm).unionByName(
            events.filter(is_alarm).join(latest, latest.columns, "semi")
        )

    def counts(self) -> DataFrame:
        """Return the input, rejected, late and alarm row counts for each batch."""
        return self._ledger.read(_COUNTS_SCHEMA, "counts", batches=self.batches)


class LoggedAnalysisJob(AnalysisJob):
    """An analysis job that logs rejected and late records, plus an alarm for every alert.

    Each alarm includes its window's last record, ordered by partition and then offset. That record may
    belong to an earlier batch, so it is stored in the window state alongside the aggregates.
    """

    KEEPS_LAST_RECORD = True

    def _report(
        self,
        batch: Batch,
        entry: LedgerEntry,
        records: DataFrame,
        late_records: DataFrame,
    ) -> None:
        update_columns = ["window_start", "sample_count"]
        alerts = select_alerts(entry.read("updates"), self.rules).select(
            "last.*", "avg_value", *update_columns
        )
        _save_events(
            batch,
            entry,
            records.count(),
            _events(entry.read("quarantine"), REJECTED, col("reason"), "cause"),
            _events(late_records, LATE, lit(None).cast("string")),
            _events(
                alerts,
                ALARM,
                format_alarm(col("record_key"), col("avg_value")),
                *update_columns,
            ),
        )
        super()._report(
            batch,
            entry,
            records,
            entry.read("events").filter(col("event_kind") == LATE),
        )


class LoggedPointStoreJob(PointStoreJob):
    """A point store job that logs the summaries it cannot convert to points."""

    def _report(self, batch: Batch, entry: LedgerEntry, records: DataFrame) -> None:
        skipped = entry.read("skipped").withColumnRenamed("reason", "cause")
        _save_events(
            batch,
            entry,
            records.count(),
            _events(skipped, REJECTED, lit(UNPARSABLE), "cause"),
        )
        super()._report(batch, entry, records)


def _events(
    records: DataFrame, kind: str, detail: Column, *extra_columns: str
) -> DataFrame:
    event_columns = [lit(kind).alias("event_kind"), detail.alias("detail")]
    return records.select(*schemas.RECORD_COLUMNS, *event_columns, *extra_columns)


def _save_events(
    batch: Batch, entry: LedgerEntry, input_count: int, *event_dfs: DataFrame
) -> None:
    batch_number = lit(batch.number).cast("long").alias("batch_number")
    all_events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )
    saved_events = entry.save(
        "events", all_events.select(batch_number, "*").hint("rebalance")
    )
    counts = [
        count_if(col("event_kind") == kind).alias(f"{kind}_rows")
        for kind in (REJECTED, LATE, ALARM)
    ]
    entry.save(
        "counts",
        saved_events.select(
            batch_number, lit(input_count).cast("long").alias("read_rows"), *counts
        ),
    )
