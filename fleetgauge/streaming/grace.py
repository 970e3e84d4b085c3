"""Windowed aggregation of the raw stream with an exact, per-partition grace period.

Each partition's stream time is persisted between batches along with the open windows, so results
don't depend on batch boundaries or restarts. Batches must deliver each partition in offset order;
an offset regression fails the job.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetgauge import schemas
from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import MICROS, MINUTE
from fleetgauge.operators.changelog import running_updates_per_partition
from fleetgauge.operators.decoding import decode_samples, rejected_records
from fleetgauge.operators.lateness import (
    AGGREGATED_COLUMNS,
    split_late_records,
    advance_stream_times,
    is_closed,
    compute_window_close_offsets,
)
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY,
    select_alerts,
    merge_partial_aggregates,
    compute_partial_aggregates,
    with_status_and_severity,
)
from fleetgauge.sources.workspace import cached, run_together
from fleetgauge.streaming.ledger import LedgerEntry, LedgerJob
from fleetgauge.streaming.runner import Batch, Job

_WINDOW_SCHEMA = (
    "host string, window_start timestamp, sample_count bigint, sum_value double, min_value double, max_value double, "
    "update_time timestamp, first struct<record_partition: int, record_offset: bigint, metric_name: string>"
)
_RUNNING_ALERT_SCHEMA = (
    "record_partition int, record_offset bigint, host string, window_start timestamp, metric string, "
    "sample_count bigint, avg_value double, severity string"
)


class OffsetOrderError(RuntimeError):
    """Raised when a batch has records at or before their partition's last processed offset."""


class GracePeriodJob(LedgerJob):
    """Decodes raw records, quarantines invalid ones, drops late ones and aggregates the rest."""

    # Whether to retain the payload of valid records and each window's ``last`` record by position.
    KEEPS_LAST_RECORD = False

    def __init__(self, spark: SparkSession, job: Job, rules: Rules = DEFAULT_RULES):
        layout = f"windows of {rules.window_seconds} seconds with {rules.grace_seconds} of grace"
        layout += ", each with its last record" if self.KEEPS_LAST_RECORD else ""
        super().__init__(spark, job, ("closings", "clocks", "offsets", "open"), layout)
        self.rules = rules

    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        stream_times = previous and previous.read("clocks")
        is_valid = col("reason").isNull()
        # Drop payloads that aren't needed downstream to keep the cache small.
        decoded = (
            decode_samples(
                repartition_if_few_splits(batch.rows, *schemas.POSITION_COLUMNS)
            )
            .withColumn(
                "payload", when(~is_valid | lit(self.KEEPS_LAST_RECORD), col("payload"))
            )
            .drop("host", "payload_ts")
        )
        with cached(decoded):
            raw_columns = ["record_key", "payload"] if self.KEEPS_LAST_RECORD else []
            valid = (
                decoded.filter(is_valid)
                .withColumn("host", col("record_key"))
                .select(*AGGREGATED_COLUMNS, *raw_columns)
            )
            close_offsets = entry.save(
                "closings",
                compute_window_close_offsets(valid, self.rules, stream_times),
            )
            (accepted, late), *_ = run_together(
                decoded.sparkSession,
                lambda: split_late_records(close_offsets, valid, self.rules),
                lambda: entry.save("quarantine", rejected_records(decoded, "cause")),
                lambda: entry.save(
                    "clocks", advance_stream_times(close_offsets, stream_times)
                ),
                lambda: _advance_offsets(decoded, previous, entry),
            )
            self._fold(accepted, previous, entry)
            self._report(batch, entry, decoded, late)

    def _report(
        self, batch: Batch, entry: LedgerEntry, records: DataFrame, late: DataFrame
    ) -> None:
        batch.report(
            records=records.count,
            rejected=lambda: entry.read("quarantine").count(),
            late=late.count,
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected records with their payload, ``reason`` and optional ``cause``."""
        return self.ledger.read(
            f"{schemas.RECORD_SCHEMA}, reason string, cause string", "quarantine"
        )

    def open_windows(self) -> DataFrame:
        """Return the window totals kept in state for the next batch."""
        return self.ledger.read(_WINDOW_SCHEMA, "open")

    @abstractmethod
    def _fold(
        self, accepted: DataFrame, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        """Write the batch's results to ``entry``, along with the ``open`` state table for the next batch."""

    def _add_up(
        self, accepted: DataFrame, state: DataFrame | None, keys: Sequence[str]
    ) -> DataFrame:
        """Merge this batch into each window's totals. ``is_changed`` flags the windows it updated."""
        max_columns = (
            {"last": struct(*schemas.RECORD_COLUMNS)} if self.KEEPS_LAST_RECORD else {}
        )
        columns = [*keys, *TOTAL_COLUMNS, "update_time", "first", *max_columns]
        partials = compute_partial_aggregates(
            accepted,
            self.rules,
            extra=[F.max(value).alias(name) for name, value in max_columns.items()],
        )
        partials = partials.select(*columns, lit(True).alias("is_changed"))
        if state is not None:
            partials = partials.unionByName(
                state.select(*columns, lit(False).alias("is_changed"))
            )
        return merge_partial_aggregates(
            partials,
            keys,
            *[F.max(name).alias(name) for name in ("is_changed", *max_columns)],
        )

    def _add_up_per_partition(
        self, accepted: DataFrame, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> DataFrame:
        """Return window totals per partition, joined with each partition's ``stream_time``."""
        totals = self._add_up(
            accepted,
            previous and previous.read("open"),
            ["record_partition", *WINDOW_KEY],
        )
        return totals.join(entry.read("clocks"), "record_partition")


class WindowTotals(GracePeriodJob):
    """Maintains a table of totals per host and window, across partitions.

    A window stays in state until every partition has closed it, or until most active partitions
    have been ``MAX_LAG_SECONDS`` past it for two batches. This prevents an idle partition from
    blocking eviction and a fast clock from forcing it. If a partition later updates an evicted
    window, its totals are restored from the table.
    """

    MAX_LAG_SECONDS = 10 * MINUTE

    def totals(self, batches: int | None = None) -> DataFrame:
        """Return the latest totals for every window, optionally as of the first ``batches`` batches."""
        schema = (
            f"{_WINDOW_SCHEMA}, last struct<{schemas.RECORD_SCHEMA}>"
            if self.KEEPS_LAST_RECORD
            else _WINDOW_SCHEMA
        )
        return _get_latest_versions(
            self.ledger.read(schema, "updates", batches=batches)
        )

    def updates_of(self, batch: Batch) -> DataFrame:
        """Return the windows updated by a processed batch, with their status and severity."""
        return with_status_and_severity(
            self.ledger.entry_of(batch).read("updates"), self.rules
        )

    def _fold(
        self, accepted: DataFrame, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        state, horizon = (
            (previous.read("open"), previous.horizon) if previous else (None, None)
        )
        if horizon is not None:
            state = self._with_forgotten(
                state, accepted.filter(self._closes_at() <= horizon)
            )
        entry.horizon = self._last_forgotten(previous, entry)
        is_open = (
            lit(True) if entry.horizon is None else self._closes_at() > entry.horizon
        )
        entry.route(
            self._add_up(accepted, state, WINDOW_KEY),
            updates=col("is_changed"),
            open=is_open,
        )

    def _last_forgotten(
        self, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> int | None:
        """Return the close time of the latest window that can be evicted from state."""
        stream_times = entry.read("clocks")
        windows = entry.read("closings").select("window_start")
        for recent_entry in filter(None, (previous, entry)):
            active_partitions = (
                recent_entry.read("closings")
                .groupBy("record_partition")
                .agg(F.max("newest").alias("newest"))
            )
            median_time = active_partitions.agg(
                percentile_approx(unix_micros("newest"), 0.5).alias("pace")
            )
            stream_times = stream_times.unionByName(
                median_time, allowMissingColumns=True
            )
        watermark = greatest(
            unix_micros(F.min("stream_time")),
            F.min("pace") - self.MAX_LAG_SECONDS * MICROS,
        )
        is_expired = self._closes_at() <= lit(stream_times.agg(watermark).first()[0])
        if previous:
            windows = windows.union(previous.read("open").select("window_start"))
        latest_close_time = F.max(when(is_expired, self._closes_at()))
        return windows.agg(
            greatest(latest_close_time, lit(previous and previous.horizon))
        ).first()[0]

    def _closes_at(self) -> Column:
        return (
            unix_micros("window_start")
            + (self.rules.window_seconds + self.rules.grace_seconds) * MICROS
        )

    def _with_forgotten(
        self, state: DataFrame, delayed_records: DataFrame
    ) -> DataFrame:
        """Restore the saved totals of evicted windows that these records reopen. Usually there are none."""
        min_window_start = delayed_records.agg(
            F.min(unix_micros("window_start"))
        ).first()[0]
        if min_window_start is None:
            return state
        history = self.totals().filter(
            col("window_start") >= timestamp_micros(lit(min_window_start))
        )
        reopened = history.join(
            delayed_records.select(*WINDOW_KEY).distinct(), list(WINDOW_KEY)
        )
        return state.unionByName(reopened, allowMissingColumns=True)


class ClosedWindowsJob(GracePeriodJob):
    """Appends each window once per partition, when its grace period expires."""

    def windows(self) -> DataFrame:
        return with_status_and_severity(
            self.ledger.read(f"record_partition int, {_WINDOW_SCHEMA}", "closed"),
            self.rules,
        )

    def _fold(
        self, accepted: DataFrame, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        totals = self._add_up_per_partition(accepted, previous, entry)
        entry.route(totals, closed=is_closed(self.rules), open=~is_closed(self.rules))


class RunningAlertsJob(GracePeriodJob):
    """Appends an alert for every record after which its window's running average breaches the threshold."""

    def alerts(self) -> DataFrame:
        return self.ledger.read(_RUNNING_ALERT_SCHEMA, "alerts")

    def _fold(
        self, accepted: DataFrame, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        updates = running_updates_per_partition(
            accepted, self.rules, previous and previous.read("open")
        )
        columns = [
            *schemas.POSITION_COLUMNS,
            *WINDOW_KEY,
            "metric",
            "sample_count",
            "avg_value",
            "severity",
        ]
        entry.save("alerts", select_alerts(updates, self.rules).select(*columns))
        open_window_records = accepted.join(
            entry.read("clocks"), "record_partition"
        ).filter(~is_closed(self.rules))
        entry.save(
            "open",
            self._add_up_per_partition(open_window_records, previous, entry).filter(
                ~is_closed(self.rules)
            ),
        )


def _advance_offsets(
    records: DataFrame, previous: LedgerEntry | None, entry: LedgerEntry
) -> None:
    offset = col("record_offset")
    offset_ranges = records.groupBy("record_partition").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    if previous:
        committed_offsets = previous.read("offsets").select(
            "record_partition", col("last").alias("reached")
        )
        offset_ranges = offset_ranges.join(
            committed_offsets, "record_partition", "full"
        ).withColumn("last", coalesce("last", "reached"))
    saved_offsets = entry.save("offsets", offset_ranges)
    if previous and (regression := saved_offsets.filter("first <= reached").first()):
        raise OffsetOrderError(
            f"partition {regression.record_partition} goes back from offset {regression.reached} to {regression['first']}; "
            "a folder's files must be written in offset order, or fit into one batch"
        )


def _get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each window: the one with the highest count, as counts only increase."""
    value_columns = [name for name in updates.columns if name not in WINDOW_KEY]
    return updates.groupBy(*WINDOW_KEY).agg(
        *[max_by(name, updates["sample_count"]).alias(name) for name in value_columns]
    )
