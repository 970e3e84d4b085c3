"""Monitors that incrementally maintain a table of findings per host, regardless of event arrival order.

A monitor's state is a table of rows, each relevant only to events in a known time range. Recent
rows stay in state between batches, and the rest are archived to the ``settled`` table. When a late
event affects an archived row, that row is restored and reprocessed. State retention therefore
determines the cost of a batch, but the findings always match those of a single run over all events.
"""

from __future__ import annotations

import operator
from abc import abstractmethod
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.config import CPU, DEFAULT_RULES, Rules
from fleetgauge.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    bucket_end,
    add_seconds,
    seconds_between,
)
from fleetgauge.functions.levels import NORMAL
from fleetgauge.operators.alerts import (
    INCIDENT_GAP_SECONDS,
    group_into_incidents,
    with_recovery,
)
from fleetgauge.operators.decoding import decode_alerts, summaries_with_status
from fleetgauge.operators.samples import filter_timestamped_samples
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.operators.spans import merge_spans
from fleetgauge.operators.throttle import COOLDOWN_SECONDS, throttle_alerts
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.workspace import cached
from fleetgauge.streaming.ledger import LedgerEntry, LedgerJob
from fleetgauge.streaming.runner import Batch, Job

# Rows stay in state until events this far behind a batch's progress can no longer affect them.
CARRY_SECONDS = HOUR

_POSITION_SCHEMA = "record_partition int, record_offset bigint"
_ROW_ID_TYPE = "struct<batch: bigint, serial: bigint>"
_ROW_ID_SCHEMA = f"row_id {_ROW_ID_TYPE}"
# A batch's progress is this quantile of its event times, so a few fast clocks don't skew it.
_PROGRESS_SHARE = 0.9


class Monitor(LedgerJob):
    """Shared batch processing for monitors. An entry's horizon is the latest event time relevant to an archived row."""

    TIME: str
    ROW: str

    def __init__(self, spark: SparkSession, job: Job):
        super().__init__(spark, job, ("open",), self.ROW)

    def findings(self) -> DataFrame:
        """Return all findings as of the latest batch, including open ones."""
        return self._findings(
            self._current("settled", "open").select(*StructType.fromDDL(self.ROW).names)
        )

    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        with cached(self._events(batch.rows)) as events:
            event_time = unix_micros(self.TIME)
            horizon = previous and previous.horizon
            oldest, progress = events.agg(
                F.min(event_time), percentile_approx(event_time, _PROGRESS_SHARE)
            ).first()
            state = previous and previous.read("open")
            if None not in (oldest, horizon) and oldest <= horizon:
                restored = entry.save(
                    "recalled",
                    self._settled_for(
                        events.filter(event_time <= horizon), oldest, horizon
                    ),
                )
                state = state.unionByName(restored)
                batch.report(recalled=restored.count)

            columns = StructType.fromDDL(self.ROW).names
            since, until = map(unix_micros, self._reach())
            row_id = struct(lit(batch.number), monotonically_increasing_id()).cast(
                _ROW_ID_TYPE
            )
            rows = self._fold(events, state and state.select(*columns))
            rows = rows.select(
                *columns,
                since.alias("since"),
                until.alias("until"),
                row_id.alias("row_id"),
            )
            watermark = greatest(
                lit(progress).cast("long") - CARRY_SECONDS * MICROS, lit(horizon)
            )
            is_expired = coalesce(col("until") <= watermark, lit(False))
            entry.route(rows, settled=is_expired, open=~is_expired, **self._outputs())
            entry.horizon = (
                entry.read("settled")
                .agg(greatest(F.max("until"), lit(horizon)))
                .first()[0]
            )

    def _current(self, *tables: str) -> DataFrame:
        """Return the rows of ``tables``, excluding those since restored for reprocessing."""
        batch_count = self.ledger.batch_count()
        rows = self.ledger.read(
            f"{self.ROW}, since bigint, until bigint, {_ROW_ID_SCHEMA}",
            *tables,
            batches=batch_count,
        )
        # Including ``until`` in the join key lets a filter on it prune both scans.
        restored = self.ledger.read(
            f"until bigint, {_ROW_ID_SCHEMA}", "recalled", batches=batch_count
        )
        return rows.join(restored, ["row_id", "until"], "left_anti")

    def _settled_for(
        self, late_events: DataFrame, oldest: int, horizon: int
    ) -> DataFrame:
        """Return the archived rows whose time range overlaps that of their host's late events.

        Hosts whose delays are within a factor of two share one range in the scan filter. This yields at
        most 65 ranges, and a host whose clock is decades off doesn't force a scan of everything in between.
        """
        event_time = unix_micros(self.TIME)
        host_ranges = late_events.groupBy("host").agg(
            F.min(event_time).alias("earliest"), F.max(event_time).alias("latest")
        )
        delay_bucket = floor(log2(horizon - col("earliest").cast("double") + 1))
        bucket_ranges = (
            host_ranges.groupBy(delay_bucket)
            .agg(F.min("earliest"), F.max("latest"))
            .collect()
        )
        scan_filter = reduce(
            operator.or_,
            [_overlaps(earliest, latest) for _, earliest, latest in bucket_ranges],
        )
        rows = skew_aware_join(
            self._current("settled").filter(scan_filter & (col("until") >= oldest)),
            host_ranges,
            ["host"],
        )
        return rows.filter(_overlaps(col("earliest"), col("latest"))).drop(
            "earliest", "latest"
        )

    @abstractmethod
    def _events(self, rows: DataFrame) -> DataFrame:
        """Extract the events from a micro-batch, each with a ``host`` and the column named by ``TIME``."""

    @abstractmethod
    def _fold(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        """Return ``state`` updated with ``events``. The given state includes every row the events can affect."""

    @abstractmethod
    def _reach(self) -> tuple[Column, Column]:
        """Return the inclusive time bounds within which an event can update or depend on a row. Null means unbounded."""

    def _findings(self, rows: DataFrame) -> DataFrame:
        return rows

    def _outputs(self) -> dict[str, Column]:
        """Return additional output tables, each mapped to the predicate for the rows to append to it."""
        return {}


class Incidents(Monitor):
    """Groups the alert log into incidents. A late alert can extend an incident or merge two."""

    TIME = "alert_time"
    ROW = (
        "host string, first_time timestamp, last_time timestamp, alert_count bigint, peak_avg double, "
        "critical_since timestamp"
    )

    def _events(self, rows: DataFrame) -> DataFrame:
        return decode_alerts(repartition_if_few_splits(rows, *POSITION_COLUMNS))

    def _fold(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        return group_into_incidents(events, state)

    def _reach(self) -> tuple[Column, Column]:
        return add_seconds("first_time", -INCIDENT_GAP_SECONDS), add_seconds(
            "last_time", INCIDENT_GAP_SECONDS
        )


class Throttle(Monitor):
    """Emits at most one alert from the alert log per host and cooldown period.

    A late alert is inserted in event-time order, and the findings after it are recomputed. Rows
    written to ``notifications`` are never retracted, and no alert is written there twice. After a
    late arrival, that table can therefore contain alerts that the findings now count as suppressed.
    """

    TIME = "alert_time"
    NOTIFICATION = (
        f"{_POSITION_SCHEMA}, host string, alert_time timestamp, avg_value double"
    )
    # One row per alert. Only emitted alerts have a ``held_count``.
    ROW = f"{NOTIFICATION}, held_count bigint, was_sent boolean"

    def notifications(self) -> DataFrame:
        """Return all notifications, each written once by the batch that emitted it."""
        return self.ledger.read(self.NOTIFICATION, "notifications")

    def _events(self, rows: DataFrame) -> DataFrame:
        return decode_alerts(repartition_if_few_splits(rows, *POSITION_COLUMNS)).select(
            *POSITION_COLUMNS, "host", "alert_time", "avg_value"
        )

    def _fold(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        alerts = events.withColumn("was_sent", lit(False))
        candidates = events
        if state is not None:
            is_emitted = col("held_count").isNotNull()
            # Alerts before a host's first notification in state are suppressed by an archived notification.
            first_emit_times = (
                state.filter(is_emitted)
                .groupBy("host")
                .agg(F.min("alert_time").alias("start"))
            )
            replayed_alerts = skew_aware_join(state, first_emit_times, ["host"]).filter(
                "alert_time >= start"
            )
            candidates = events.unionByName(replayed_alerts.select(*events.columns))
            alerts = alerts.union(
                state.select(*events.columns, col("was_sent") | is_emitted)
            )
        return alerts.join(
            throttle_alerts(candidates).select(*POSITION_COLUMNS, "held_count"),
            list(POSITION_COLUMNS),
            "left",
        )

    def _reach(self) -> tuple[Column, Column]:
        return _null_timestamp(), add_seconds("alert_time", COOLDOWN_SECONDS)

    def _findings(self, rows: DataFrame) -> DataFrame:
        return rows.dropna(subset="held_count").drop("was_sent")

    def _outputs(self) -> dict[str, Column]:
        return {"notifications": col("held_count").isNotNull() & ~col("was_sent")}


class Recoveries(Monitor):
    """Matches each alert with its host's next normal summary, if one occurs within ten minutes."""

    TIME = "event_time"
    # Each row is either an alert with its current outcome or a normal summary.
    ROW = f"{_POSITION_SCHEMA}, host string, alert_time timestamp, recovered_at timestamp, summary_time timestamp"
    WITHIN_SECONDS = 10 * MINUTE

    def start(self, stream: DataFrame, summaries: DataFrame) -> StreamingQuery:
        """Start on the union of the alert and summary logs, so one checkpoint tracks the offsets of both."""
        alerts = stream.withColumn("is_alert", lit(True))
        return super().start(
            alerts.unionByName(summaries.withColumn("is_alert", lit(False)))
        )

    def _events(self, rows: DataFrame) -> DataFrame:
        records = repartition_if_few_splits(rows, *POSITION_COLUMNS)
        alerts = decode_alerts(records.filter("is_alert")).select(
            *POSITION_COLUMNS, "host", "alert_time"
        )
        summaries = summaries_with_status(records.filter(~col("is_alert")), NORMAL)
        events = alerts.unionByName(summaries, allowMissingColumns=True)
        return events.withColumn(self.TIME, coalesce("alert_time", "summary_time"))

    def _fold(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        rows = events.drop(self.TIME).withColumn("recovered_at", _null_timestamp())
        rows = rows if state is None else rows.unionByName(state)
        alerts = rows.dropna(subset="alert_time").withColumnRenamed(
            "recovered_at", "known"
        )
        summaries = rows.dropna(subset="summary_time")
        outcomes = with_recovery(
            alerts, summaries.select("host", "summary_time"), self.WITHIN_SECONDS
        )
        updated_alerts = outcomes.withColumn(
            "recovered_at", least("known", "recovered_at")
        )
        return updated_alerts.drop("known").unionByName(summaries)

    def _reach(self) -> tuple[Column, Column]:
        since = coalesce(
            "alert_time", add_seconds("summary_time", -self.WITHIN_SECONDS)
        )
        return since, coalesce(
            "summary_time",
            "recovered_at",
            add_seconds("alert_time", self.WITHIN_SECONDS),
        )

    def _findings(self, rows: DataFrame) -> DataFrame:
        alerts = rows.dropna(subset="alert_time").drop("summary_time")
        return alerts.withColumn(
            "recovery_seconds", seconds_between("alert_time", "recovered_at")
        )


class Silences(Monitor):
    """Reports hosts that send no records for more than two minutes, and when they resume.

    Any keyed record in the raw log counts as a heartbeat, so payloads are never read. An ongoing
    silence is measured up to ``now`` if given, or else up to the latest record outside the 10% of
    hosts furthest ahead, so that one fast clock doesn't make all other hosts appear silent.
    """

    TIME = "record_time"
    # One row per gap in a host's records, including the gaps before its first and after its last record.
    ROW = "host string, last_seen timestamp, back_at timestamp"
    LIMIT_SECONDS = 2 * MINUTE

    def __init__(self, spark: SparkSession, job: Job, now: datetime | None = None):
        super().__init__(spark, job)
        self.now = now

    def start(self, stream: DataFrame) -> StreamingQuery:
        return super().start(stream.select("record_key", "record_time"))

    def _events(self, rows: DataFrame) -> DataFrame:
        heartbeats = rows.withColumnRenamed("record_key", "host").dropna()
        return (
            heartbeats.filter(col(self.TIME) < lit(self.now))
            if self.now
            else heartbeats
        )

    def _fold(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        min_timestamp = timestamp_micros(lit(-(2**61)))
        spans = events.select(
            "host",
            col(self.TIME).alias("first_time"),
            col(self.TIME).alias("last_time"),
        )
        if state is not None:
            # Outside the gaps in state, a host is either active or in an archived gap that no event affects.
            active_from = coalesce(
                lag("back_at").over(Window.partitionBy("host").orderBy("last_seen")),
                min_timestamp,
            )
            spans = spans.union(
                state.select("host", active_from, "last_seen").dropna(
                    subset="last_seen"
                )
            )
        host_window = Window.partitionBy("host").orderBy("first_time")
        is_first = lag("last_time").over(host_window).isNull() & (
            col("first_time") > min_timestamp
        )
        gap_before = when(
            is_first,
            struct(
                _null_timestamp().alias("last_seen"), col("first_time").alias("back_at")
            ),
        )
        gap_after = struct(
            col("last_time").alias("last_seen"),
            lead("first_time").over(host_window).alias("back_at"),
        )
        active_spans = merge_spans(spans, self.LIMIT_SECONDS * MICROS).withColumn(
            "gaps", array(gap_before, gap_after)
        )
        return active_spans.select("host", inline(array_compact("gaps")))

    def _reach(self) -> tuple[Column, Column]:
        return col("last_seen"), col("back_at")

    def _findings(self, rows: DataFrame) -> DataFrame:
        now = lit(self.now) if self.now else self._fleet_time()
        gaps = rows.withColumn(
            "silent_seconds", seconds_between("last_seen", coalesce("back_at", now))
        )
        return gaps.filter(col("silent_seconds") > self.LIMIT_SECONDS)

    def _fleet_time(self) -> Column:
        """Estimate the fleet's current time. With at most two hosts, outliers can't be identified, so use the latest."""
        hosts = self.ledger.read(self.ROW, "open").filter(col("back_at").isNull())
        host_count = hosts.count()
        quantile = (
            1.0
            if host_count <= 2
            else 1 - (max(host_count // 10, 1) + 0.5) / host_count
        )
        micros = hosts.agg(
            percentile_approx(unix_micros("last_seen"), quantile)
        ).first()[0]
        return timestamp_micros(lit(micros).cast("long"))


class SustainedAlerts(Monitor):
    """Monitors typed samples: fires after three consecutive minutes above the CPU threshold, and resolves at OK."""

    TIME = "sample_time"
    # One row per host and minute, with the active alert's fire time and the end times of the previous
    # OK minute and of the next minute with data.
    ROW = (
        "host string, minute_end timestamp, count bigint, sum double, fired_at timestamp, calm_end timestamp, "
        "next_end timestamp"
    )
    RUN_MINUTES = 3
    RUN_UP_SECONDS = (RUN_MINUTES - 1) * MINUTE

    def __init__(self, spark: SparkSession, job: Job, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, job)
        self.rules = rules

    def _events(self, rows: DataFrame) -> DataFrame:
        return filter_timestamped_samples(rows, CPU).select(
            "host", self.TIME, "metric_value"
        )

    def _fold(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        host_window = Window.partitionBy("host").orderBy("second")
        is_ok = self._calms()
        minute_end = col("minute_end")
        preceding_window = host_window.rowsBetween(Window.unboundedPreceding, -1)
        # A change propagates up to the next unchanged OK minute. All other minutes keep their previous
        # result, as the rows it was derived from may have been archived.
        last_changed_end = F.max(when(col("is_changed"), minute_end)).over(host_window)
        last_unchanged_ok_end = F.max(
            when(is_ok & ~col("is_changed"), minute_end)
        ).over(preceding_window)
        is_unaffected = last_changed_end.isNull() | coalesce(
            last_changed_end < last_unchanged_ok_end, lit(False)
        )
        minutes = self._minutes(events, state).withColumn("is_kept", is_unaffected)

        breach_count = count_if(col("sum") / col("count") > self.rules.threshold)
        should_fire = (
            breach_count.over(host_window.rangeBetween(-self.RUN_UP_SECONDS, 0))
            == self.RUN_MINUTES
        )
        saved_ok_end = F.max(when(col("is_kept"), col("calm_end"))).over(host_window)
        derived_columns = {
            "reason": when(col("is_kept"), col("fired_at")).when(
                should_fire, minute_end
            ),
            "calm_end": greatest(
                F.max(when(is_ok, minute_end)).over(preceding_window), saved_ok_end
            ),
            "next_end": least(lead(minute_end).over(host_window), "next_end"),
        }
        # Between one OK minute and the next, only the first trigger counts.
        episode_window = Window.partitionBy("host", "calm_end").orderBy("second")
        return minutes.withColumns(derived_columns).withColumn(
            "fired_at", F.min("reason").over(episode_window)
        )

    def _minutes(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        sum_columns = {"count": lit(1), "sum": col("metric_value")}
        max_columns = {
            **dict.fromkeys(["fired_at", "calm_end", "next_end"], _null_timestamp()),
            "is_changed": lit(True),
        }
        partials = events.withColumns(
            {"minute_end": bucket_end(self.TIME, MINUTE), **sum_columns, **max_columns}
        )
        if state is not None:
            partials = partials.unionByName(
                state.withColumn("is_changed", lit(False)), allowMissingColumns=True
            )
        agg_exprs = [F.sum(name).alias(name) for name in sum_columns] + [
            F.max(name).alias(name) for name in max_columns
        ]
        return (
            partials.groupBy("host", "minute_end")
            .agg(*agg_exprs)
            .withColumn("second", unix_seconds("minute_end"))
        )

    def _calms(self) -> Column:
        return col("sum") / col("count") <= min(
            self.rules.warning_above, self.rules.threshold
        )

    def _reach(self) -> tuple[Column, Column]:
        needed_until = greatest(
            "next_end", add_seconds("minute_end", self.RUN_UP_SECONDS)
        )
        return add_seconds("calm_end", -MINUTE), when(
            col("next_end").isNotNull(), needed_until
        )

    def _findings(self, rows: DataFrame) -> DataFrame:
        last_minutes = rows.dropna(subset="fired_at").filter(
            self._calms() | col("next_end").isNull()
        )
        return last_minutes.select(
            "host",
            "fired_at",
            when(self._calms(), col("minute_end")).alias("resolved_at"),
        )


def _overlaps(earliest: Column | int, latest: Column | int) -> Column:
    return (col("until") >= earliest) & (
        col("since").isNull() | (col("since") <= latest)
    )


def _null_timestamp() -> Column:
    return lit(None).cast("timestamp")
