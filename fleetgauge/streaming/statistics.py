"""Streaming statistics per host and metric.

Each batch writes partial aggregates for the windows it touches, and these are merged on read.
No totals are kept in state, so samples are never late unless a job chooses to close windows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import MINUTE, add_seconds
from fleetgauge.operators.decoding import decode_samples, valid_records
from fleetgauge.operators.lateness import advance_stream_times, is_closed
from fleetgauge.operators.samples import SERIES_KEY, filter_timestamped_samples
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.operators.windows import (
    build_merge_totals_exprs,
    aggregate_record_windows,
    aggregate_sample_windows,
    with_average,
)
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.streaming.ledger import LedgerEntry, LedgerJob
from fleetgauge.streaming.runner import Batch, Job

_PARTIAL_AGGREGATE_SCHEMA = (
    "host string, metric_name string, window_start timestamp, "
    "sample_count bigint, sum_value double, min_value double, max_value double"
)


class TumblingStats(LedgerJob):
    """Aggregates the raw log's valid records per host, metric and tumbling window.

    The backlog present at startup is counted in full. Once the job is live, a window is closed for a
    partition when an earlier batch has advanced that partition's stream time past the window's grace
    period. Records that arrive after that are aggregated in ``late_totals`` instead.
    """

    def __init__(self, spark: SparkSession, job: Job, rules: Rules = DEFAULT_RULES):
        super().__init__(
            spark, job, ("clocks",), f"windows of {rules.window_seconds} seconds"
        )
        self.rules = rules
        self._is_live = False

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the query. For a live job, block until the backlog has been processed."""
        self._is_live = False
        if self.job.trigger_seconds is not None:
            replace(self.job, trigger_seconds=None).for_each_batch(
                stream, self.process
            ).awaitTermination()
            self._is_live = True
        return super().start(stream)

    def windows(self) -> DataFrame:
        return with_average(
            _merge_partial_totals(self.ledger.read(_PARTIAL_AGGREGATE_SCHEMA, "parts"))
        )

    def late_totals(self) -> DataFrame:
        return with_average(
            _merge_partial_totals(self.ledger.read(_PARTIAL_AGGREGATE_SCHEMA, "late"))
        )

    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        valid = valid_records(
            decode_samples(repartition_if_few_splits(batch.rows, *POSITION_COLUMNS))
        )
        partials = aggregate_record_windows(
            valid, self.rules, [*SERIES_KEY, "record_partition"]
        )
        stream_times = previous and previous.read("clocks")
        if self._is_live and previous:
            is_late = coalesce(is_closed(self.rules), lit(False))
            entry.route(
                partials.join(stream_times, "record_partition", "left"),
                parts=~is_late,
                late=is_late,
            )
            batch.report(
                late=lambda: entry.read("late").agg(F.sum("sample_count")).first()[0]
                or 0
            )
        else:
            entry.save("parts", partials)
        entry.save(
            "clocks",
            advance_stream_times(
                entry.read("parts").withColumnRenamed("update_time", "newest"),
                stream_times,
            ),
        )


class MovingStats(LedgerJob):
    """Aggregates typed samples per host and metric in windows that slide by ``step_seconds`` and span ``steps`` steps."""

    def __init__(
        self, spark: SparkSession, job: Job, step_seconds: int = MINUTE, steps: int = 5
    ):
        super().__init__(spark, job, layout=f"steps of {step_seconds} seconds")
        self.step_seconds = step_seconds
        self.steps = steps

    def windows(self) -> DataFrame:
        step_offset = explode(sequence(lit(0), lit(self.steps - 1)))
        step_totals = _merge_partial_totals(
            self.ledger.read(_PARTIAL_AGGREGATE_SCHEMA, "parts")
        ).withColumn("age", step_offset)
        window_start = add_seconds("window_start", -col("age") * self.step_seconds)
        return with_average(
            _merge_partial_totals(step_totals.withColumn("window_start", window_start))
        )

    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        entry.save(
            "parts",
            aggregate_sample_windows(
                filter_timestamped_samples(batch.rows), self.step_seconds, SERIES_KEY
            ),
        )


def _merge_partial_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*SERIES_KEY, "window_start").agg(
        *build_merge_totals_exprs()
    )
