"""Live dashboard: a streaming query upserts writes into the point store while a timer refreshes the panels.

Spark triggers no batch without new input, but points still age out of the time range. Refreshes therefore
run on their own schedule, each reading the points as of the last committed batch.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import TimeRange
from fleetgauge.operators import panels
from fleetgauge.operators.points import select_points
from fleetgauge.sources.folders import Commit, CommitLog, read_parquet, save_parquet
from fleetgauge.sources.point_store import FieldUpsertStore
from fleetgauge.streaming.runner import Job

_log = logging.getLogger(__name__)

Clock = Callable[[], datetime]

REFRESH_SECONDS = 5
PERIODS_PER_CHART = 60
# Number of refreshes to retain, since readers may still be using a superseded one.
REFRESHES_KEPT = 60

_PANEL_SCHEMA = "panel string, host string, status string, field_name string, row_time timestamp, panel_value double"


def make_clock(start: datetime | None = None) -> Clock:
    """Return the wall clock, or a clock that begins at ``start`` on its first call and advances in real time."""
    monotonic_start = None

    def now() -> datetime:
        nonlocal monotonic_start
        if start is None:
            return datetime.now(UTC)
        monotonic_now = time.monotonic()
        monotonic_start = monotonic_now if monotonic_start is None else monotonic_start
        return start + timedelta(seconds=monotonic_now - monotonic_start)

    return now


class LiveDashboard:
    """Maintains a working copy of the points and recent snapshots of the six panels in the job's folder.

    Charts cover ``range_seconds`` in buckets of 1/60 of that range, rounded down to whole seconds (at least one).
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        range_seconds: int = panels.CHART_SECONDS,
        refresh_seconds: float = REFRESH_SECONDS,
    ):
        self.spark = spark
        self.job = job
        self.range_seconds = range_seconds
        self.period_seconds = max(range_seconds // PERIODS_PER_CHART, 1)
        self.refresh_seconds = refresh_seconds
        self.store = FieldUpsertStore(spark, job.folder("points"))
        self._refreshes = CommitLog(spark, job.folder("refreshes"))

    def start(self, points: DataFrame, writes: DataFrame) -> StreamingQuery:
        """Seed the store with ``points`` on the first run, then upsert the ``writes`` stream from its checkpoint."""
        self.store.start_from(points)
        return self.job.for_each_batch(
            writes, lambda batch: self.store.write(batch.rows, batch.label)
        )

    def keep_current(
        self,
        query: StreamingQuery,
        clock: Clock,
        until: Callable[[], bool] = lambda: False,
    ) -> None:
        """Refresh immediately and then at every interval, until the query terminates or ``until`` returns true.

        If a refresh overruns its interval, the next one starts immediately. A failed refresh also
        stops the query.
        """
        try:
            while True:
                next_refresh_at = time.monotonic() + self.refresh_seconds
                self.refresh(clock())
                if (
                    query.awaitTermination(
                        max(next_refresh_at - time.monotonic(), 0.01)
                    )
                    or until()
                ):
                    return
        except Exception:
            query.stop()
            raise

    def refresh(self, now: datetime) -> None:
        """Atomically publish all six panels from a single snapshot of the points in the time range."""
        time_range = TimeRange.before(
            now, max(self.range_seconds, panels.RECENT_SECONDS)
        )
        commit = self._refreshes.next_commit("refresh")
        with self._refreshes.publishing(commit) as staging:
            # Caching would keep every shuffle partition, even empty ones, and each panel would run a task on each.
            points = save_parquet(
                select_points(self.store.points(time_range.dates()), time_range),
                staging / "points",
            )
            panels.refresh(
                points, now, self.range_seconds, self.period_seconds
            ).write.parquet(staging / "panels")
        for table in ("panels", "points"):
            self._refreshes.remove_if_own(
                f"{Commit(commit.number - REFRESHES_KEPT, commit.label).name}/{table}"
            )
        _log.info(
            "The panels for %s are in %s/panels",
            now.isoformat(),
            self._refreshes / commit.name,
        )

    def latest(self) -> DataFrame:
        """Read the most recently published panels. Safe to call from any process, even while the job is running."""
        commit = self._refreshes.latest()
        return read_parquet(
            self.spark,
            [self._refreshes / f"{commit.name}/panels"] if commit else [],
            _PANEL_SCHEMA,
        )
