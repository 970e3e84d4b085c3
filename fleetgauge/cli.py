"""The command line: one command for each job that is run on its own."""

from __future__ import annotations

import argparse
import logging
import signal
import sys
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.config import FLUSH_SECONDS, Rules, Settings
from fleetgauge.functions.clock import MINUTE, TimeRange
from fleetgauge.operators import line_files, maintenance, panels
from fleetgauge.operators.encoding import sample_messages
from fleetgauge.plans.catalog import all_queries
from fleetgauge.session import build_session
from fleetgauge.sources.logs import KAFKA_PREFIX, FolderLog, RecordLog, open_log
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.remote import InfluxSender, dry_run
from fleetgauge.sources.tables import BATCH_BYTES_SETTING, stream_parquet
from fleetgauge.streaming import monitors
from fleetgauge.streaming.copies import DeduplicationJob
from fleetgauge.streaming.dashboard import REFRESH_SECONDS, LiveDashboard, make_clock
from fleetgauge.streaming.events import EventLog, LoggedAnalysisJob, LoggedPointStoreJob
from fleetgauge.streaming.grace import WindowTotals
from fleetgauge.streaming.runner import Job
from fleetgauge.streaming.statistics import MovingStats, TumblingStats
from fleetgauge.streaming.storing import PointDeliveryJob, LatestStatus

# How long a stopping job may take to finish its batch. An unfinished one is redone on restart.
STOP_TIMEOUT_SECONDS = MINUTE
WATCH_INTERVAL_SECONDS = 15

# For each kind of finding: its job, the logs that the job reads, and how to get the findings.
WATCHERS = {
    "status": (LatestStatus, ["summaries"], LatestStatus.hosts),
    "silences": (monitors.Silences, ["raw"], monitors.Monitor.findings),
    "incidents": (monitors.Incidents, ["alerts"], monitors.Monitor.findings),
    "notifications": (monitors.Throttle, ["alerts"], monitors.Monitor.findings),
    "recoveries": (
        monitors.Recoveries,
        ["alerts", "summaries"],
        monitors.Monitor.findings,
    ),
    "sustained": (monitors.SustainedAlerts, ["samples"], monitors.Monitor.findings),
    "tumbling": (TumblingStats, ["raw"], TumblingStats.windows),
    "moving": (MovingStats, ["samples"], MovingStats.windows),
}
# For each job that sets rows aside: a job that can read its ledger, and how to get those rows.
QUARANTINE_VIEWS = {
    "analyze": (WindowTotals, WindowTotals.quarantine),
    **dict.fromkeys(
        ["store", "deliver", "status"], (LatestStatus, LatestStatus.skipped)
    ),
    "tumbling": (TumblingStats, TumblingStats.late_totals),
}
EVENT_VIEWS = {
    "all": EventLog.events,
    "standing": EventLog.standing_events,
    "counts": EventLog.counts,
}

_DEFAULT_HELP = "(default: %(default)s)"
_LOG_HELP = f"a folder, or {KAFKA_PREFIX}TOPIC {_DEFAULT_HELP}"


class Commands:
    """One method per command, whose docstring is also its help text."""

    def __init__(
        self, spark: SparkSession, settings: Settings, options: argparse.Namespace
    ):
        self.spark = spark
        self.settings = settings
        self.options = options

    def publish(self) -> None:
        """Publish a Parquet table of samples as JSON records keyed by host."""
        samples = self.spark.read.schema(schemas.SAMPLE_SCHEMA).parquet(
            self.options.samples
        )
        if self.options.metric:
            samples = samples.filter(samples["metric_name"] == self.options.metric)
        self._log("raw").append(
            sample_messages(samples), label=uuid.uuid4().hex, order="sample_id"
        )

    def analyze(self) -> None:
        """Turn raw records into summaries and alerts and, with --points, into stored points too."""
        job = self._job(self._rules().commit_seconds)
        store = self._store(may_be_new=True) if self.options.points else None
        analysis = LoggedAnalysisJob(
            self.spark,
            job,
            self._log("summaries"),
            self._log("alerts"),
            store,
            self._rules(),
        )
        run_until_stopped(analysis.start(self._stream("raw")))

    def store(self) -> None:
        """Store summaries as points."""
        storing = LoggedPointStoreJob(
            self.spark, self._job(FLUSH_SECONDS), self._store(may_be_new=True)
        )
        run_until_stopped(storing.start(self._stream("summaries")))

    def deliver(self) -> None:
        """Send summaries as points to the database that the INFLUXDB_* variables name."""
        settings = self.settings
        is_dry = self.options.dry_run
        sender = InfluxSender(
            settings.database_url,
            settings.database_org,
            settings.database_bucket,
            settings.database_token,
        )
        # A dry run has its own position, so that the real job still sends what the dry run has seen.
        job = self._job(FLUSH_SECONDS, "dry-run" if is_dry else None)
        delivery = PointDeliveryJob(
            self.spark, job, dry_run if is_dry else sender, keep_bodies=is_dry
        )
        run_until_stopped(delivery.start(self._stream("summaries")))

    def watch(self) -> None:
        """Keep one kind of finding up to date, and give the findings on stopping."""
        job_class, logs, findings = WATCHERS[self.options.kind]
        rules = (
            {"rules": self._rules()}
            if job_class in (monitors.SustainedAlerts, TumblingStats)
            else {}
        )
        watcher = job_class(
            self.spark, self._job(WATCH_INTERVAL_SECONDS, self.options.kind), **rules
        )
        run_until_stopped(watcher.start(*map(self._stream, logs)))
        self._present(findings(watcher))

    def dedupe(self) -> None:
        """Copy the raw log to a folder, without the records that were delivered more than once."""
        cleaning = DeduplicationJob(
            self.spark,
            self._job(FLUSH_SECONDS),
            FolderLog(self.spark, self.options.cleaned),
        )
        run_until_stopped(cleaning.start(self._stream("raw")))

    def rejects(self) -> None:
        """List what a running or stopped job has set aside: unusable records, or totals that came too late."""
        job_class, rejected = QUARANTINE_VIEWS[self.options.job]
        reader = job_class(self.spark, Job(self._state_of(self.options.job)))
        if not reader.ledger.batch_count():
            sys.exit(f"fleetgauge: no batch has been processed in {reader.job.path}")
        self._present(rejected(reader))

    def events(self) -> None:
        """List what a running or stopped analysis or store job has rejected, dropped as late and raised alarms for."""
        log = EventLog(self.spark, Job(self._state_of(self.options.job)))
        if not log.batches:
            sys.exit(
                f"fleetgauge: no batch has been processed in {self._state_of(self.options.job)}"
            )
        self._present(EVENT_VIEWS[self.options.show](log))

    def live(self) -> None:
        """Merge arriving writes into a copy of a point store, and publish the six panels at every interval."""
        options = self.options
        clock = make_clock(self.options.now)
        job = self._job(options.refresh_seconds)
        board = LiveDashboard(
            self.spark, job, options.range_seconds, options.refresh_seconds
        )
        merging = board.start(self._store().points(), self._stream("writes"))
        with _stop_event_on_signal() as asked_to_stop:
            board.keep_current(merging, clock, until=asked_to_stop.is_set)
            _wait_for_current_batch(merging)
            merging.stop()
            board.refresh(clock())
            self._present(board.latest())

    def dashboard(self) -> None:
        """Compute the six dashboard panels from a point store, once or again and again."""
        options, store = self.options, self._store()
        if options.refresh_seconds and options.output:
            sys.exit(
                "fleetgauge: a refreshing dashboard is printed, so it takes no --output"
            )
        period = options.period_seconds or max(
            options.range_seconds * panels.PERIOD_SECONDS // panels.CHART_SECONDS, 1
        )
        with _stop_event_on_signal() as asked_to_stop:
            while True:
                now = options.now or datetime.now(UTC)
                dates = TimeRange.before(
                    now, max(options.range_seconds, panels.RECENT_SECONDS)
                ).dates()
                self._present(
                    panels.refresh(
                        store.points(dates), now, options.range_seconds, period
                    )
                )
                if not options.refresh_seconds or asked_to_stop.wait(
                    options.refresh_seconds
                ):
                    return

    def upsert(self) -> None:
        """Merge a Parquet table of writes into a point store."""
        writes = self.spark.read.schema(schemas.POINT_WRITE_SCHEMA).parquet(
            self.options.writes
        )
        maintenance.upsert(self._store(may_be_new=True), writes)

    def backfill(self) -> None:
        """Rebuild a time range of a point store from the raw log."""
        time_range = TimeRange(self.options.start, self.options.stop)
        maintenance.backfill(
            self._store(), self._log("raw").read(), time_range, self._rules()
        )

    def retire(self) -> None:
        """Replace the points before a date by daily aggregates, and list the folders that can now be removed."""
        retention = maintenance.RetentionManager(self._store(), self.options.daily)
        retention.retire(self.options.before)
        print(
            *retention.store.superseded_folders(),
            *retention.daily.superseded_folders(),
            sep="\n",
        )

    def compact(self) -> None:
        """Rewrite a point store's scattered dates, and list the folders that it no longer needs."""
        store = self._store()
        store.compact()
        print(*store.superseded_folders(), sep="\n")

    def export(self) -> None:
        """Write a point store as line protocol."""
        line_files.export_lines(self._store().points(), self.options.output)

    def query(self) -> None:
        """Run a ready-made query on a telemetry folder."""
        self._present(
            all_queries()[self.options.name](self.spark, self.options.data_dir)
        )

    def _log(self, option: str) -> RecordLog:
        given = vars(self.options)
        return open_log(
            self.spark,
            given[option],
            self.settings.bootstrap_servers,
            given.get("batch_records"),
        )

    def _stream(self, option: str) -> DataFrame:
        if self.options.batch_bytes:
            self.spark.conf.set(BATCH_BYTES_SETTING, self.options.batch_bytes)
        if option == "writes":
            return stream_parquet(
                self.spark, self.options.writes, schemas.POINT_WRITE_SCHEMA
            )
        if option != "samples":
            return self._log(option).stream()
        if not self.options.samples:
            sys.exit(f"fleetgauge: watching {self.options.kind} needs --samples")
        return stream_parquet(self.spark, self.options.samples, schemas.SAMPLE_SCHEMA)

    def _store(self, may_be_new: bool = False) -> PointStore:
        store = PointStore(self.spark, self.options.points)
        if not may_be_new and not store.folders():
            sys.exit(f"fleetgauge: there is no point store in {store.path}")
        return store

    def _rules(self) -> Rules:
        options = self.options
        return replace(
            self.settings.rules,
            window_seconds=options.window_seconds,
            threshold=options.threshold,
        )

    def _job(self, trigger_seconds: int, kind: str | None = None) -> Job:
        return Job(
            self._state_of(kind or self.options.command),
            None if self.options.catch_up else trigger_seconds,
        )

    def _state_of(self, kind: str) -> str:
        return f"{self.options.state}/{self.options.name}/{kind}"

    def _present(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=60)


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait for a job. On SIGINT or SIGTERM, let it finish its batch and then stop it."""
    with _stop_event_on_signal() as asked_to_stop:
        while not query.awaitTermination(1):
            if asked_to_stop.is_set():
                _wait_for_current_batch(query)
                query.stop()


@contextmanager
def _stop_event_on_signal() -> Iterator[threading.Event]:
    """An event that SIGINT and SIGTERM set, for as long as the block runs."""
    asked_to_stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    earlier_handlers = [
        signal.signal(number, lambda *_: asked_to_stop.set()) for number in signals
    ]
    try:
        yield asked_to_stop
    except (Py4JError, ConnectionError):
        # A signal to the whole process group ends the JVM at once. The next start redoes its batch.
        if not asked_to_stop.is_set():
            raise
    finally:
        for number, handler in zip(signals, earlier_handlers):
            signal.signal(number, handler)


def _wait_for_current_batch(query: StreamingQuery) -> None:
    def last_finished() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    deadline = time.monotonic() + STOP_TIMEOUT_SECONDS
    before = last_finished()
    while (
        query.status["isDataAvailable"]
        and last_finished() == before
        and time.monotonic() < deadline
    ):
        query.awaitTermination(1)


def build_parser(settings: Settings) -> argparse.ArgumentParser:
    """Options override the environment, whose values are their defaults."""
    parser = argparse.ArgumentParser(
        prog="fleetgauge", description="Server-metrics analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    topics = {
        "raw": settings.input_topic,
        "summaries": settings.output_topic,
        "alerts": settings.alerts_topic,
    }

    def command(
        run: Callable[[Commands], None], *logs: str, has_store: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for log in logs:
            _add_option(
                options,
                f"--{log}",
                KAFKA_PREFIX + topics[log],
                metavar="LOG",
                help=_LOG_HELP,
            )
        if has_store:
            options.add_argument(
                "--points", required=True, help="the folder of the point store"
            )
        return options

    publish = command(Commands.publish, "raw")
    publish.add_argument("samples")
    _add_option(
        publish,
        "--metric",
        help="publish only this metric, as the analysis averages all of a host's",
    )
    analyze = command(Commands.analyze, "raw", "summaries", "alerts")
    _add_option(analyze, "--points", help="the folder of a point store to fill as well")
    store = command(Commands.store, "summaries", has_store=True)
    deliver = command(Commands.deliver, "summaries")
    deliver.add_argument(
        "--dry-run",
        action="store_true",
        help="keep the requests with the state, and send nothing",
    )
    watch = command(Commands.watch, "raw", "summaries", "alerts")
    watch.add_argument("kind", choices=WATCHERS)
    _add_option(
        watch,
        "--samples",
        help="a Parquet folder of typed samples, for sustained and moving",
    )
    dedupe = command(Commands.dedupe, "raw")
    dedupe.add_argument(
        "--cleaned", required=True, help="the folder of the log to append to"
    )
    rejects = command(Commands.rejects)
    rejects.add_argument("job", choices=QUARANTINE_VIEWS)
    events = command(Commands.events)
    events.add_argument("job", choices=["analyze", "store"])
    _add_option(
        events,
        "--show",
        "all",
        choices=EVENT_VIEWS,
        help="standing leaves out the alarms of earlier updates",
    )
    live = command(Commands.live, has_store=True)
    live.add_argument(
        "writes", help="a Parquet folder of writes, which is followed as it grows"
    )
    _add_option(
        live,
        "--now",
        read=iso_time,
        help="an ISO time from which the clock runs (default: the wall clock)",
    )
    _add_option(
        live,
        "--range-seconds",
        panels.CHART_SECONDS,
        positive_number,
        help=f"in 60 periods {_DEFAULT_HELP}",
    )
    _add_option(
        live, "--refresh-seconds", REFRESH_SECONDS, positive_number, help=_DEFAULT_HELP
    )
    dashboard = command(Commands.dashboard, has_store=True)
    _add_option(
        dashboard,
        "--now",
        read=iso_time,
        help="an ISO time, in UTC unless it says otherwise",
    )
    _add_option(
        dashboard,
        "--range-seconds",
        panels.CHART_SECONDS,
        positive_number,
        help=_DEFAULT_HELP,
    )
    _add_option(
        dashboard,
        "--period-seconds",
        read=positive_number,
        help="(default: 80 for every 900 of the range)",
    )
    _add_option(
        dashboard,
        "--refresh-seconds",
        read=positive_number,
        help="repeat after this pause, until stopped",
    )
    command(Commands.upsert, has_store=True).add_argument("writes")
    backfill = command(Commands.backfill, "raw", has_store=True)
    backfill.add_argument("start", type=iso_time)
    backfill.add_argument("stop", type=iso_time)
    retire = command(Commands.retire, has_store=True)
    retire.add_argument("--daily", required=True, help="the folder of the daily tier")
    retire.add_argument("before", type=date.fromisoformat)
    command(Commands.compact, has_store=True)
    command(Commands.export, has_store=True).add_argument("output")
    query = command(Commands.query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")

    for options in (analyze, store, deliver, watch, dedupe, live, rejects, events):
        options.add_argument(
            "--state", required=True, help="a shared folder for positions and state"
        )
        _add_option(
            options,
            "--name",
            settings.application_id,
            help="the deployment whose state this is",
        )
    for options in (analyze, store, deliver, watch, dedupe, live):
        options.add_argument(
            "--catch-up",
            action="store_true",
            help="stop once all that has arrived is done",
        )
        _add_option(
            options,
            "--batch-records",
            read=positive_number,
            help="the most Kafka records in one batch",
        )
        _add_option(
            options,
            "--batch-bytes",
            read=positive_number,
            help="the most bytes of files in one batch",
        )
    for options in (analyze, watch, backfill):
        _add_option(
            options,
            "--window-seconds",
            settings.rules.window_seconds,
            positive_number,
            help=_DEFAULT_HELP,
        )
        _add_option(
            options, "--threshold", settings.rules.threshold, float, help=_DEFAULT_HELP
        )
    for options in (watch, rejects, events, live, dashboard, query):
        _add_option(
            options,
            "--output",
            help="write the whole result to this new Parquet folder",
        )
        _add_option(
            options, "--rows", 20, positive_number, help="else print this many rows"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default=None,
    read: Callable = str,
    **details,
) -> None:
    """Add an option for which a blank value, as a script passes for an empty variable, means unset."""

    @wraps(read, updated=())
    def read_unless_blank(text: str):
        return read(text) if text.strip() else default

    parser.add_argument(name, default=default, type=read_unless_blank, **details)


def positive_number(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def iso_time(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    try:
        settings = Settings.from_environment()
    except ValueError as error:
        sys.exit(f"fleetgauge: {error}")
    options = build_parser(settings).parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        f"fleetgauge {options.command}"
    )
    options.run(Commands(spark, settings, options))
