"""Streaming results must be independent of batch boundaries, restarts and failures."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from fleetgauge import schemas
from fleetgauge.config import Rules
from fleetgauge.operators import line_files, panels
from fleetgauge.plans import ingest, inputs, streams
from fleetgauge.sources.folders import CommitLog
from fleetgauge.sources.logs import FolderLog
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.remote import dry_run
from fleetgauge.sources.tables import TABLE_SCHEMAS
from fleetgauge.streaming import grace, ledger, monitors, statistics, storing
from fleetgauge.streaming.analysis import AnalysisJob
from fleetgauge.streaming.copies import DeduplicationJob
from fleetgauge.streaming.runner import Batch, Job
from tests.awkward import write_data_dir
from tests.feeds import FileStreamSource, fail_rename_once, make_time_skewed_batches
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_raw_records,
    collect_rows,
    make_sample_rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "input")


@pytest.fixture
def job(tmp_path):
    return Job(str(tmp_path / "job"))


@pytest.fixture
def analysis(spark, job):
    summaries = FolderLog(spark, job.folder("summaries"))
    alerts = FolderLog(spark, job.folder("alerts"))
    return AnalysisJob(
        spark, job, summaries, alerts, PointStore(spark, job.folder("points"))
    )


@pytest.fixture
def short_memory(monkeypatch):
    monkeypatch.setattr(monitors, "CARRY_SECONDS", 0)


def build_out_of_order_batches(
    rows: list[tuple], time_index: int, cuts=(-500, 700)
) -> list[list[tuple]]:
    """Split rows into batches by event time, with every third row arriving two minutes late."""
    batches = [[] for _ in range(len(cuts) + 1)]
    for row_index, row in enumerate(rows):
        delay = 120 if row_index % 3 == 0 else 0
        batches[
            sum(
                row[time_index] is not None and row[time_index] >= at(cutoff - delay)
                for cutoff in cuts
            )
        ].append(row)
    return batches


def list_commit_log_entries(job: Job) -> list[Path]:
    """List the entries in a job's commit log, including uncommitted ones."""
    return [
        path for path in Path(job.folder("ledger")).iterdir() if path.name != "_index"
    ]


def test_analysis_is_consistent_across_batches_restarts_and_write_failure(
    spark, feed, analysis, awkward_tables, awkward_dir, monkeypatch, tmp_path
):
    first, second, third = make_time_skewed_batches(awkward_tables["raw_metrics"])
    feed.run(analysis, first)
    fail_rename_once(monkeypatch, "alerts")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed.run(analysis, second)
    feed.run(analysis, third)

    assert_matches_sql(
        analysis.last_summaries(), streams.stream_analyze_metrics, awkward_dir
    )
    assert_matches_sql(
        analysis.quarantine().drop("cause"), ingest.quarantine_records, awkward_dir
    )
    summaries = collect_rows(
        analysis.summaries.read(), "record_key", "record_time", "payload"
    )
    assert len(summaries) == len(set(summaries)) > analysis.totals().count()
    assert [
        row[:2] for row in summaries if row[2].endswith('"BREACH"}')
    ] == collect_rows(analysis.alerts.read(), "record_key", "record_time")
    assert 0 < analysis.open_windows().count() < analysis.totals().count() / 4

    # Running the store job standalone on the written summaries must produce the same points.
    store = PointStore(spark, str(tmp_path / "points"))
    storing.PointStoreJob(spark, Job(str(tmp_path / "store")), store).start(
        analysis.summaries.stream()
    ).awaitTermination()
    assert collect_rows(store.points()) == collect_rows(analysis.store.points())
    assert (
        len(set(collect_rows(panels.refresh(store.points(), inputs.AS_OF), "panel")))
        == 6
    )


def test_closed_windows_include_rows_appended_between_runs(
    spark, tmp_path, awkward_tables, awkward_dir
):
    source = FileStreamSource(spark, tmp_path / "raw_metrics.parquet")
    for batch in make_time_skewed_batches(awkward_tables["raw_metrics"]):
        source.add(batch[1::2])
        source.add(batch[::2])
        closed_df = streams.stream_closed_windows(
            spark, str(tmp_path), output=str(tmp_path / "job")
        )
    assert_matches_sql(closed_df, streams.stream_closed_windows, awkward_dir)


def test_running_alerts_across_batches(
    spark, feed, job, awkward_tables, awkward_dir, small_limits
):
    alerts_job = grace.RunningAlertsJob(spark, job)
    feed.run(alerts_job, *make_time_skewed_batches(awkward_tables["raw_metrics"]))
    assert_matches_sql(alerts_job.alerts(), streams.stream_running_alerts, awkward_dir)
    assert min(collect_rows(alerts_job.open_windows(), "window_start")) >= (at(1500),)


def test_malformed_batch_writes_no_output_and_idle_run_is_noop(feed, analysis, job):
    feed.run(analysis, [(0, 0, at(0), "a", "not JSON")])
    feed.run(analysis)
    assert collect_rows(analysis.quarantine(), "reason", "cause") == [
        ("malformed", "not_a_json_object")
    ]
    assert sorted(path.name for path in Path(job.path).iterdir()) == [
        "ledger",
        "position",
    ]
    assert len(list_commit_log_entries(job)) == 1


@pytest.mark.parametrize(
    "damage", ["lost file", "garbled file", "other position", "other window"]
)
def test_corrupt_or_incompatible_state_fails_job(spark, feed, job, tmp_path, damage):
    totals_job = grace.WindowTotals(spark, job)
    feed.run(totals_job, make_raw_records([(5, 10)]))
    state_file = next(Path(job.folder("ledger")).glob("*/table=open/part-*"))
    if damage == "lost file":
        state_file.unlink()
    elif damage == "garbled file":
        state_file.write_bytes(b"made-up damage")
    elif damage == "other position":
        totals_job.job = Job(str(tmp_path / "elsewhere"))
    else:
        totals_job = grace.WindowTotals(spark, job, Rules(window_seconds=30))
    with pytest.raises(StreamingQueryException):
        feed.run(totals_job, make_raw_records([(6, 20)], first_offset=1))
    assert len(list_commit_log_entries(job)) == 1


def test_running_job_deletes_superseded_state(spark, feed, job, monkeypatch):
    monkeypatch.setattr(ledger, "STATES_KEPT", 1)
    for offset in range(3):
        feed.add([(0, offset, at(offset), "a", '{"host":"a","status":"NORMAL"}')])
    status_job = storing.LatestStatus(spark, job)
    feed.run(status_job)
    assert len(list(Path(job.folder("ledger")).glob("*/table=hosts"))) == 1
    assert collect_rows(status_job.hosts(), "point_time") == [(at(2),)]


@pytest.mark.parametrize("failing", ["points", "ledger"])
def test_store_job_writes_points_exactly_once_after_failure(
    spark, feed, job, awkward_tables, awkward_dir, monkeypatch, failing
):
    store = PointStore(spark, job.folder("points"))
    store_job = storing.PointStoreJob(spark, job, store)
    first, second, third = make_time_skewed_batches(awkward_tables["analyzed_metrics"])
    feed.run(store_job, first)
    fail_rename_once(monkeypatch, failing)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed.run(store_job, second)
    feed.run(store_job, third, [(9, 0, at(0), "a", '{"host":')])

    assert_matches_sql(store.points(), streams.stream_store_points, awkward_dir)
    assert len(list(Path(store.path).glob("commit-*"))) == 3
    assert (9, 0, "not_json") in collect_rows(
        store_job.skipped(), *schemas.POSITION_COLUMNS, "reason"
    )


def test_offset_regression_fails_job(spark, feed, job):
    windows_job = grace.ClosedWindowsJob(spark, job)
    feed.run(
        windows_job,
        make_raw_records([(200, 1)], first_offset=5),
        make_raw_records([(0, 1)], partition=1),
    )
    with pytest.raises(
        StreamingQueryException, match="partition 0 goes back from offset 5 to 4"
    ):
        feed.run(windows_job, make_raw_records([(100, 1)], first_offset=4))
    assert len(list_commit_log_entries(job)) == 2


def test_clock_skew_on_one_host_does_not_trigger_history_scan(
    spark, feed, job, monkeypatch
):
    totals_job = grace.WindowTotals(spark, job)
    with monkeypatch.context() as patch:
        patch.delattr(grace.WindowTotals, "totals")
        feed.run(
            totals_job,
            make_raw_records([(0, 1), (100, 1)])
            + make_raw_records([(100, 1)], key="b", partition=1),
            make_raw_records([(86_400, 1)], key="b", partition=1, first_offset=1),
            make_raw_records([(101, 1)], first_offset=2),
        )
    assert collect_rows(
        totals_job.totals().filter("host = 'a'"), "window_start", "sample_count"
    ) == [(at(0), 1), (at(60), 2)]


def test_ledger_reads_compacted_folders_without_listing_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MERGE_FAN", 2)
    job_ledger = ledger.Ledger(spark, str(tmp_path))
    for batch_id in range(7):
        with job_ledger.writing(Batch(None, batch_id, "job")) as entry:
            entry.route(
                spark.range(batch_id, batch_id + 1),
                results=lit(True),
                unused=lit(False),
            )
        monkeypatch.delattr(CommitLog, "commits", raising=False)
    results_df = ledger.Ledger(spark, str(tmp_path)).read(
        "id bigint", "results", "unused"
    )
    assert collect_rows(results_df) == [(batch_id,) for batch_id in range(7)]
    folders = {Path(file).parts[-3] for file in results_df.inputFiles()}
    assert folders == {"merged-0-3", "merged-4-5", "commit-0000000006-job"}
    assert job_ledger.read("id bigint", "results", batches=3).count() == 3


def test_latest_status_across_batches(spark, feed, job, awkward_tables, awkward_dir):
    status_job = storing.LatestStatus(spark, job)
    feed.run(
        status_job,
        *reversed(make_time_skewed_batches(awkward_tables["analyzed_metrics"])),
    )
    assert_matches_sql(status_job.hosts(), streams.stream_latest_status, awkward_dir)


def test_delivery_sends_all_points_in_size_limited_requests(spark, data_dir):
    receipts = collect_rows(
        streams.remote_store_delivery(spark, data_dir),
        "point_count",
        "byte_count",
        "body",
    )
    assert max(count for count, _, _ in receipts) == 500
    assert all(
        (count, size) == (len(body.split("\n")), len(body.encode()))
        for count, size, body in receipts
    )
    lines_df = make_df(
        spark,
        enumerate(line for *_, body in receipts for line in body.split("\n")),
        schemas.TEXT_LINE_SCHEMA,
    )
    assert_matches_sql(
        line_files.parse_lines(lines_df).select(*schemas.POINT_COLUMNS),
        streams.stream_store_points,
        data_dir,
    )


def test_delivered_points_match_stored_points(spark, awkward_dir):
    bodies = collect_rows(streams.remote_store_delivery(spark, awkward_dir), "body")
    stored_df = line_files.to_lines(streams.stream_store_points(spark, awkward_dir))
    assert sorted(
        (line,) for (body,) in bodies for line in body.split("\n")
    ) == collect_rows(stored_df, "line_text")


def test_delivery_does_not_advance_checkpoint_on_connection_error(spark, feed, job):
    def raise_connection_error(body: bytes) -> None:
        raise ConnectionError("made-up outage")

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        feed.run(
            storing.PointDeliveryJob(spark, job, raise_connection_error),
            [(0, offset, at(offset), "a", "{}") for offset in range(1001)],
        )
    delivery_job = storing.PointDeliveryJob(spark, job, dry_run)
    feed.run(delivery_job)
    assert collect_rows(delivery_job.receipts(), "point_count", "body") == [
        (1, None),
        (500, None),
        (500, None),
    ]


def test_tumbling_windows_close_only_after_backlog_is_processed(spark, feed, job):
    feed.run(statistics.TumblingStats(spark, job), make_raw_records([(70, 1), (5, 1)]))
    # Simulate a crash after the batch is written but before the checkpoint is committed.
    for commit_file in Path(job.folder("position/commits")).iterdir():
        commit_file.unlink()
    feed.add(make_raw_records([(30, 1), (-600, 1)], first_offset=2))
    live_job = statistics.TumblingStats(spark, Job(job.path, trigger_seconds=0))
    query = live_job.start(feed.stream())
    try:
        feed.add(
            make_raw_records([(40, 7), (60, 1)], first_offset=4)
            + make_raw_records([(41, 1)], partition=1)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(live_job.windows(), "window_start", "sample_count") == [
        (at(-600), 1),
        (at(0), 3),
        (at(60), 2),
    ]
    assert collect_rows(live_job.late_totals(), "window_start", "sum_value") == [
        (at(0), 7.0)
    ]


def test_deduplicates_across_batches_and_restarts(
    spark, feed, job, awkward_tables, tmp_path, monkeypatch
):
    near_duplicates = [
        (5, 1, at(0), "a b", "c"),
        (5, 2, at(0), "a", "b c"),
        (5, 3, at(0), None, "a"),
        (5, 4, at(0), "a", None),
    ]
    future_record = (5, 0, at(2e9), "a", "")
    past_record = (5, 5, at(-2e9), "a", "")
    duplicates = [
        (6, offset, *record[2:])
        for offset, record in enumerate(
            [future_record, *awkward_tables["raw_metrics"][:9]]
        )
    ]
    records = [
        future_record,
        *awkward_tables["raw_metrics"],
        *near_duplicates,
        past_record,
        *duplicates,
    ]
    deduped_log = FolderLog(spark, job.folder("records"))
    dedup_job = DeduplicationJob(spark, job, deduped_log)
    feed.run(dedup_job, records[:1000])
    fail_rename_once(monkeypatch, "ledger")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed.run(dedup_job, records[1000:])
    feed.run(dedup_job)
    deduped_rows = collect_rows(deduped_log.read())
    assert set(deduped_rows) <= set(records)
    assert Counter(record[2:] for record in deduped_rows) == Counter(
        {record[2:] for record in records}
    )

    rerun_config = Job(str(tmp_path / "again"))
    rerun_log = FolderLog(spark, rerun_config.folder("records"))
    DeduplicationJob(spark, rerun_config, rerun_log).start(
        deduped_log.stream()
    ).awaitTermination()
    assert collect_rows(rerun_log.read()) == deduped_rows


def test_deduplicates_backlog(spark, awkward_dir, awkward_tables):
    deduped_rows = collect_rows(
        streams.stream_dedupe_records(spark, awkward_dir), *schemas.RECORD_COLUMNS
    )
    assert set(deduped_rows) <= set(awkward_tables["raw_metrics"])
    assert Counter(record[2:] for record in deduped_rows) == Counter(
        {record[2:] for record in awkward_tables["raw_metrics"]}
    )


def assert_finalizes_rows(monitor, query, data_dir) -> None:
    assert_matches_sql(monitor.findings(), query, data_dir)
    open_count, finalized_count = (
        monitor.ledger.read(monitor.ROW, table).count() for table in ("open", "settled")
    )
    assert open_count < finalized_count


@pytest.mark.usefixtures("short_memory")
def test_incidents_across_out_of_order_batches(
    spark, feed, job, awkward_tables, awkward_dir
):
    monitor = monitors.Incidents(spark, job)
    feed.run(
        monitor,
        *build_out_of_order_batches(
            awkward_tables["metric_alerts"], 2, cuts=(-6000, -2000)
        ),
    )
    assert_finalizes_rows(monitor, streams.stream_alert_incidents, awkward_dir)


def alert_records(*seconds: int) -> list[tuple]:
    return [
        (0, second, at(second), "a", '{"type":"THRESHOLD_BREACH","avg":99}')
        for second in seconds
    ]


def test_late_alert_reopens_and_merges_only_adjacent_finalized_incidents(
    spark, feed, job
):
    monitor = monitors.Incidents(spark, job)
    feed.run(monitor, alert_records(-9_000, 0, 500, 9_000, 90_000), alert_records(250))
    assert collect_rows(monitor.findings(), "first_time", "alert_count")[1:3] == [
        (at(0), 3),
        (at(9_000), 1),
    ]
    assert collect_rows(monitor.ledger.read("first_time timestamp", "recalled")) == [
        (at(0),),
        (at(500),),
    ]


def test_history_scan_for_very_late_alert_is_bounded_at_both_ends(
    spark, feed, job, capsys, session_option
):
    session_option("spark.sql.maxMetadataStringLength", 2000)
    monitor = monitors.Incidents(spark, job)
    feed.run(monitor, alert_records(0, 9_000, 90_000))
    late_alert_df = spark.sql("SELECT 'a' AS host, timestamp_micros(7) AS alert_time")
    reopened_df = monitor._settled_for(late_alert_df, oldest=7, horizon=2**51)
    reopened_df.explain()
    assert (
        "LessThanOrEqual(since,7)" in capsys.readouterr().out and reopened_df.isEmpty()
    )


def test_late_alert_updates_throttle_without_duplicating_or_retracting_notifications(
    spark, feed, job
):
    monitor = monitors.Throttle(spark, job)
    feed.run(monitor, alert_records(200, 210), alert_records(100), alert_records(0))
    assert collect_rows(monitor.findings(), "record_offset", "held_count") == [
        (0, 1),
        (200, 1),
    ]
    assert collect_rows(monitor.notifications(), "record_offset") == [
        (0,),
        (100,),
        (200,),
    ]


@pytest.mark.usefixtures("short_memory")
def test_silent_hosts_across_out_of_order_batches(
    spark, feed, job, awkward_tables, awkward_dir
):
    monitor = monitors.Silences(spark, job, now=inputs.AS_OF)
    feed.run(monitor, *build_out_of_order_batches(awkward_tables["raw_metrics"], 2))
    assert_finalizes_rows(monitor, streams.stream_silent_hosts, awkward_dir)


def test_reporting_gap_stays_open_until_host_resumes(spark, feed, job):
    monitor = monitors.Silences(spark, job)
    feed.run(
        monitor,
        make_raw_records([(0, 1)])
        + make_raw_records([(0, 1), (120, 1), (200, 1)], key="b", partition=1),
    )
    assert collect_rows(monitor.findings()) == [("a", at(0), None, 200.0)]
    feed.run(
        monitor,
        make_raw_records([(250, 1)], first_offset=1)
        + make_raw_records([(86_400, 1)], key="fast", partition=2),
    )
    assert collect_rows(monitor.findings()) == [("a", at(0), at(250), 250.0)]


@pytest.mark.usefixtures("short_memory")
def test_sustained_alerts_across_out_of_order_batches(
    spark, tmp_path, job, awkward_tables, awkward_dir
):
    monitor = monitors.SustainedAlerts(spark, job)
    batches = build_out_of_order_batches(
        awkward_tables["metric_samples"], 4, cuts=(-1830, -500, 720)
    )
    FileStreamSource(spark, tmp_path / "samples", schemas.SAMPLE_SCHEMA).run(
        monitor, *batches
    )
    assert_finalizes_rows(monitor, streams.stream_sustained_alerts, awkward_dir)


@pytest.mark.usefixtures("short_memory")
def test_sustained_alert_keeps_firing_across_finalized_and_empty_windows(
    spark, tmp_path, job
):
    def make_minute_samples(**loads):
        return [
            (0, "a", "cpu_usage", load, at(60 * int(minute[1:])))
            for minute, load in loads.items()
        ]

    monitor = monitors.SustainedAlerts(spark, job)
    source = FileStreamSource(spark, tmp_path / "samples", schemas.SAMPLE_SCHEMA)
    source.run(
        monitor,
        make_minute_samples(m0=90.0, m1=90.0),
        make_minute_samples(m2=90.0, m20=80.0),
    )
    assert collect_rows(monitor.findings()) == [("a", at(180), None)]
    source.run(monitor, make_minute_samples(m21=90.0, m22=90.0, m23=90.0, m30=75.0))
    assert collect_rows(monitor.findings()) == [("a", at(180), at(1860))]


@pytest.mark.usefixtures("short_memory")
@pytest.mark.parametrize(
    "query", [streams.stream_sustained_alerts, streams.stream_silent_hosts]
)
def test_late_events_reopen_only_nearby_finalized_rows(spark, tmp_path, query):
    rng = random.Random(1)
    hosts = [f"host-{host_index}" for host_index in range(150)]
    loads = [60, 80, 86, 86, 90, 90, 90]
    history = [
        (host, 60 * minute, rng.choice(loads))
        for host in hosts
        for minute in rng.sample(range(80), 55)
    ]
    late_batches = [
        [(host, rng.randrange(-300, 5_000), rng.choice([50, 130])) for host in hosts]
        for _ in range(2)
    ]
    samples = make_sample_rows(history + late_batches[0] + late_batches[1])
    tables = {
        "metric_samples": samples,
        "raw_metrics": [(0, row[0], row[4], row[1], "") for row in samples],
    }
    sources = {
        name: FileStreamSource(spark, tmp_path / f"{name}.parquet", TABLE_SCHEMAS[name])
        for name in tables
    }
    for batch_slice in (slice(0, -300), slice(-300, -150), slice(-150, None)):
        for name, source in sources.items():
            source.add(tables[name][batch_slice])
        findings_df = query(spark, str(tmp_path), output=str(tmp_path / "job"))
    assert_matches_sql(findings_df, query, write_data_dir(tmp_path / "job", tables))
    job_ledger = ledger.Ledger(spark, str(tmp_path / "job/ledger"))
    assert (
        0
        < job_ledger.read("host string", "recalled").count()
        < job_ledger.read("host string", "settled").count() / 3
    )


@pytest.mark.usefixtures("short_memory")
def test_throttle_preserves_cooldowns_across_restarts(
    spark, feed, job, awkward_tables, awkward_dir
):
    alerts = sorted(
        awkward_tables["metric_alerts"], key=lambda record: (record[2], record[:2])
    )
    monitor = monitors.Throttle(spark, job)
    feed.run(monitor, alerts[:150], alerts[150:320], alerts[320:])
    assert_finalizes_rows(monitor, streams.stream_alert_throttle, awkward_dir)
    assert collect_rows(monitor.notifications()) == collect_rows(
        monitor.findings().drop("held_count")
    )


@pytest.mark.usefixtures("short_memory")
def test_recoveries_across_out_of_order_batches_from_both_streams(
    spark, tmp_path, job, awkward_tables, awkward_dir
):
    monitor = monitors.Recoveries(spark, job)
    sources = {
        name: FileStreamSource(spark, tmp_path / name)
        for name in ("metric_alerts", "analyzed_metrics")
    }
    for batch_index in range(3):
        for name, source in sources.items():
            source.add(build_out_of_order_batches(awkward_tables[name], 2)[batch_index])
        monitor.start(
            *[source.stream() for source in sources.values()]
        ).awaitTermination()
    assert_finalizes_rows(monitor, streams.stream_alert_recovery, awkward_dir)
