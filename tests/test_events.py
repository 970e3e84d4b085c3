"""The operator log must record each event exactly once, regardless of batch boundaries and job interruptions."""

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge import schemas
from fleetgauge.cli import main
from fleetgauge.plans import streams
from fleetgauge.plans.catalog import load_query_sql
from fleetgauge.sources.logs import FolderLog
from fleetgauge.streaming.events import EventLog, LoggedAnalysisJob
from fleetgauge.streaming.runner import Job
from tests.feeds import FileStreamSource, fail_rename_once, make_time_skewed_batches
from tests.support import at, make_df, make_raw_records, collect_rows, run_sql

EVENT_COLUMNS = (*schemas.RECORD_COLUMNS, "event_kind", "detail")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "input")


@pytest.fixture
def analysis(spark, tmp_path):
    config = Job(str(tmp_path / "job"))
    return LoggedAnalysisJob(
        spark,
        config,
        FolderLog(spark, config.folder("summaries")),
        FolderLog(spark, config.folder("alerts")),
    )


def test_events_are_logged_exactly_once_across_restarts_and_failed_writes(
    spark, feed, analysis, awkward_tables, awkward_dir, monkeypatch
):
    batches = make_time_skewed_batches(awkward_tables["raw_metrics"])
    for rows, failing_dir in zip(batches, ("ledger", "alerts")):
        fail_rename_once(monkeypatch, failing_dir)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            feed.run(analysis, rows)
    feed.run(analysis, batches[2])

    log = EventLog(spark, analysis.job)
    expected = run_sql(
        f"FROM ({load_query_sql(streams.stream_operator_log)}) WHERE log_name = 'raw_metrics'",
        awkward_dir,
    )
    assert collect_rows(log.standing_events(), *EVENT_COLUMNS) == collect_rows(
        expected, *EVENT_COLUMNS
    )
    _, input_counts, *event_counts = zip(*collect_rows(log.counts()))
    kinds = collect_rows(log.events(), "event_kind")
    assert list(input_counts) == list(map(len, batches))
    assert list(map(sum, event_counts)) == [
        kinds.count((kind,)) for kind in ("rejected", "late", "alarm")
    ]
    assert kinds.count(("alarm",)) == analysis.alerts.read().count()


def test_alarm_references_last_record_even_after_normal_window_is_evicted(
    spark, feed, analysis
):
    normal_record, later_record = make_raw_records([(1, 80), (4000, 1)], partition=5)
    feed.run(
        analysis,
        [
            normal_record,
            later_record,
            *make_raw_records([(4000, 99)], key="b", partition=6),
        ],
    )
    assert collect_rows(
        analysis.open_windows().filter("host = 'a'"), "window_start"
    ) == [(at(3960),)]
    feed.run(
        analysis,
        [
            *make_raw_records([(2, 99)]),
            *make_raw_records([(4001, 71)], key="b", partition=6, first_offset=1),
        ],
    )

    log = EventLog(spark, analysis.job)
    expected_alarm = (
        *normal_record,
        "alarm",
        "ALARM: Host a breached threshold. Avg CPU: 89.50%",
    )
    assert collect_rows(log.standing_events(), *EVENT_COLUMNS) == [expected_alarm]
    assert collect_rows(log.events(), "batch_number", "record_key") == [
        (0, "b"),
        (1, "a"),
    ]


def test_cached_batch_is_under_half_of_payload_size(spark, feed, analysis, monkeypatch):
    def get_cache_sizes() -> dict[int, int]:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return {
            rdd_info.id(): rdd_info.memSize() + rdd_info.diskSize()
            for rdd_info in context.getRDDStorageInfo()
        }

    initial_sizes = get_cache_sizes()
    batch_sizes = {}
    original_report = analysis._report
    monkeypatch.setattr(
        analysis,
        "_report",
        lambda *args: batch_sizes.update(get_cache_sizes()) or original_report(*args),
    )
    records = make_raw_records([(index / 100, 90 + index % 7) for index in range(6000)])
    feed.run(analysis, records)

    cached_bytes = sum(
        size for rdd_id, size in batch_sizes.items() if rdd_id not in initial_sizes
    )
    assert 0 < cached_bytes < sum(len(payload) for *_, payload in records) / 2
    assert (
        collect_rows(
            EventLog(spark, analysis.job).standing_events(), *schemas.RECORD_COLUMNS
        )
        == records[-1:]
    )


def test_events_command_lists_store_job_events_and_counts(spark, tmp_path):
    def run_cli(command: str) -> None:
        main(f"{command} --state ~/state".replace("~", str(tmp_path)).split())

    with pytest.raises(SystemExit, match="no batch"):
        run_cli("events store")
    # The last two payloads are deliberately invalid.
    records = [
        (0, offset, at(offset), None, payload)
        for offset, payload in enumerate(["{}", "{", None])
    ]
    make_df(spark, records, schemas.RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/summaries"
    )
    run_cli("store --summaries ~/summaries --points ~/points --catch-up")
    run_cli("events store --show standing --output ~/events")
    run_cli("events store --show counts --output ~/counts")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/events"), *EVENT_COLUMNS, "cause"
    ) == [
        (*records[1], "rejected", "unparsable", "not_json"),
        (*records[2], "rejected", "unparsable", "empty_payload"),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/counts")) == [(0, 3, 2, 0, 0)]
