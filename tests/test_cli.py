import os
import re
import signal
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetgauge import schemas
from fleetgauge.cli import build_parser, main, run_until_stopped
from fleetgauge.config import Rules, Settings
from fleetgauge.plans.catalog import all_queries
from fleetgauge.sources.logs import FolderLog
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.tables import stream_table
from fleetgauge.sources.workspace import make_unique_path, get_shared_folder
from fleetgauge.streaming.runner import Job
from tests.support import at, make_df, make_raw_records, collect_rows, make_samples_df


def test_blank_env_vars_are_treated_as_unset():
    environment = {
        "WINDOW_SECONDS": " ",
        "ALERT_THRESHOLD": " 72.5 ",
        "KAFKA_INPUT_TOPIC": "",
        "KAFKA_ALERTS_TOPIC": "x",
    }
    assert Settings.from_environment(environment) == Settings(
        Rules(threshold=72.5), alerts_topic="x"
    )


@pytest.mark.parametrize(
    "environment",
    [{"WINDOW_SECONDS": "1m"}, {"WINDOW_SECONDS": "0"}, {"ALERT_THRESHOLD": "85%"}],
)
def test_rejects_invalid_env_vars(environment):
    with pytest.raises(ValueError):
        Settings.from_environment(environment)


def test_blank_options_use_defaults_and_invalid_args_are_rejected():
    parser = build_parser(Settings(Rules(window_seconds=30)))
    options = parser.parse_args(
        ["analyze", "--state", "s", "--window-seconds", " ", "--raw", ""]
    )
    assert (options.window_seconds, options.raw) == (30, "kafka:raw-metrics")
    for invalid_args in (["--catch-up", ""], ["--window-seconds", "0"]):
        with pytest.raises(SystemExit):
            parser.parse_args(["analyze", "--state", "s", *invalid_args])


def test_dashboard_fails_on_missing_point_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="no point store"):
        main(["dashboard", "--points", str(tmp_path / "mistyped")])


def test_working_paths_use_session_checkpoint_dir(spark, session_option):
    session_option("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session_option("spark.checkpoint.dir", f"{get_shared_folder(spark)}/named")
    assert make_unique_path(spark, "x").startswith(
        f"{spark.conf.get('spark.checkpoint.dir')}/x-"
    )


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_pipeline_and_maintenance_commands_end_to_end(
    spark, tmp_path, monkeypatch, capsys
):
    def run_cli(command: str) -> None:
        main(command.replace("~", str(tmp_path)).split())

    def read_stored_points():
        return collect_rows(
            PointStore(spark, f"{tmp_path}/points").points(),
            "host",
            "status",
            "avg_value",
        )

    monkeypatch.setenv("ALERT_THRESHOLD", "50")
    make_samples_df(
        spark, [("a", 1, 50), ("a", 2, 70), ("b", 200, 10), ("b", 3, 30)]
    ).write.parquet(f"{tmp_path}/samples")
    run_cli("publish ~/samples --raw ~/raw")
    run_cli(
        "analyze --raw ~/raw --summaries ~/summaries --alerts ~/alerts --state ~/state --window-seconds 30 --catch-up"
    )
    run_cli(
        "store --summaries ~/summaries --points ~/points --state ~/state --catch-up"
    )
    run_cli("deliver --summaries ~/summaries --state ~/state --dry-run --catch-up")
    run_cli(
        "watch recoveries --alerts ~/alerts --summaries ~/summaries --state ~/state --catch-up --output ~/recoveries"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/recoveries"), "host", "recovered_at"
    ) == [("a", None)]
    run_cli(
        "dashboard --points ~/points --now 2026-03-10T00:01 --range-seconds 60 --period-seconds 30 --output ~/panels"
    )
    assert collect_rows(FolderLog(spark, f"{tmp_path}/alerts").read(), "payload") == [
        (
            '{"type":"THRESHOLD_BREACH","host":"a","metric":"cpu_usage","avg":60.00,"threshold":50.00,"severity":"OK"}',
        )
    ]
    chart = spark.read.parquet(f"{tmp_path}/panels").filter("panel = 'downsample_avg'")
    assert collect_rows(chart, "host", "row_time", "panel_value") == [
        ("a", at(30), 60.0),
        ("a", at(60), None),
    ]

    run_cli("backfill 2026-03-10T00:00 2026-03-10T00:01 --raw ~/raw --points ~/points")
    upsert_row = (1, "server_metrics", "b", "NORMAL", at(200), 11.0, None, None, None)
    make_df(spark, [upsert_row], schemas.POINT_WRITE_SCHEMA).write.parquet(
        f"{tmp_path}/writes"
    )
    run_cli("upsert ~/writes --points ~/points")
    run_cli("compact --points ~/points")
    run_cli("export ~/export --points ~/points")
    assert read_stored_points() == [
        ("a", "BREACH", 60.0),
        ("b", "NORMAL", 11.0),
        ("b", "NORMAL", 30.0),
    ]
    assert capsys.readouterr().out.count("date=2026-03-10") == 2
    assert spark.read.text(f"{tmp_path}/export/text").count() == 3

    run_cli("retire 2026-03-11 --points ~/points --daily ~/daily")
    assert read_stored_points() == []
    assert capsys.readouterr().out.count("date=2026-03-10") == 3


def test_job_logs_batch_counts_and_lists_rejected_records(spark, tmp_path, caplog):
    def run_cli(command: str) -> None:
        main(f"{command} --state ~/state".replace("~", str(tmp_path)).split())

    # The last payload is deliberately malformed.
    records = [
        *make_raw_records([(70, 99), (70, 99), (5, 1)]),
        (0, 3, at(71), "a", "not JSON"),
    ]
    make_df(spark, records, schemas.RECORD_SCHEMA).write.parquet(f"{tmp_path}/raw")
    run_cli("dedupe --raw ~/raw --cleaned ~/cleaned --catch-up")
    run_cli(
        "analyze --raw ~/cleaned --summaries ~/summaries --alerts ~/alerts --catch-up"
    )
    expected_counts = [
        "1 copies",
        "3 records, 1 rejected, 1 late",
        "1 summaries, 1 alerts",
    ]
    assert [line for line in caplog.messages if line.startswith("Batch 0:")] == [
        f"Batch 0: {text}" for text in expected_counts
    ]
    run_cli("rejects analyze --output ~/rejects")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rejects"), "record_offset", "cause"
    ) == [(3, "not_a_json_object")]
    with pytest.raises(SystemExit, match="no batch"):
        run_cli("rejects store")

    make_samples_df(spark, [("a", 1, 50)]).write.parquet(f"{tmp_path}/samples")
    run_cli("watch moving --samples ~/samples --catch-up --output ~/moving")
    assert spark.read.parquet(f"{tmp_path}/moving").count() == 5


def test_dashboard_derives_period_from_range_and_refreshes_until_sigint(
    spark, tmp_path, monkeypatch
):
    periods = []

    def fake_refresh(points, now, range_seconds, period_seconds):
        periods.append(period_seconds)
        if len(periods) == 2:
            os.kill(os.getpid(), signal.SIGINT)
        return points

    monkeypatch.setattr("fleetgauge.operators.panels.refresh", fake_refresh)
    PointStore.create(
        make_df(
            spark, [("m", "a", "NORMAL", at(0), 1.0, 1.0, 1.0, 1)], schemas.POINT_SCHEMA
        ),
        str(tmp_path),
    )
    main(
        [
            "dashboard",
            "--points",
            str(tmp_path),
            "--range-seconds",
            "9000",
            "--refresh-seconds",
            "1",
        ]
    )
    assert periods == [800, 800]


def test_query_prints_first_rows(spark, data_dir, capsys):
    main(["query", "current_status", data_dir, "--output", " ", "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_documentation_lists_every_query():
    documented_queries = re.findall(
        r"^\| \[?`(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(all_queries())


def test_sigterm_lets_running_batch_finish(spark, data_dir, tmp_path):
    def process_batch(batch):
        os.kill(os.getpid(), signal.SIGTERM)
        for _ in range(20):
            batch.rows.count()

    job = Job(str(tmp_path), trigger_seconds=1)
    query = job.for_each_batch(
        stream_table(spark, data_dir, "metric_alerts"), process_batch
    )
    run_until_stopped(query)
    assert not query.isActive and (tmp_path / "position/commits/0").exists()
