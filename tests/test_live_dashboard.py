"""The live dashboard must show the same panels regardless of write order or batching, and keep refreshing when idle."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge import schemas
from fleetgauge.cli import main
from fleetgauge.plans import inputs, store, streams
from fleetgauge.plans.catalog import load_query_sql
from fleetgauge.sources import point_store
from fleetgauge.streaming import dashboard
from fleetgauge.streaming.dashboard import LiveDashboard, make_clock
from fleetgauge.streaming.runner import Job
from tests.feeds import FileStreamSource, fail_rename_once
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    run_sql,
)

KEY = ("server_metrics", "a", "NORMAL", at(0))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "writes", schemas.POINT_WRITE_SCHEMA)


@pytest.fixture
def one_point(spark):
    return make_df(spark, [(*KEY, 50.0, 40.0, 60.0, 3)], schemas.POINT_SCHEMA)


def test_handles_out_of_order_and_duplicate_writes_across_restarts_and_failure(
    spark, feed, awkward_tables, awkward_dir, tmp_path, monkeypatch
):
    def restart() -> LiveDashboard:
        live_dashboard = LiveDashboard(spark, Job(str(tmp_path / "job")))
        live_dashboard.start(
            inputs.points(spark, awkward_dir), feed.stream()
        ).awaitTermination()
        return live_dashboard

    monkeypatch.setattr(point_store, "COMMITS_PER_LIVE_MERGE", 2)
    reversed_writes = sorted(
        awkward_tables["point_writes"], key=lambda write: -write[0]
    )
    feed.add(reversed_writes[:100])
    restart()
    feed.add(reversed_writes[80:200])
    fail_rename_once(monkeypatch, "points")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        restart()
    feed.add(reversed_writes[150:])
    live_dashboard = restart()

    upserted = run_sql(load_query_sql(store.points_upsert), awkward_dir)
    assert_same_rows(
        collect_rows(live_dashboard.store.points()),
        collect_rows(upserted, *schemas.POINT_COLUMNS),
    )
    live_dashboard.refresh(at(2400))
    assert_matches_sql(
        live_dashboard.latest(), streams.stream_live_dashboard, awkward_dir
    )


def test_points_expire_from_panels_without_new_writes(
    spark, feed, one_point, tmp_path, monkeypatch
):
    def should_stop() -> bool:
        panel_history.append(
            {panel for (panel,) in collect_rows(live_dashboard.latest(), "panel")}
        )
        return len(panel_history) == 3

    monkeypatch.setattr(dashboard, "REFRESHES_KEPT", 2)
    live_dashboard = LiveDashboard(
        spark, Job(str(tmp_path / "job"), trigger_seconds=1), refresh_seconds=0.1
    )
    panel_history = []
    merge_query = live_dashboard.start(one_point, feed.stream())
    live_dashboard.keep_current(
        merge_query, iter([at(60), at(900), at(900.001)]).__next__, should_stop
    )
    assert merge_query.isActive
    merge_query.stop()
    charts = {"downsample_avg", "downsample_min_max"}
    assert panel_history == [
        {*charts, "current_status", "total_processed", "recent_points"},
        charts,
        set(),
    ]
    assert len(list(tmp_path.glob("job/refreshes/*/panels"))) == 2


def test_failed_refresh_stops_query_and_preserves_previous_snapshot(
    spark, feed, one_point, tmp_path, monkeypatch
):
    live_dashboard = LiveDashboard(spark, Job(str(tmp_path / "job"), trigger_seconds=1))
    live_dashboard.store.start_from(one_point)
    assert live_dashboard.latest().isEmpty()
    live_dashboard.refresh(at(1))
    published = collect_rows(live_dashboard.latest())
    merge_query = live_dashboard.start(one_point, feed.stream())
    fail_rename_once(monkeypatch, "refreshes")
    with pytest.raises(OSError, match="made-up failure"):
        live_dashboard.keep_current(merge_query, lambda: at(500))
    assert (
        not merge_query.isActive
        and collect_rows(live_dashboard.latest()) == published != []
    )


def test_clock_returns_start_time_on_first_call_then_advances():
    clock = make_clock(at(0))
    time.sleep(0.01)
    assert clock() == at(0)
    time.sleep(0.01)
    assert at(0.01) <= clock() < at(60)


def test_live_command_derives_downsample_period_from_range(
    spark, feed, one_point, tmp_path
):
    point_store.PointStore.create(one_point, f"{tmp_path}/points")
    feed.add([(2, *KEY, 70.0, None, None, None), (1, *KEY, 10.0, None, None, None)])
    command = "live ~/writes --points ~/points --state ~/state --now 2026-03-10T00:30 --range-seconds 7200 --catch-up"
    main(f"{command} --output ~/panels".replace("~", str(tmp_path)).split())
    chart = (
        spark.read.parquet(f"{tmp_path}/panels")
        .filter("panel = 'downsample_avg'")
        .dropna()
    )
    assert collect_rows(chart, "row_time", "panel_value") == [(at(120), 70.0)]
