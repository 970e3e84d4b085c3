"""Point store maintenance jobs must modify only the affected date partitions and recover from interruption."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetgauge import schemas
from fleetgauge.functions.clock import TimeRange
from fleetgauge.operators import maintenance, rollups
from fleetgauge.sources import point_store
from fleetgauge.sources.dated_table import DatePartitionedTable
from fleetgauge.sources.folders import CommitLog, Folder
from fleetgauge.sources.point_store import PointStore
from tests.support import at, make_df, make_raw_records, collect_rows, make_samples_df

SECONDS_PER_DAY = 86_400
TODAY = date(2026, 3, 10)
YESTERDAY = date(2026, 3, 9)


def point(seconds, load, host="a", measurement="server_metrics"):
    return measurement, host, "NORMAL", at(seconds), load, load, load, 1


@pytest.fixture
def store(spark, tmp_path):
    points = [
        point(-SECONDS_PER_DAY, 10.0),
        point(-SECONDS_PER_DAY + 5, 30.0),
        point(10, 70.0),
        point(20, 20.0),
        point(4000, 50.0),
    ]
    return PointStore.create(
        make_df(spark, points, schemas.POINT_SCHEMA), str(tmp_path / "points")
    )


def stop_before_publishing(monkeypatch, folder_name: str, job) -> None:
    """Interrupt ``job`` after it writes its files for ``folder_name`` but before it commits them."""
    original_rename = Folder.rename

    def rename_or_interrupt(folder, name, new_name):
        if folder.path.endswith(folder_name):
            raise KeyboardInterrupt
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        job()


def test_upsert_merges_per_field_and_is_idempotent(spark, store, monkeypatch):
    key = point(10, 0)[:4]
    writes_df = make_df(
        spark,
        [(2, *key, 2.0, None, float("nan"), None), (1, *key, 1.0, 1.0, None, None)] * 2,
        schemas.POINT_WRITE_SCHEMA,
    )
    original_rows = collect_rows(store.points())
    yesterday_files = store.points([YESTERDAY]).inputFiles()

    stop_before_publishing(
        monkeypatch, "points", lambda: maintenance.upsert(store, writes_df)
    )
    assert collect_rows(store.points()) == original_rows
    for _ in range(2):
        assert maintenance.upsert(store, writes_df) == {TODAY}
        assert collect_rows(store.points()) == [
            *original_rows[:2],
            (*key, 2.0, 1.0, 70.0, 1),
            *original_rows[3:],
        ]
    assert store.points([YESTERDAY]).inputFiles() == yesterday_files
    assert [Path(folder).name for folder in store.superseded_folders()] == [
        "date=2026-03-10"
    ] * 2


def test_backfill_overwrites_only_its_range_and_is_idempotent(
    spark, store, monkeypatch
):
    store.add(
        make_df(spark, [point(15, 5.0, measurement="other")], schemas.POINT_SCHEMA),
        "other",
    )
    records_df = make_df(
        spark,
        make_raw_records([(30, 90.0), (500, 1.0), (7, 91.01)]),
        schemas.RECORD_SCHEMA,
    )
    yesterday_files = store.points([YESTERDAY]).inputFiles()

    def run_backfill():
        return maintenance.backfill(store, records_df, TimeRange(at(0), at(60)))

    stop_before_publishing(monkeypatch, "points", run_backfill)
    for _ in range(2):
        assert collect_rows(run_backfill().filter(col("point_time") >= at(0))) == [
            (*point(15, 5.0, measurement="other"), False),
            ("server_metrics", "a", "BREACH", at(30), 90.51, 90.0, 91.01, 2, True),
            (*point(4000, 50.0), False),
        ]
    assert store.points([YESTERDAY]).inputFiles() == yesterday_files

    maintenance.backfill(store, records_df, TimeRange(at(-SECONDS_PER_DAY), at(0)))
    assert store.points([YESTERDAY]).isEmpty()
    with pytest.raises(ValueError, match="window edges"):
        maintenance.backfill(store, records_df, TimeRange(at(1), at(60)))


@pytest.mark.parametrize("stopped_at", ["daily", "points"])
def test_retention_counts_each_point_once_despite_retries_and_late_data(
    spark, store, tmp_path, monkeypatch, stopped_at
):
    retention = maintenance.RetentionManager(store, str(tmp_path / "daily"))

    def add_late_point(seconds, load):
        maintenance.upsert(
            store,
            make_df(spark, [(1, *point(seconds, load))], schemas.POINT_WRITE_SCHEMA),
        )

    def collect_yesterday_rows():
        return collect_rows(
            retention.read().filter(col("point_time") < at(0)),
            "tier",
            "point_count",
            "avg_value",
        )

    stop_before_publishing(monkeypatch, stopped_at, lambda: retention.retire(TODAY))
    assert collect_yesterday_rows() == [("raw", 1, 10.0), ("raw", 1, 30.0)]
    add_late_point(-100, 50.0)
    for _ in range(2):
        retention.retire(TODAY)
        assert collect_yesterday_rows() == [("daily", 3, 30.0)]
    add_late_point(-50, 70.0)
    retention.retire(TODAY)
    assert collect_yesterday_rows() == [("daily", 4, 40.0)]


def test_cleanup_removes_only_folders_written_in_the_same_run(spark, store, tmp_path):
    reopened_store = PointStore(spark, store.path)
    maintenance.RetentionManager(reopened_store, str(tmp_path / "daily")).retire(TODAY)
    (superseded_path,) = reopened_store.superseded_folders()
    assert Path(superseded_path).exists()
    store.clear_own_superseded()
    assert not Path(superseded_path).exists() and store.points().count() == 3


def test_correction_lowers_peak_of_affected_hour_only(
    spark, store, tmp_path, monkeypatch
):
    rollup = rollups.HourlyRollup(store, str(tmp_path / "hourly"))
    rollup.build()
    yesterday_files = rollup.table.read([YESTERDAY]).inputFiles()
    writes_df = make_df(spark, [(1, *point(10, 40.0))], schemas.POINT_WRITE_SCHEMA)
    stop_before_publishing(monkeypatch, "hourly", lambda: rollup.apply(writes_df))
    for _ in range(2):
        assert collect_rows(
            rollup.apply(writes_df),
            "hour_start",
            "point_count",
            "is_refreshed",
            "peak_value",
        ) == [
            (at(-SECONDS_PER_DAY), 2, False, 30.0),
            (at(0), 2, True, 40.0),
            (at(3600), 1, False, 50.0),
        ]
    assert rollup.table.read([YESTERDAY]).inputFiles() == yesterday_files


def test_tiers_can_be_read_by_date(spark, tmp_path):
    tiers_df = rollups.write_tiers(
        make_samples_df(spark, [("a", -5, 1), ("a", 5, 2), ("a", 65, 4), ("a", 66, 6)]),
        str(tmp_path),
    )
    hourly_table = DatePartitionedTable(
        spark, str(tmp_path / "tier-3600"), tiers_df.schema, "window_start"
    )
    assert collect_rows(hourly_table.read([TODAY]), "sample_count", "avg_value") == [
        (3, 4.0)
    ]
    assert hourly_table.read([TODAY + timedelta(days=1)]).isEmpty()


def test_highest_write_order_wins_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(point_store, "COMMITS_PER_COMPACTION", 3)
    for label, load, write_order, expected_folder_count in [
        ("first", 1.0, [0, 9], 2),
        ("second", 2.0, [1, 0], 1),
        ("third", 3.0, [0, 10], 2),
    ]:
        store.write(
            make_df(
                spark,
                [(*point(10, load), write_order)],
                point_store.STORED_POINT_SCHEMA,
            ),
            label,
        )
        assert len(store.folders()[TODAY]) == expected_folder_count
    assert collect_rows(store.points([TODAY])) == [
        point(10, 2.0),
        point(20, 20.0),
        point(4000, 50.0),
    ]


def test_streaming_compaction_rewrites_each_point_only_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(point_store, "COMMITS_PER_COMPACTION", 2)
    store = PointStore(spark, str(tmp_path))
    for second in range(4):
        store.write(
            make_df(
                spark,
                [(*point(second, 1.0), [second])],
                point_store.STORED_POINT_SCHEMA,
            ),
            f"batch{second}",
        )
    assert [
        spark.read.parquet(folder).count() for folder in store.folders()[TODAY]
    ] == [2, 2]
    assert len(store.superseded_folders()) == 2


def test_concurrent_commit_raises_and_removes_staging_folder(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), commit_log.publishing(
        commit_log.next_commit("slow")
    ):
        with commit_log.publishing(commit_log.next_commit("quick")):
            pass
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_index",
        "commit-0000000000-quick",
    ]
