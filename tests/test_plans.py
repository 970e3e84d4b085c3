"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from fleetgauge import schemas
from fleetgauge.operators import breaches, ordered
from fleetgauge.plans import dashboard, ingest, series, windows
from tests.support import at, make_df, collect_rows


@pytest.fixture
def plan_of(spark, data_dir, capsys, session_option):
    """Return a helper that captures a query's executed plan, with auto-broadcast disabled to mimic large tables."""
    session_option("spark.sql.autoBroadcastJoinThreshold", -1)
    session_option("spark.sql.maxMetadataStringLength", 2000)

    def get_final_plan(query) -> str:
        result_df = query(spark, data_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.decode_metrics,
        ingest.late_data_grace,
        ingest.grace_sweep,
        ingest.ingest_quality_report,
        windows.tumbling_stats,
        windows.window_changelog,
        windows.coalesced_updates,
        windows.transient_alerts,
        dashboard.replay_dashboard,
    ],
)
def test_raw_log_is_scanned_and_parsed_once_in_the_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and plan.count("from_json(") == 1
    assert not re.search("Python|Pandas|NestedLoop|Cartesian", plan)
    # Only a global aggregate may shuffle to a single partition, since it receives one row per upstream task.
    assert all(
        "HashAggregate(keys=[]" in child_node
        for child_node in re.findall(r"SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        series.smoothed_load,
        series.counter_rates,
        series.time_weighted_avg,
        series.status_flapping,
    ],
)
def test_ordered_series_are_scanned_once_and_partitioned_by_block(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and re.search(
        r"hashpartitioning\(host#\d+, block", plan
    )


def test_flapping_detection_scales_partition_count_with_input_size(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 4)
    num_hours = 3 * spark.sparkContext.defaultParallelism
    rows = [
        ("server_metrics", "a", ("NORMAL", "BREACH")[step % 2], at(900 * step))
        for step in range(4 * num_hours)
    ]
    points_df = make_df(
        spark, [(*row, None, None, None, None) for row in rows], schemas.POINT_SCHEMA
    )

    plan = plan_of(lambda *_: breaches.detect_flapping(points_df))
    assert set(
        re.findall(r"hashpartitioning\(host#\d+, block#\d+L, (\d+)\)", plan)
    ) == {str(num_hours)}
    later_hour_rows = [
        ("a", at(3600 * hour), 4, 2, 2, True) for hour in range(1, num_hours)
    ]
    assert collect_rows(breaches.detect_flapping(points_df)) == [
        ("a", at(0), 4, 2, 1, False),
        *later_hour_rows,
    ]


def test_window_statistics_shuffle_once_after_a_partial_aggregation(plan_of):
    plan = plan_of(windows.breach_severity)
    assert (
        plan.count("Exchange") == 1
        and "partial_sum" in plan
        and "SortAggregate" not in plan
    )


def test_label_selection_hash_aggregates_samples_instead_of_sorting(plan_of):
    assert (
        re.findall(r"\w+Aggregate", plan_of(windows.summary_json))[-1]
        == "HashAggregate"
    )


def test_duplicate_records_are_counted_without_shuffling_payloads(plan_of):
    plan = plan_of(ingest.ingest_quality_report)
    post_hash_plan = plan[: plan.index("sha2(")]
    assert "Exchange" in post_hash_plan and "payload#" not in post_hash_plan


def test_hot_block_detection_counts_only_by_host_when_no_host_is_hot(
    spark, data_dir, monkeypatch
):
    dataframe_class = type(spark.range(0))
    collected_columns = []
    original_to_arrow = dataframe_class.toArrow
    monkeypatch.setattr(
        dataframe_class,
        "toArrow",
        lambda df: collected_columns.append(df.columns) or original_to_arrow(df),
    )
    series.status_flapping(spark, data_dir)
    assert collected_columns == [["host"]]


@pytest.mark.parametrize(
    "query",
    [dashboard.downsample_avg, dashboard.current_status, dashboard.total_processed],
)
def test_panels_push_down_filters_and_prune_columns(plan_of, query):
    scan = plan_of(query).split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(point_time" in scan
        and "LessThan(point_time" in scan
        and "EqualTo(measurement" in scan
    )
    assert "min_value" not in scan


def test_replay_pushes_down_record_time_filter(plan_of):
    assert (
        "GreaterThanOrEqual(record_time"
        in plan_of(dashboard.replay_dashboard).split("PushedFilters")[1]
    )


@pytest.mark.parametrize("query", [dashboard.recent_points, dashboard.top_hosts])
def test_rank_limit_is_applied_before_the_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))
