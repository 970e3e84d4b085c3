import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fleetgauge import schemas
from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import TimeRange
from fleetgauge.functions.levels import threshold_level
from fleetgauge.operators import changelog, lateness, panels, points, windows
from fleetgauge.operators.decoding import decode_samples, valid_records
from fleetgauge.sources.tables import read_table
from tests.support import (
    at,
    make_df,
    make_payload,
    make_raw_records,
    collect_rows,
    make_samples_df,
)


def decode_valid_records(spark, records):
    return valid_records(decode_samples(make_df(spark, records, schemas.RECORD_SCHEMA)))


def test_computes_series_stats(spark):
    readings = [
        ("a", 0, 10),
        ("a", 1, 20),
        ("a", 2, 30),
        ("empty", 0, "nan"),
        ("negative", 0, -5),
        ("negative", 1, -2),
    ]
    assert collect_rows(
        windows.compute_series_stats(make_samples_df(spark, readings)).drop(
            "metric_name"
        )
    ) == [
        ("a", 3, 60.0, 10.0, 30.0, 20.0),
        ("empty", 0, 0.0, 0.0, 0.0, 0.0),
        ("negative", 2, -7.0, -5.0, -2.0, -3.5),
    ]


def test_thresholds_are_exclusive_for_status_and_severity_but_inclusive_for_colours(
    spark,
):
    totals_df = make_df(
        spark,
        [(1, value) for value in (0, 75, 80, 85, 85.004, 90, 91)],
        "sample_count int, sum_value double",
    )
    classified_df = windows.with_status_and_severity(totals_df).withColumn(
        "band", threshold_level(col("avg_value"))
    )
    assert sorted(
        collect_rows(classified_df, "avg_value", "status", "severity", "band")
    ) == [
        (0, "NORMAL", "OK", "green"),
        (75, "NORMAL", "OK", "yellow"),
        (80, "NORMAL", "WARNING", "yellow"),
        (85, "NORMAL", "WARNING", "red"),
        (85.004, "BREACH", "WARNING", "red"),
        (90, "BREACH", "WARNING", "red"),
        (91, "BREACH", "CRITICAL", "red"),
    ]
    assert min(
        collect_rows(
            windows.select_alerts(totals_df, Rules(threshold=50)),
            "avg_value",
            "severity",
        )
    ) == (75, "OK")


def test_windows_group_by_record_key_and_time_and_take_metric_from_first_record(spark):
    records = [
        (1, 0, at(1), "a", make_payload(20, "c", "disk")),
        (0, 9, at(5), "a", make_payload(30, "b", "cpu", timestamp=500_000)),
        (0, 8, at(59.999), "a", make_payload(10, "b", "mem")),
        (0, 10, at(60), "a", make_payload(7)),
    ]
    totals_df = windows.with_average(
        windows.merge_partial_aggregates(
            windows.compute_partial_aggregates(
                decode_valid_records(spark, records), DEFAULT_RULES
            )
        )
    )
    assert collect_rows(totals_df, "host", "window_start", "metric", "avg_value") == [
        ("a", at(0), "mem", 20.0),
        ("a", at(60), "cpu_usage", 7.0),
    ]


def test_grace_period_expires_exactly_ten_seconds_after_window_end(spark):
    records = make_raw_records(
        [(seconds, 1) for seconds in (5, 69.999, 30, 70, 40, 200)]
    )
    unrelated_records = [
        (0, -1, at(999), "a", "not a sample"),
        *make_raw_records([(1, 1)], partition=1),
    ]
    outcomes = collect_rows(
        lateness.classify_lateness(
            decode_valid_records(spark, records + unrelated_records)
        ),
        *schemas.POSITION_COLUMNS,
        "outcome",
    )
    assert [row[2] for row in outcomes] == [
        "on_time",
        "on_time",
        "in_grace",
        "on_time",
        "late",
        "on_time",
        "on_time",
    ]


def test_transient_breach_is_reported_as_false_alarm(spark):
    accepted_df = lateness.filter_accepted_records(
        decode_valid_records(spark, make_raw_records([(1, 95), (2, 5)]))
    )
    assert collect_rows(
        changelog.running_updates(accepted_df), "sample_count", "avg_value", "status"
    ) == [
        (1, 95.0, "BREACH"),
        (2, 50.0, "NORMAL"),
    ]
    assert collect_rows(changelog.false_alarms(accepted_df)) == [
        ("a", at(0), 2, 1, 1, 95.0, 50.0)
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    arrivals=st.lists(
        st.tuples(st.integers(0, 1), st.integers(-30, 30)), min_size=20, max_size=60
    ),
    rules=st.builds(
        Rules,
        window_seconds=st.sampled_from([7, 60]),
        grace_seconds=st.sampled_from([0, 10, 20]),
    ),
)
def test_both_grace_period_implementations_match_python_reference(
    spark, small_limits, arrivals, rules
):
    records, max_event_times, expected = [], {}, []
    for offset, (partition, jitter) in enumerate(arrivals):
        event_time = at(3 * offset + jitter)
        records.append((partition, offset, event_time, "a", make_payload(1)))
        max_event_times[partition] = max(
            max_event_times.get(partition, 0), event_time.timestamp()
        )
        window_end = (
            event_time.timestamp() // rules.window_seconds + 1
        ) * rules.window_seconds
        if max_event_times[partition] < window_end + rules.grace_seconds:
            expected.append((offset,))
    decoded_df = decode_valid_records(spark, records)
    assert (
        collect_rows(
            lateness.filter_accepted_records(decoded_df, rules), "record_offset"
        )
        == expected
    )
    close_offsets_df = lateness.compute_window_close_offsets(decoded_df, rules)
    accepted_df, late_df = lateness.split_late_records(
        close_offsets_df, decoded_df, rules
    )
    assert collect_rows(accepted_df, "record_offset") == expected
    assert sorted(expected + collect_rows(late_df, "record_offset")) == collect_rows(
        decoded_df, "record_offset"
    )


@pytest.fixture
def updates(spark):
    """Return the stored running updates for one window with sample values 95, 5 and 50."""
    rows = [
        ("server_metrics", "a", "BREACH", at(10), 95.0, 95.0, 95.0, 1),
        ("server_metrics", "a", "NORMAL", at(20), 50.0, 5.0, 95.0, 2),
        ("server_metrics", "a", "NORMAL", at(40), 50.0, 5.0, 95.0, 3),
    ]
    return make_df(spark, rows, schemas.POINT_SCHEMA)


def test_downsample_keeps_empty_periods_and_truncates_last_period(updates):
    downsampled_df = panels.downsample(
        updates, ["avg"], TimeRange(at(-10), at(50)), period_seconds=30
    )
    assert collect_rows(downsampled_df, "status", "period_end", "mean_value") == [
        *[("BREACH", at(0), None), ("BREACH", at(30), 95.0), ("BREACH", at(50), None)],
        *[("NORMAL", at(0), None), ("NORMAL", at(30), 50.0), ("NORMAL", at(50), 50.0)],
    ]


def test_panels_aggregate_per_series_and_count_updates(updates):
    now = at(DEFAULT_RULES.window_seconds)
    assert collect_rows(panels.current_status(updates, now)) == [
        ("a", "BREACH", at(10), 95.0),
        ("a", "NORMAL", at(40), 50.0),
    ]
    assert collect_rows(panels.current_status(updates, now, tags=["host"])) == [
        ("a", at(40), 50.0)
    ]
    assert collect_rows(panels.count_breaches(updates, now)) == [
        ("a", name, 1) for name in ("avg", "count", "max", "min")
    ]
    assert collect_rows(panels.total_processed(updates, now)) == [
        ("a", "BREACH", 1),
        ("a", "NORMAL", 5),
    ]
    assert collect_rows(panels.recent_points(updates, now, rows=1), "point_time") == [
        (at(10),),
        (at(40),),
    ]


def test_points_round_trip_through_unpivot_and_pivot(spark, awkward_dir):
    stored_df = read_table(spark, awkward_dir, "server_points")
    restored_df = points.pivot_field_writes(
        points.unpivot_points(stored_df).withColumn("write_seq", lit(1))
    )
    assert collect_rows(restored_df) == collect_rows(
        points.drop_empty_points(stored_df)
    )
