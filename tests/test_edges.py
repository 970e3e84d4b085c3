"""Edge cases for each query, with expected results computed by hand independently of the SQL definitions."""

import json

import pytest

from fleetgauge.plans.catalog import all_queries
from tests.awkward import write_data_dir
from tests.support import (
    assert_same_rows,
    at,
    make_payload,
    make_raw_records,
    collect_rows,
    run_selected_concurrently,
    make_sample_rows,
)

# The queries' default "now", in seconds after midnight on the test date.
NOW = 1800
DAY = 86_400
TICK = 1e-6


def point(seconds, avg_value, host="a", status="NORMAL", count=1):
    return (
        "server_metrics",
        host,
        status,
        at(seconds),
        float(avg_value),
        None,
        None,
        count,
    )


def alerts(*host_times):
    payload = json.dumps({"type": "THRESHOLD_BREACH", "avg": 90})
    return [
        (0, offset, at(seconds), host, payload)
        for offset, (host, seconds) in enumerate(host_times)
    ]


def build_host_sample_rows(metric_name="cpu_usage", **series_by_host):
    return make_sample_rows(
        [
            (host, *sample)
            for host, series in series_by_host.items()
            for sample in series
        ],
        metric_name,
    )


# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "grace_sweep": (
        # Stream time is exactly 10 seconds past the end of the first one-minute window when its second record arrives.
        {"raw_metrics": make_raw_records([(0, 85), (70, 1), (59, 99), (-1, 1)])},
        "grace_seconds dropped_records windows_touched windows_lost verdicts_changed",
        [
            (0, 2, 2, 1, 1),
            (10, 2, 2, 1, 1),
            (30, 1, 1, 1, 0),
            (60, 1, 1, 1, 0),
            (300, 0, 0, 0, 0),
        ],
    ),
    "ingest_quality_report": (
        {
            "raw_metrics": [
                *make_raw_records([(70 - TICK, 1), (5, 1), (70, 1), (5, 1)]),
                (0, 4, at(71), "a", make_payload(1, host="A", metric_name="mem")),
                (0, 5, at(71), "a", make_payload(None)),
                *[
                    (0, offset, at(71), "a", payload)
                    for offset, payload in ((6, None), (7, None), (8, ""))
                ],
            ]
        },
        "record_count accepted_count late_count malformed_count invalid_count resent_count other_host_count "
        "metric_names",
        [(9, 4, 1, 3, 1, 2, 1, 2)],
    ),
    "partition_offset_audit": (
        {
            "metric_alerts": [
                (3, offset, at(seconds), None, None)
                for offset, seconds in {5: 9, 6: 9, 8: 7.0001, 12: 8}.items()
            ]
        },
        "record_count first_offset last_offset hole_count missing_offsets out_of_order_count max_lag_ms",
        [(4, 5, 12, 2, 4, 2, 1999)],
    ),
    "clock_skew_report": (
        {
            "raw_metrics": [
                (
                    0,
                    offset,
                    at(30),
                    "a",
                    make_payload(1, timestamp=int(at(30).timestamp()) * 1000 + skew),
                )
                for offset, skew in enumerate([-30_001, -30_000, 29_999, 30_000])
            ]
        },
        "record_count min_skew_ms median_skew_ms max_skew_ms moved_count",
        [(4, -30_001.0, -30_000.0, 30_000.0, 2)],
    ),
    "settings_backtest": (
        {
            "metric_samples": build_host_sample_rows(
                a=[(0, 85), (60, 90)], b=[(119, 90.5)]
            ),
            "job_settings": [
                ("unset", " ", None),
                ("long", "120", "87.5"),
                ("zero", "0", "85"),
            ],
        },
        "application_id window_count alert_count critical_count alerted_hosts",
        [("unset", 3, 2, 1, 2), ("long", 2, 1, 1, 1), ("zero", None, None, None, None)],
    ),
    "coalesced_updates": (
        {
            "raw_metrics": make_raw_records(
                [(1, 80), (2 - TICK, 90), (2, 100), (0, 70.4)]
            )
        },
        "commit_tick record_offset sample_count avg_value status merged_updates",
        [(at(1), 1, 2, 85.0, "NORMAL", 2), (at(2), 3, 4, 85.1, "BREACH", 2)],
    ),
    "replay_dashboard": (
        {
            "raw_metrics": make_raw_records(
                [
                    (NOW - 301, 1),
                    (NOW - 300, 1),
                    (NOW - 299, 1),
                    (NOW - 60, 7.005),
                    (NOW, 1),
                ]
            )
        },
        "point_count total_processed current_avg true_samples",
        [(3, 4, 7.01, 3)],
    ),
    "series_select": (
        {
            "server_points": [
                point(NOW - age, 5, status="BREACH")
                for age in (900 + TICK, 900, 300, 0)
            ]
        },
        "selection point_time field_name",
        [
            ("recent_avg", at(NOW - 900), "avg"),
            ("recent_avg", at(NOW - 300), "avg"),
            ("recent_breaches", at(NOW - 300), "avg"),
            ("recent_breaches", at(NOW - 300), "count"),
        ],
    ),
    "host_status_board": (
        {
            "server_points": [
                *[
                    point(NOW - 60, 85, status="BREACH"),
                    point(NOW - 60, 1),
                    point(NOW, 1),
                ],
                *[point(NOW - 60 - TICK, 75, "b"), point(NOW - 300, 99, "b", "BREACH")],
                point(NOW - 300 - TICK, 74.99, "c", "BREACH"),
            ]
        },
        "host avg_band is_stale breach_points breach_band",
        [
            ("a", "red", False, 1, "red"),
            ("b", "yellow", True, 1, "red"),
            ("c", "green", True, 0, "green"),
        ],
    ),
    "fleet_overview": (
        {
            "server_points": [
                *[
                    point(1, 20, count=3),
                    point(2, 10, count=3),
                    point(59, 99, count=2),
                    point(60, 99, count=0),
                ],
                *[point(5, 90, "b", "BREACH"), point(5, 1, "b")],
            ]
        },
        "minute_start host_count breaching_hosts true_samples fleet_avg top_avg",
        [(at(0), 2, 1, 4, 30.0, 90.0)],
    ),
    "gap_fill": (
        {
            "metric_samples": build_host_sample_rows(
                a=[(59, 0), (11 * 60, 22), (23 * 60, 5)]
            )
        },
        "minute_start grid_value is_filled",
        [
            *((at(60 * minute), 2.0 * minute, 0 < minute < 11) for minute in range(12)),
            (at(23 * 60), 5.0, False),
        ],
    ),
    "counter_rates": (
        {
            "metric_samples": build_host_sample_rows(
                "net_bytes_total",
                a=[(0, 100), (10, 999), (10, 100), (20, 160), (600, 29)],
            )
        },
        "window_start total_increase elapsed_seconds rate_per_second restart_count",
        [(at(0), 60.0, 20.0, 3.0, 0), (at(600), 29.0, 580.0, 0.05, 1)],
    ),
    "time_weighted_avg": (
        {"metric_samples": build_host_sample_rows(a=[(0, 85), (280, 1), (280, 89)])},
        "window_start covered_seconds weighted_avg seconds_above",
        [(at(0), 80.0, 86.0, 20.0), (at(300), 40.0, 89.0, 40.0)],
    ),
    "breach_episodes": (
        {
            "metric_samples": build_host_sample_rows(
                a=[(0, 86), (60, 90), (120, 85), (180, 90.5), (300, 85.5)]
            )
        },
        "episode_start episode_end severity is_recovered",
        [
            (at(0), at(120), "WARNING", True),
            (at(180), at(240), "CRITICAL", False),
            (at(300), at(360), "WARNING", False),
        ],
    ),
    "alert_context": (
        {
            "metric_alerts": alerts(("a", 400), ("b", 400)),
            "metric_samples": build_host_sample_rows(
                "mem_usage",
                a=[(100 - TICK, 99), (100, 1), (400, 6), (400, 2), (400 + TICK, 99)],
            ),
        },
        "host mem_count mem_avg last_mem last_mem_time",
        [("a", 3, 3.0, 2.0, at(400)), ("b", 0, None, None, None)],
    ),
    "seasonal_anomalies": (
        {
            "server_points": [
                *(point(-days * DAY, 50) for days in range(2, 7)),
                *(point(-days * DAY, 50, "b") for days in range(2, 6)),
                *[
                    point(-DAY, 53.5),
                    point(3599, 46.4),
                    point(3600, 99),
                    point(0, 99, "b"),
                ],
            ]
        },
        "host point_time score is_anomaly",
        [
            ("a", at(-DAY), 3.5, False),
            ("a", at(3599), -3.6, True),
            ("a", at(3600), None, False),
            ("b", at(0), None, False),
        ],
    ),
    "capacity_trend": (
        {
            "metric_samples": build_host_sample_rows(
                "disk_usage",
                a=[
                    (NOW - DAY - 1, 99),
                    (NOW - DAY, 2),
                    (NOW - 7200, 46),
                    (NOW - 3600, 48),
                    (NOW, 99),
                ],
                flat=[(0, 5), (1, 5), (2, 5)],
                full=[(0, 100), (1, 100), (2, 100)],
                short=[(0, 1), (1, 2), (1, 3)],
            )
        },
        "host slope_per_hour level_now hours_to_full",
        [("a", 2.0, 50.0, 25.0), ("flat", 0.0, 5.0, None), ("full", 0.0, 100.0, 0.0)],
    ),
    "status_flapping": (
        {
            "server_points": [
                *(
                    point(3595 + step, 1, status=["NORMAL", "BREACH"][step % 2])
                    for step in range(8)
                ),
                point(3596, 1),
            ]
        },
        "hour_start point_count to_breach to_normal is_flapping",
        [(at(0), 5, 2, 2, True), (at(3600), 3, 2, 1, False)],
    ),
    "daily_breach_report": (
        {
            "server_points": [
                point(-900, 1, status="BREACH"),
                point(9_000, 1),
                point(13_500, 1),
            ]
        },
        "observed_seconds breach_seconds",
        [(900.0, 900.0), (9_900.0, 2_700.0)],
    ),
    "alert_storms": (
        {
            "metric_alerts": alerts(
                ("a", 0),
                ("a", 1),
                ("b", 59),
                *((host, 60) for host in "abc"),
                ("a", 31 * 60),
            )
        },
        "minute_start alert_count new_hosts usual_hosts is_storm",
        [
            (at(0), 3, 2, 0.0, False),
            (at(60), 3, 1, 2 / 30, True),
            (at(31 * 60), 1, 1, 3 / 30, False),
        ],
    ),
    "alert_delivery_audit": (
        {
            "metric_alerts": alerts(("a", 60), ("a", 120), ("a", 180), ("a", 180)),
            "analyzed_metrics": [
                (0, int(seconds), at(seconds), "a", '{"status":"BREACH"}')
                for seconds in (60 - TICK, 179, 180)
            ],
        },
        "minute_start outcome",
        [
            (at(0), "no_alert"),
            (at(60), "no_summary"),
            (at(120), "matched"),
            (at(180), "count_differs"),
        ],
    ),
    "chart_decimation": (
        {
            "metric_samples": build_host_sample_rows(
                a=[(0, 5), (1, 9), (2, 9), (3, 1), (3, 1), (600 - TICK, 5), (600, 7)]
            )
        },
        "sample_id",
        [(0,), (1,), (3,), (5,), (6,)],
    ),
    "rolling_anomalies": (
        {
            "metric_samples": build_host_sample_rows(
                **{
                    host: [*((60 * minute, 50) for minute in range(5)), last_sample]
                    for host, last_sample in {
                        "edge": (300, 53),
                        "low": (900, 46.9),
                        "too_late": (960, 99),
                    }.items()
                }
            )
        },
        "host score",
        [("low", -3.1)],
    ),
    "top_hosts": (
        {
            "metric_samples": build_host_sample_rows(
                **dict.fromkeys("abcdefghijk", [(299, 1)]), z=[(0, 2), (300, 0)]
            )
        },
        "period_start host_rank host",
        [
            *((at(0), rank, host) for rank, host in enumerate("zabcdefghi", start=1)),
            (at(300), 1, "z"),
        ],
    ),
    "load_heatmap": (
        {
            "metric_samples": build_host_sample_rows(
                a=[(0, -3)], b=[(0, 4.99)], c=[(0, 4), (1, 6)], d=[(0, 100)]
            )
        },
        "bucket_floor host_share",
        [
            (floor, {0: 0.5, 5: 0.25, 95: 0.25}.get(floor, 0.0))
            for floor in range(0, 100, 5)
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dirs = {
        name: write_data_dir(tmp_path_factory.mktemp(name), tables)
        for name, (tables, *_) in CASES.items()
    }

    def run_query(name: str) -> list[tuple]:
        return collect_rows(
            all_queries()[name](spark, data_dirs[name]), *CASES[name][1].split()
        )

    return run_selected_concurrently(request, run_query)


@pytest.mark.parametrize("name", CASES)
def test_edge_case_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), CASES[name][2])
