"""Skew handling must distribute hot keys across tasks and match the single-task result."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lag, lead, spark_partition_id, when

from fleetgauge.operators import ordered, skew
from fleetgauge.operators.ordered import MergeableAggregate
from fleetgauge.operators.percentiles import compute_exact_percentiles
from fleetgauge.operators.throttle import throttle_alerts
from tests.support import at, make_df, collect_rows

ALERT_SCHEMA = "record_partition int, record_offset bigint, host string, alert_time timestamp, avg_value double"


@pytest.fixture(params=["broadcast", "salted"])
def hot_joins(request, monkeypatch, small_limits):
    """Run a test with both hot-key join strategies: broadcast and salted."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "BROADCAST_GROUPS", 0)


@pytest.mark.parametrize("hot_rows", [10**6, 20])
def test_running_totals_and_lag_lead_match_builtin_window_functions(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    rng = random.Random(1)
    burst_seconds = [100 + i / 10 for i in range(300)]
    seconds = [*rng.sample(range(-3000, 3000), 200), *burst_seconds, *burst_seconds]
    samples = [
        (rng.choice("aab"), at(second), rng.randint(-9, 9)) for second in seconds
    ]
    df = make_df(spark, samples, "host string, time timestamp, value int")
    aggregated_df = ordered.aggregate_by_timestamp(
        df, ["host"], "time", F.max("value").alias("value")
    )
    assert max(
        collect_rows(aggregated_df.groupBy("host", "block").count(), "count")
    ) <= (hot_rows,)

    def compute_expected(*window_exprs):
        host_window = Window.partitionBy("host").orderBy("time")
        deduplicated_df = df.groupBy("host", "time").agg(F.max("value").alias("value"))
        return collect_rows(
            deduplicated_df.select(
                "*", *[expr.over(host_window) for expr in window_exprs]
            )
        )

    aggregates = {
        "sum": MergeableAggregate.sum("value"),
        "min": MergeableAggregate.min("value").only(col("value") > 5),
    }
    running_totals_df = ordered.with_running_totals(
        aggregated_df, ["host"], ["block"], ["time"], aggregates
    )
    assert collect_rows(running_totals_df.drop("block")) == compute_expected(
        *[agg.aggregate(agg.value) for agg in aggregates.values()]
    )
    for with_neighbour, offset_fn in (
        (ordered.with_previous, lag),
        (ordered.with_next, lead),
    ):
        assert collect_rows(
            with_neighbour(aggregated_df, ["host"], "time").drop("block")
        ) == compute_expected(offset_fn("time"), offset_fn("value"))


@pytest.mark.parametrize("copies", [1, 5000])
def test_partition_size_stays_bounded_as_timestamp_count_grows(
    spark, monkeypatch, small_limits, copies
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 200)
    for count in (2000, 8000):
        samples = [(f"host-{i % 50}", at(i * 40), i) for i in range(count)]
        df = make_df(
            spark,
            samples + samples[:1] * copies,
            "host string, time timestamp, value int",
        )
        aggregated_df = ordered.aggregate_by_timestamp(
            df, ["host"], "time", F.max("value").alias("value")
        )
        rows_with_partition_id = collect_rows(
            aggregated_df.select("host", "time", "value", spark_partition_id())
        )
        assert sorted(row[:3] for row in rows_with_partition_id) == sorted(samples)
        assert max(Counter(row[3] for row in rows_with_partition_id).values()) <= 300


@pytest.mark.parametrize("copies", [1, 50])
def test_partition_size_stays_bounded_as_block_boundary_count_grows(
    spark, monkeypatch, small_limits, copies
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 200)
    for count in (1000, 4000):
        # Each block holds one timestamp, so every lag/lead lookup crosses a block boundary.
        samples = [(f"host-{i // 4}", at(i % 4 * 600), i) for i in range(count)]
        df = make_df(
            spark,
            samples + samples[:1] * copies,
            "host string, time timestamp, value int",
        )
        aggregated_df = ordered.aggregate_by_timestamp(
            df, ["host"], "time", F.max("value").alias("value")
        )
        for with_neighbour, prefix, offset in (
            (ordered.with_previous, "previous", -1),
            (ordered.with_next, "next", 1),
        ):
            result_df = with_neighbour(aggregated_df, ["host"], "time")
            rows_with_partition_id = collect_rows(
                result_df.select("value", f"{prefix}_value", spark_partition_id())
            )
            expected_pairs = [
                (i, i + offset if 0 <= i % 4 + offset < 4 else None)
                for i in range(count)
            ]
            assert sorted(row[:2] for row in rows_with_partition_id) == expected_pairs
            assert (
                max(Counter(row[2] for row in rows_with_partition_id).values()) <= 300
            )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_over_sparse_offsets_propagate_across_spans(spark, backwards):
    rng = random.Random(4)
    offsets = {
        rng.randrange(-(2**bits), 2**bits) for bits in (16, 33, 62) for _ in range(150)
    }
    records = [
        (rng.randrange(2), offset, rng.choice([None, rng.randint(-99, 99)]))
        for offset in offsets
    ]
    df = make_df(spark, records, "key int, record_offset bigint, value int").withColumn(
        "block", ordered.offset_block_id()
    )
    aggregates = {
        "sum": MergeableAggregate.sum("value"),
        "max": MergeableAggregate.max("value"),
    }
    running_totals_df = ordered.with_running_totals(
        df,
        ["key"],
        ["block"],
        ["record_offset"],
        aggregates,
        backwards=backwards,
        in_spans=True,
    )
    key_window = Window.partitionBy("key").orderBy(
        (desc if backwards else asc)("record_offset")
    )
    assert collect_rows(running_totals_df) == collect_rows(
        df.select("*", F.sum("value").over(key_window), F.max("value").over(key_window))
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, hot_joins, session_option
):
    session_option("spark.sql.autoBroadcastJoinThreshold", -1)
    session_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(0, 300, 1, 6).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(100).select(
        col("id").alias("key"), (col("id") + 7).alias("value")
    )
    joined_df = skew.skew_aware_join(skewed_df, lookup_df, ["key"], "left")
    assert collect_rows(joined_df, "id", "value") == collect_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    rows_with_partition_id = collect_rows(
        joined_df.select("key", "value", spark_partition_id())
    )
    assert (
        len(
            {
                partition_id
                for key, _, partition_id in rows_with_partition_id
                if key == 0
            }
        )
        > 1
    )


def test_percentiles_of_hot_and_small_groups_are_exact(spark, hot_joins):
    rng = random.Random(2)
    values_by_key = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(120_000)],
        "stuck": [5.0] * 900 + [rng.random() for _ in range(100)],
        "barely hot": [float(value) for value in range(21)],
        "small": [3.0, 1.0, 2.0, 2.0],
        "single": [-1.0],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in values_by_key.items() for value in values],
        "key string, value double",
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = compute_exact_percentiles(
        df, ["key"], "value", percentiles, {"least": MergeableAggregate.min("value")}
    )
    assert collect_rows(result_df) == sorted(
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ],
            min(values),
        )
        for key, values in values_by_key.items()
    )


def reference_throttle(alerts: list[tuple]) -> list[tuple]:
    notifications: list[list] = []
    for alert in sorted(alerts, key=lambda row: (row[2], row[3], row[0], row[1])):
        if (
            notifications
            and notifications[-1][2] == alert[2]
            and (alert[3] - notifications[-1][3]).total_seconds() < 120
        ):
            notifications[-1][-1] += 1
        else:
            notifications.append([*alert, 0])
    return sorted(map(tuple, notifications))


def test_alert_throttling_matches_reference_for_hot_hosts(
    spark, hot_joins, session_option
):
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    rng = random.Random(3)
    seconds_by_host = {
        "dense": [rng.uniform(-600, 900) for _ in range(20_000)],
        "on the beat": [30 * rng.randrange(60) for _ in range(200)],
        "quiet": [0, 119.999999, 120, 500],
    }
    alert_times = [
        (host, at(second))
        for host, seconds in seconds_by_host.items()
        for second in seconds
    ]
    alerts = [
        (rng.randrange(3), offset, host, alert_time, 90.0)
        for offset, (host, alert_time) in enumerate(alert_times)
    ]
    assert collect_rows(
        throttle_alerts(make_df(spark, alerts, ALERT_SCHEMA))
    ) == reference_throttle(alerts)
