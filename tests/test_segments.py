import math
import random
from collections import defaultdict
from fractions import Fraction
from statistics import fmean, mean, pstdev

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_millis

from fleetgauge.operators import segments, skew
from fleetgauge.plans import models, series
from tests.awkward import write_cpu_samples
from tests.support import assert_same_rows, at, collect_rows


@pytest.fixture(params=["ordinary hosts", "hot hosts"])
def either_size(request, monkeypatch):
    """Run with and without hot hosts. For a hot host, five minutes of 1 Hz samples form one unsplit dense block."""
    if request.param == "hot hosts":
        monkeypatch.setattr(skew, "HOT_ROWS", 301)
        monkeypatch.setattr(segments, "DENSE_BLOCK_SAMPLES", 250)
    return request.param


def min_segment_count(values: list[float]) -> int:
    count, low, high = 0, -math.inf, math.inf
    for value in values:
        low, high = min(low, value), max(high, value)
        if high - low > 5:
            count, low, high = count + 1, value, value
    return count


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 2), st.integers(0, 15)),
        min_size=1,
        max_size=70,
    ),
    st.sampled_from([2.0, 5.0, 8.0]),
)
def test_segment_starts_match_sequential_scan(chunk_specs, max_range):
    rows = [
        ("a", "main", start_draw == 15, float(low), float(low + spread))
        for low, spread, start_draw in chunk_specs
    ]
    expected, values = [], []
    for _, _, must_start, *bounds in rows:
        expected.append(
            must_start
            or not values
            or max(values + bounds) - min(values + bounds) > max_range
        )
        values = bounds if expected[-1] else values + bounds
    chunks_pdf = pd.DataFrame(
        rows, columns=["host", "part", "must_start", "low", "high"]
    )
    assert segments._find_segment_starts(chunks_pdf, max_range).tolist() == expected


def test_compression_covers_every_sample_with_near_minimal_segment_count(
    spark, tmp_path, either_size, session_option
):
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", 333)
    rng, steps = random.Random(1), range(2000)
    values_by_host = {
        "noisy": [rng.uniform(0, 12) for _ in steps],
        "flat": [50 + rng.uniform(-2.5, 2.5) for _ in steps],
        "ramp": [step / 90 for step in steps],
        "noisy ramp": [step / 150 + rng.uniform(0, 2) for step in steps],
        "bursts": [rng.uniform(0, 12 if step // 300 % 2 else 1) for step in steps],
        "edge": [0.0, 5.0, 0.0, 5.000001],
        "single": [-3.0],
    }
    samples = [
        (host, step, value)
        for host, values in values_by_host.items()
        for step, value in enumerate(values)
    ]
    rng.shuffle(samples)
    superseded_samples = [("flat", 7, 1000.0)]

    archive_path = str(tmp_path / "archive")
    series.series_compression(
        spark,
        write_cpu_samples(tmp_path, superseded_samples + samples),
        output=archive_path,
    )
    segments_by_host = defaultdict(list)
    for host, *segment in collect_rows(spark.read.parquet(archive_path)):
        segments_by_host[host].append(segment)
    assert set(segments_by_host) == set(values_by_host)
    for host, values in values_by_host.items():
        start = 0
        for first_time, last_time, count, level in segments_by_host[host]:
            assert (first_time, last_time) == (at(start), at(start + count - 1))
            assert (
                max(abs(value - level) for value in values[start : start + count])
                <= 2.5 + 1e-9
            )
            start += count
        assert start == len(values)
        assert len(segments_by_host[host]) <= min_segment_count(values) * (
            1.02 if either_size == "hot hosts" else 1
        )


def test_dense_block_is_reduced_to_few_chunks_before_sequential_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 5000)
    monkeypatch.setattr(
        segments,
        "merge_in_order",
        lambda chunks_df, *_: chunks_df.where("part = 'main'"),
    )
    rng = random.Random(5)
    samples = [
        ("a", i / 10, rng.uniform(0, 4 if i < 3000 else 40)) for i in range(6000)
    ]
    assert (
        series.series_compression(spark, write_cpu_samples(tmp_path, samples)).count()
        < 50
    )


def test_burst_is_preaggregated_in_slices_without_affecting_other_hosts(
    spark, monkeypatch
):
    def make_host_samples(host: str, count: int, step_millis: int):
        time_col = timestamp_millis(col("id") * step_millis)
        value_col = pmod(F.hash("id"), lit(800)) / 100
        df = spark.range(count).select("id", lit(host), time_col, value_col)
        return df.toDF("sample_id", "host", "sample_time", "metric_value")

    normal_df = make_host_samples("a", 6_000, 200)
    burst_df = make_host_samples("b", 150_000, 2)
    assert collect_rows(
        segments.compress_series(normal_df.union(burst_df)).where("host = 'a'")
    ) == collect_rows(segments.compress_series(normal_df))
    monkeypatch.setattr(
        segments,
        "merge_in_order",
        lambda chunks_df, *_: chunks_df.withColumn("host", col("part")),
    )
    counts_by_part = dict(
        collect_rows(segments.compress_series(burst_df).groupBy("host").count())
    )
    assert (
        len(counts_by_part) == 16
        and counts_by_part["main"] == 30
        and max(counts_by_part.values()) < segments.SLICE_SAMPLES
    )


def reference_split(means: list[tuple[int, Fraction]]) -> list[list]:
    def sum_squared_errors(segment):
        level = mean(value for _, value in segment)
        return sum((value - level) ** 2 for _, value in segment)

    split_costs = {
        split: sum_squared_errors(means[:split]) + sum_squared_errors(means[split:])
        for split in range(10, len(means) - 9)
    }
    best_split = min(split_costs, key=split_costs.get, default=None)
    if (
        best_split is None
        or sum_squared_errors(means) - split_costs[best_split] <= 2000
    ):
        return [means]
    return reference_split(means[:best_split]) + reference_split(means[best_split:])


def test_level_shifts_match_exact_binary_segmentation(spark, tmp_path):
    rng = random.Random(2)
    values_by_host = {
        "two shifts": [
            level + rng.randint(-8, 8) for level in [20] * 25 + [70] * 14 + [40] * 30
        ],
        "tie": [0] * 12 + [50] * 5 + [100] * 12,
        "exactly the limit": [0] * 10 + [20] * 10,
        "too short": [0] * 9 + [100] * 10,
        "single": [7],
    }
    samples = [
        (host, 120 * i, value)
        for host, values in values_by_host.items()
        for i, value in enumerate(values)
    ]
    expected = [
        (
            host,
            at(120 * segment[0][0]),
            at(120 * segment[-1][0]),
            len(segment),
            float(mean(value for _, value in segment)),
        )
        for host, values in values_by_host.items()
        for segment in reference_split(list(enumerate(map(Fraction, values))))
    ]
    assert_same_rows(
        collect_rows(
            series.level_shifts(spark, write_cpu_samples(tmp_path, samples * 2))
        ),
        expected,
    )


def test_clipped_baselines_match_reference_sigma_clipping(spark, tmp_path, either_size):
    rng = random.Random(3)
    values_by_host = {
        "spiky": [rng.gauss(40, 3) for _ in range(300)] + [70, 120, 500, 5000, -900],
        "stuck": [0.1] * 400 + [99],
        "calm": [rng.uniform(10, 20) for _ in range(400)],
        "few": [1.0] * 20 + [50],
        "single": [5],
    }
    expected = []
    for host, values in values_by_host.items():
        inliers, iterations = values, 0
        while len(
            remaining := [
                v
                for v in inliers
                if abs(v - fmean(inliers)) <= 3 * pstdev(inliers) + 1e-6
            ]
        ) < len(inliers):
            inliers, iterations = remaining, iterations + 1
        expected.append(
            (
                host,
                len(values),
                len(inliers),
                iterations,
                fmean(inliers),
                pstdev(inliers),
                fmean(inliers) + 3 * pstdev(inliers),
            )
        )
    samples = [
        (host, 0, value) for host, values in values_by_host.items() for value in values
    ]
    assert_same_rows(
        collect_rows(
            models.clipped_baselines(spark, write_cpu_samples(tmp_path, samples))
        ),
        expected,
    )


def test_exponential_smoothing_carries_state_across_any_gap(spark, tmp_path):
    rng = random.Random(4)
    seconds = sorted({rng.randrange(400_000) for _ in range(600)} | {-(10**9), 10**9})
    values = [1e200 if i == 40 else rng.uniform(-50, 100) for i in range(len(seconds))]
    smoothed = values[:1]
    for previous_time, current_time, value in zip(seconds, seconds[1:], values[1:]):
        decay = math.exp((previous_time - current_time) / 300)
        smoothed.append(decay * smoothed[-1] + (1 - decay) * value)
    samples = [("a", *sample) for sample in zip(seconds, values)] + [
        ("stuck", second, 0.1) for second in seconds
    ]
    result_df = series.smoothed_load(spark, write_cpu_samples(tmp_path, samples))
    assert_same_rows(
        collect_rows(result_df.where("host = 'a'"), "sample_time", "smoothed_value"),
        list(zip(map(at, seconds), smoothed)),
    )
    assert set(collect_rows(result_df.where("host = 'stuck'"), "smoothed_value")) == {
        (0.1,)
    }
