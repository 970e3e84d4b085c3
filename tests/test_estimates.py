"""Approximate queries must match exact results within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from fleetgauge.operators import similarity
from fleetgauge.plans import inputs, sketches
from tests.awkward import write_cpu_samples, write_data_dir
from tests.support import at, make_df, collect_rows, make_sample_rows


def test_stored_sketch_percentiles_are_within_half_percent_rank_error(
    spark, tmp_path, awkward_tables
):
    rng = np.random.default_rng(1)
    samples = make_sample_rows(
        zip(
            ["a"] * 150_000, rng.uniform(0, 1800, 150_000), rng.lognormal(0, 2, 150_000)
        )
    )
    data_dir = write_data_dir(
        tmp_path, {"metric_samples": samples + awkward_tables["metric_samples"]}
    )
    values_by_period = defaultdict(list)
    for name, time, value in collect_rows(
        inputs.samples(spark, data_dir), "metric_name", "sample_time", "metric_value"
    ):
        for period_seconds in (600, 3600):
            values_by_period[
                name,
                period_seconds,
                time.timestamp() // period_seconds * period_seconds,
            ].append(value)

    result = collect_rows(sketches.approx_fleet_percentiles(spark, data_dir))
    assert len(result) == len(values_by_period)
    for name, period_seconds, start, count, *estimates in result:
        values = sorted(values_by_period[name, period_seconds, start.timestamp()])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_cardinalities_are_within_five_percent(spark, tmp_path, awkward_tables):
    high_cardinality_points = [
        (
            "m",
            f"host-{host_id}",
            "NORMAL",
            at(0) + timedelta(days=day),
            1.0,
            None,
            1.0,
            None,
        )
        for day in range(3)
        for host_id in range(day * 10_000, day * 10_000 + 30_000)
    ]
    points = [
        *high_cardinality_points,
        *awkward_tables["server_points"],
        ("no fields", "", "", at(0), None, None, None, None),
    ]
    points_by_day = defaultdict(list)
    for measurement, host, status, time, *fields in points:
        series = {
            (host, status, index)
            for index, value in enumerate(fields)
            if value is not None and math.isfinite(value)
        }
        points_by_day[measurement, time.date()].append((host, series))

    result = collect_rows(
        sketches.approx_series_cardinality(
            spark, write_data_dir(tmp_path, {"server_points": points})
        )
    )
    assert [row[:2] for row in result] == sorted(points_by_day)
    cumulative_series = defaultdict(set)
    for measurement, day, count, *estimates in result:
        hosts, series = zip(*points_by_day[measurement, day])
        cumulative_series[measurement].update(*series)
        assert count == len(hosts)
        for estimate, exact in zip(
            estimates,
            map(
                len, (set(hosts), set().union(*series), cumulative_series[measurement])
            ),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_matches_exact_neighbours(result, means: dict[str, np.ndarray]) -> None:
    """Check the result against a brute-force nearest-neighbour search.

    ``means`` maps each host to its 120 per-minute means, with NaN for minutes without samples.
    """
    hosts = sorted(
        host
        for host, row in means.items()
        if np.isfinite(row).sum() >= 30 and np.nanmin(row) < np.nanmax(row)
    )
    vectors = np.nan_to_num([means[host] - np.nanmean(means[host]) for host in hosts])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors @ vectors.T).round(12) - 9 * np.eye(len(hosts))
    expected_pairs = {
        (host, hosts[neighbour_index])
        for host, row in zip(hosts, cosines)
        for neighbour_index in np.argsort(-row, kind="stable")[:5]
        if row[neighbour_index] >= 0.8
    }
    host_indices = {host: index for index, host in enumerate(hosts)}
    actual = defaultdict(list)
    for host, neighbour, cosine in collect_rows(result):
        assert cosine >= 0.8 and cosine == pytest.approx(
            cosines[host_indices[host], host_indices[neighbour]]
        )
        actual[host].append(neighbour)
    assert all(
        len(neighbours) == len(set(neighbours)) <= 5 for neighbours in actual.values()
    )
    assert (
        sum(neighbour in actual[host] for host, neighbour in expected_pairs)
        >= 0.93 * len(expected_pairs)
        > 0
    )


@pytest.mark.parametrize("fleet", ["families and copies", "a few barely similar pairs"])
def test_similar_hosts_match_brute_force_on_synthetic_data(
    spark, tmp_path, monkeypatch, fleet
):
    monkeypatch.setattr(
        similarity, "TILE_CURVES", 64 if fleet == "families and copies" else 2048
    )
    rng = np.random.default_rng(2)
    if fleet == "families and copies":
        loads = rng.normal(size=(40, 120))[rng.integers(40, size=900)] + rng.normal(
            0, 0.45, (900, 120)
        )
        loads[rng.random(loads.shape) < 0.02] = np.nan
        loads[:300], loads[300], loads[301, 29:] = loads[0], 0.1, np.nan
    else:
        loads = rng.normal(size=(1500, 120))
        loads[:60] = loads[60:120] + rng.normal(0, 0.65, (60, 120))
    means = {f"host-{host_id}": row for host_id, row in enumerate(loads)}
    samples = [
        (host, 60 * minute, value)
        for host, row in means.items()
        for minute, value in enumerate(row)
    ]
    result = sketches.approx_similar_hosts(
        spark, write_cpu_samples(tmp_path, samples), now=at(7200)
    )
    assert_matches_exact_neighbours(result, means)


@pytest.mark.parametrize("fleet_size", [4_000, 400_000, 40_000_000])
def test_pairs_at_similarity_threshold_share_lsh_bucket_at_any_fleet_size(
    spark, fleet_size
):
    base, noise = np.linalg.qr(np.random.default_rng(3).normal(size=(1_000, 120, 2)))[
        0
    ].transpose(2, 0, 1)
    vectors = [
        (pair_id, row.tobytes())
        for rows in (base, 0.8 * base + 0.6 * noise)
        for pair_id, row in enumerate(rows)
    ]
    num_tables, num_planes = similarity.choose_lsh_params(fleet_size, 0.8)
    bucketed = collect_rows(
        make_df(spark, vectors, "pair int, curve binary").select(
            "pair", similarity.buckets(num_tables, num_planes)
        )
    )
    assert (
        sum(
            bool(set(left[1]) & set(right[1]))
            for left, right in zip(bucketed[::2], bucketed[1::2])
        )
        >= 960
    )
    assert num_tables <= fleet_size ** (1 / 3)


def test_similar_hosts_match_brute_force_on_telemetry(spark, large_data_dir):
    samples = inputs.read_cpu_samples(spark, large_data_dir).toArrow().to_pandas()
    samples["minute"] = (samples["sample_time"] - inputs.AS_OF) // timedelta(minutes=1)
    means = (
        samples.groupby(["host", "minute"])["metric_value"]
        .mean()
        .unstack()
        .reindex(columns=range(-120, 0))
    )
    result = sketches.approx_similar_hosts(spark, large_data_dir)
    assert_matches_exact_neighbours(result, dict(zip(means.index, means.to_numpy())))
