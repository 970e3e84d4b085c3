import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetgauge.models import profiles
from fleetgauge.operators.points import select_host_loads
from fleetgauge.plans import inputs, models
from tests.awkward import write_data_dir
from tests.support import assert_same_rows, at, make_df, collect_rows

PROFILE_SCHEMA = "host string, profile array<double>"


def assert_valid_clusters(
    assignments_df, profiles_by_host: dict[str, list[float]]
) -> np.ndarray:
    hosts, labels, distances = map(np.array, zip(*collect_rows(assignments_df)))
    assert list(hosts) == sorted(profiles_by_host)
    vectors = np.array([profiles_by_host[host] for host in hosts])
    unique_labels = sorted(set(labels))
    assert set(unique_labels) <= {0, 1, 2, 3} and len(unique_labels) >= min(
        4, len(np.unique(vectors, axis=0))
    )

    centroids = {
        label: vectors[labels == label].mean(axis=0) for label in unique_labels
    }
    assert distances == pytest.approx(
        [math.dist(vector, centroids[label]) for vector, label in zip(vectors, labels)],
        abs=1e-9,
    )
    min_distances = np.min(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(min_distances < distances - 1e-9) <= 0.01
    quartiles = np.array_split(
        vectors[np.argsort(vectors.mean(axis=1), kind="stable")], 4
    )
    assert (distances**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles if len(group)
    ) + 1e-6
    return labels


def test_clustering_separates_four_host_types(spark):
    daytime_profile = np.array([60.0 if 8 <= hour < 20 else 20.0 for hour in range(24)])
    base_profiles = np.repeat(
        [daytime_profile, 80 - daytime_profile, np.full(24, 3.0), np.full(24, 95.0)],
        [90, 40, 12, 8],
        axis=0,
    )
    vectors = base_profiles + np.random.default_rng(1).normal(0, 3, base_profiles.shape)
    profiles_by_host = {
        f"host-{i:03}": list(vector) for i, vector in enumerate(vectors)
    }
    profiles_df = make_df(spark, profiles_by_host.items(), PROFILE_SCHEMA)
    assignments_df, centroids = profiles.cluster_profiles(profiles_df)
    labels = assert_valid_clusters(assignments_df, profiles_by_host)
    assert (
        len(
            {
                (tuple(base_profile), label)
                for base_profile, label in zip(base_profiles, labels)
            }
        )
        == 4
    )
    assert_same_rows(
        collect_rows(profiles.assign_profiles(profiles_df, centroids)),
        collect_rows(assignments_df),
    )


@pytest.mark.parametrize(
    "levels",
    [
        [5.0],
        [0.1] * 9,
        [0.1] * 30 + [1.0, 2.0, 50.0],
        [1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 3.0],
    ],
)
def test_clustering_handles_few_or_identical_profiles(spark, levels):
    profiles_by_host = {f"host-{i:02}": [level] * 24 for i, level in enumerate(levels)}
    assert_valid_clusters(
        profiles.cluster_profiles(
            make_df(spark, profiles_by_host.items(), PROFILE_SCHEMA)
        )[0],
        profiles_by_host,
    )


@pytest.mark.parametrize("folder", ["large_data_dir", "awkward_dir"])
def test_clustering_stored_points_produces_valid_clusters(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    loads_pdf = select_host_loads(inputs.points(spark, data_dir)).toArrow().to_pandas()
    profiles_by_host = {
        host: list(
            host_pdf.groupby(host_pdf["point_time"].dt.tz_convert("UTC").dt.hour)[
                "avg_value"
            ]
            .mean()
            .reindex(range(24), fill_value=host_pdf["avg_value"].mean())
        )
        for host, host_pdf in loads_pdf.groupby("host")
    }
    assert_valid_clusters(
        models.host_profile_clusters(spark, data_dir, output=str(tmp_path / "means")),
        profiles_by_host,
    )
    assert spark.read.parquet(str(tmp_path / "means")).count() == 4


def test_breach_prediction_beats_constant_baseline_on_held_out_minutes(
    spark, data_dir, tmp_path
):
    predictions = collect_rows(
        models.breach_prediction(spark, data_dir, output=str(tmp_path))
    )
    samples_pdf = inputs.read_cpu_samples(spark, data_dir).toArrow().to_pandas()
    minute_means = (
        samples_pdf.groupby(["host", samples_pdf["sample_time"].dt.floor("min")])[
            "metric_value"
        ]
        .mean()
        .to_dict()
    )
    assert [row[:3] for row in predictions] == sorted(
        (
            host,
            minute,
            any(
                minute_means.get((host, minute + timedelta(minutes=horizon)), 0) > 85
                for horizon in range(1, 6)
            ),
        )
        for host, minute in minute_means
        if at(0) <= minute < at(25 * 60)
    )
    labels, probabilities = np.array([row[2:] for row in predictions]).T
    brier_score = np.mean((probabilities - labels) ** 2)
    assert (
        0 <= probabilities.min()
        and probabilities.max() <= 1
        and brier_score <= 0.8 * labels.var()
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "errors"))),
        [(len(predictions), brier_score, labels.var())],
    )


def test_breach_prediction_does_not_leak_future_data(
    spark, awkward_dir, awkward_tables, tmp_path
):
    """Changing samples from 00:02 onward changes the labels of earlier minutes, but not their predictions."""
    modified_samples = [
        (
            sample_id,
            host,
            metric_name,
            0.0 if sample_time and sample_time >= at(120) else value,
            sample_time,
        )
        for sample_id, host, metric_name, value, sample_time in awkward_tables[
            "metric_samples"
        ]
    ]
    predictions = [
        collect_rows(
            models.breach_prediction(spark, input_dir)
            .where(col("minute_start") < at(120))
            .drop("will_breach")
        )
        for input_dir in (
            awkward_dir,
            write_data_dir(tmp_path, {"metric_samples": modified_samples}),
        )
    ]
    assert predictions[0]
    assert_same_rows(*predictions)


@pytest.mark.parametrize("first_minute", [-30, 0])
def test_breach_prediction_handles_no_positive_training_labels(
    spark, tmp_path, first_minute
):
    samples = [
        (minute, "a", "cpu_usage", 10.0, at(60 * minute))
        for minute in range(first_minute, 30)
    ]
    predictions = collect_rows(
        models.breach_prediction(
            spark, write_data_dir(tmp_path, {"metric_samples": samples})
        )
    )
    assert len(predictions) == 25 and all(
        0 <= probability < 0.1 for *_, probability in predictions
    )


def test_forecast_beats_mean_baseline_on_held_out_day(spark, data_dir, tmp_path):
    forecast_pdf = (
        models.load_forecast(spark, data_dir, output=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    loads_pdf = select_host_loads(inputs.points(spark, data_dir)).toArrow().to_pandas()
    training_stats = (
        loads_pdf[loads_pdf["point_time"] < at(-86_400)]
        .groupby("host")["avg_value"]
        .agg(["mean", "size"])
    )
    actuals = loads_pdf.groupby(
        ["host", loads_pdf["point_time"].dt.tz_convert("UTC").dt.floor("h")]
    )["avg_value"].mean()
    assert len(forecast_pdf) == 24 * (training_stats["size"] >= 24).sum()
    expected = actuals.reindex(
        list(zip(forecast_pdf["host"], forecast_pdf["hour_start"]))
    ).to_numpy()
    assert forecast_pdf["actual_value"].to_numpy() == pytest.approx(
        expected, nan_ok=True
    )

    mae = (forecast_pdf["forecast_value"] - forecast_pdf["actual_value"]).abs().mean()
    baseline_mae = (
        (
            forecast_pdf["host"].map(training_stats["mean"])
            - forecast_pdf["actual_value"]
        )
        .abs()
        .mean()
    )
    assert (
        np.isfinite(forecast_pdf["forecast_value"]).all() and mae <= 0.85 * baseline_mae
    )
    reported_metrics = collect_rows(spark.read.parquet(str(tmp_path / "errors")))
    assert_same_rows(
        reported_metrics, [(forecast_pdf["actual_value"].count(), mae, baseline_mae)]
    )


def test_forecast_does_not_leak_future_data(
    spark, awkward_dir, awkward_tables, tmp_path
):
    training_points = [
        point for point in awkward_tables["server_points"] if point[3] < at(-86_400)
    ]
    forecasts = [
        collect_rows(models.load_forecast(spark, input_dir).drop("actual_value"))
        for input_dir in (
            awkward_dir,
            write_data_dir(tmp_path, {"server_points": training_points}),
        )
    ]
    assert forecasts[0] and all(math.isfinite(value) for *_, value in forecasts[0])
    assert_same_rows(*forecasts)
