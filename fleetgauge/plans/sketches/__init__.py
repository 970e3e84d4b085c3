"""Approximate fleet-wide queries that run at a fraction of the cost of exact ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.clock import HOUR, TimeRange
from fleetgauge.operators import similarity, sketches
from fleetgauge.plans import inputs
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.workspace import make_unique_path


def approx_fleet_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a quantile sketch per metric and ten-minute bucket, and estimate percentiles from the sketches alone."""
    sketches_df = save_parquet(
        sketches.build_quantile_sketches(inputs.samples(spark, data_dir)),
        output or make_unique_path(spark, "sketches"),
    )
    return sketches.estimate_quantiles(sketches_df)


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative host and series cardinality to monitor the store's growth."""
    return sketches.estimate_series_cardinality(inputs.points(spark, data_dir))


def approx_noisy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in each partition of the raw log."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_metrics"))


def approx_similar_hosts(
    spark: SparkSession, data_dir: str, now: datetime = inputs.AS_OF
) -> DataFrame:
    """Find up to five nearest neighbours for each host by CPU load pattern over the last two hours."""
    vectors_df = similarity.build_load_vectors(
        inputs.read_cpu_samples(spark, data_dir), TimeRange.before(now, 2 * HOUR)
    )
    return similarity.find_similar_hosts(vectors_df)
