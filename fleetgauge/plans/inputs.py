"""Shared input readers and default reference times for queries."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import CPU
from fleetgauge.operators.decoding import decode_alerts, decode_samples, valid_records
from fleetgauge.operators.samples import filter_timestamped_samples
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.tables import read_table

# Default value for "now". Queries never read the system clock, so their results are reproducible.
AS_OF = datetime(2026, 3, 10, 0, 30, tzinfo=UTC)


def start_of_day(now: datetime, days_back: int = 0) -> datetime:
    return now.astimezone(UTC).replace(
        hour=0, minute=0, second=0, microsecond=0
    ) - timedelta(days=days_back)


def records(
    spark: SparkSession, data_dir: str, log_name: str = "raw_metrics"
) -> DataFrame:
    """Read a record log, repartitioning if needed to parallelize payload parsing."""
    return repartition_if_few_splits(
        read_table(spark, data_dir, log_name), *POSITION_COLUMNS
    )


def read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_records(decode_samples(records(spark, data_dir)))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_alerts(records(spark, data_dir, "metric_alerts"))


def samples(spark: SparkSession, data_dir: str, *metric_names: str) -> DataFrame:
    return filter_timestamped_samples(
        read_table(spark, data_dir, "metric_samples"), *metric_names
    )


def read_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples(spark, data_dir, CPU)


def read_cpu_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CPU samples, including ``earlier_samples`` if present. Drop IDs, which may collide across tables."""
    history_df = read_table(spark, data_dir, "metric_samples")
    if Folder(spark, data_dir).has("earlier_samples.parquet"):
        history_df = history_df.union(read_table(spark, data_dir, "earlier_samples"))
    return filter_timestamped_samples(history_df, CPU).drop("sample_id")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_points")
