"""Sample ingestion: publishing, decoding, validation, late data handling and log quality checks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgauge.functions.messages import ALERT_LAYOUT, SAMPLE_LAYOUT, SUMMARY_LAYOUT
from fleetgauge.operators import audits, decoding, drift, lateness
from fleetgauge.operators.encoding import sample_messages
from fleetgauge.operators.samples import filter_valid_samples
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.plans import inputs
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.logs import FolderLog
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.workspace import make_unique_path

_SAMPLE_FIELDS = ("host", "metric_name", "metric_value", "payload_ts")
_LOG_LAYOUTS = {
    "raw_metrics": SAMPLE_LAYOUT,
    "analyzed_metrics": SUMMARY_LAYOUT,
    "metric_alerts": ALERT_LAYOUT,
}


def publish_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each sample as a JSON record keyed by host, then read back and decode the records."""
    log = FolderLog(spark, output or make_unique_path(spark, "published"))
    samples_df = repartition_if_few_splits(
        read_table(spark, data_dir, "metric_samples"), "sample_id"
    )
    batch_label = uuid.uuid4().hex
    log.append(sample_messages(samples_df), batch_label, order="sample_id")
    decoded_df = decoding.decode_samples(log.written_as(batch_label))
    return decoded_df.select("record_key", "record_time", "payload", *_SAMPLE_FIELDS)


def decode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each parseable raw record into a typed sample, including samples that fail validation."""
    decoded_df = decoding.decode_samples(inputs.records(spark, data_dir))
    return decoded_df.filter(col("cause").isNull()).select(
        *POSITION_COLUMNS, "record_time", "record_key", *_SAMPLE_FIELDS
    )


def validate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that have a host, a metric name and a finite value."""
    return filter_valid_samples(read_table(spark, data_dir, "metric_samples"))


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw records that can't be aggregated to a quarantine table, with the rejection reason."""
    rejected_df = decoding.rejected_records(
        decoding.decode_samples(inputs.records(spark, data_dir))
    )
    return save_parquet(rejected_df, output or make_unique_path(spark, "quarantine"))


def late_data_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid record as on time, within the grace period, or too late to aggregate."""
    return lateness.classify_lateness(inputs.read_valid_records(spark, data_dir))


def grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grace periods by the records, windows and breach detections that each would lose."""
    return lateness.compare_grace_periods(
        inputs.read_valid_records(spark, data_dir), graces=(0, 10, 30, 60, 300)
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, late, malformed, invalid, duplicate and mislabelled records per producer."""
    return audits.sender_quality(inputs.records(spark, data_dir))


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges, offset gaps and out-of-order timestamps per log and partition."""
    log_dfs = [
        read_table(spark, data_dir, name).withColumn("log_name", lit(name))
        for name in _LOG_LAYOUTS
    ]
    return audits.offset_audit(
        reduce(DataFrame.unionByName, log_dfs), ("log_name", "record_partition")
    )


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with clock skew between their payload and record timestamps."""
    return audits.clock_skew(inputs.read_valid_records(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the three logs: added, missing or retyped fields that the jobs would ignore."""
    logs = {
        name: (inputs.records(spark, data_dir, name), schema)
        for name, schema in _LOG_LAYOUTS.items()
    }
    return drift.profile_fields(logs)
