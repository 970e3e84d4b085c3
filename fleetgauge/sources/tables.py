"""Batch and streaming readers for the Parquet tables in a telemetry folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas

# Maximum bytes per micro-batch for file streams. A batch always includes at least one file.
BATCH_BYTES_SETTING = "spark.fleetgauge.batchBytes"
DEFAULT_BATCH_BYTES = 32 * 2**30

TABLE_SCHEMAS = {
    "raw_metrics": schemas.RECORD_SCHEMA,
    "analyzed_metrics": schemas.RECORD_SCHEMA,
    "metric_alerts": schemas.RECORD_SCHEMA,
    "metric_samples": schemas.SAMPLE_SCHEMA,
    "earlier_samples": schemas.SAMPLE_SCHEMA,
    "server_points": schemas.POINT_SCHEMA,
    "point_writes": schemas.POINT_WRITE_SCHEMA,
    "series_values": schemas.FIELD_WRITE_SCHEMA,
    "point_lines": schemas.TEXT_LINE_SCHEMA,
    "job_settings": schemas.JOB_SETTING_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a stream, starting with all existing data."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a folder recursively. Files are processed in modification time order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
    # Streaming a single file fails unless its path is a glob pattern.
    return reader.parquet(re.sub(r"\.parquet$", "{.parquet}", path))
