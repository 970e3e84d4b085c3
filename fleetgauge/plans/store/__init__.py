"""Point store queries: conversion, import and export, upserts, backfills, rollups and retention.

Queries that modify the store first copy ``server_points`` into their own working store.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import MINUTE, TimeRange
from fleetgauge.operators import decoding, line_files, maintenance, points, rollups
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.plans import inputs
from fleetgauge.schemas import POINT_KEY
from fleetgauge.sources.folders import save_parquet
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.workspace import cached, make_unique_path, run_together


def summary_to_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse summary JSON into points permissively, and save skipped records with the rejection reason."""
    output = output or make_unique_path(spark, "summary-points")
    with cached(
        decoding.decode_points(inputs.records(spark, data_dir, "analyzed_metrics"))
    ) as decoded_df:
        points_df, _ = run_together(
            spark,
            lambda: save_parquet(decoding.valid_points(decoded_df), f"{output}/points"),
            lambda: save_parquet(
                decoding.rejected_records(decoded_df), f"{output}/skipped"
            ),
        )
    return points_df


def points_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending writes into the store, using last-write-wins for each field of a point."""
    store = _create_working_store(
        spark, data_dir, output or make_unique_path(spark, "upsert")
    )
    rewritten = maintenance.upsert(store, read_table(spark, data_dir, "point_writes"))
    return maintenance.read_points_after_upsert(store, rewritten)


def backfill_points(
    spark: SparkSession,
    data_dir: str,
    now: datetime = inputs.AS_OF,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Backfill points between 45 and 15 minutes before ``now`` from the raw log, including late records."""
    store = _create_working_store(
        spark, data_dir, output or make_unique_path(spark, "backfill")
    )
    backfill_range = TimeRange.before(
        now.replace(second=0, microsecond=0) - timedelta(minutes=15), 30 * MINUTE
    )
    return maintenance.backfill(
        store, inputs.records(spark, data_dir), backfill_range, rules
    )


def points_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = inputs.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Retain points from today and the previous two days, and replace older ones with daily aggregates."""
    output = output or make_unique_path(spark, "retention")
    retention = maintenance.RetentionManager(
        _create_working_store(spark, data_dir, output), f"{output}/daily"
    )
    retention.retire(before=inputs.start_of_day(now, days_back=2).date())
    return retention.read()


def rollup_tiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one-minute, ten-minute and hourly rollups per host and metric for charts at any zoom level."""
    return rollups.write_tiers(
        inputs.samples(spark, data_dir), output or make_unique_path(spark, "tiers")
    )


def rollup_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an hourly rollup, then refresh it incrementally with the pending writes."""
    output = output or make_unique_path(spark, "rollup")
    rollup = rollups.HourlyRollup(
        _create_working_store(spark, data_dir, output), f"{output}/hourly"
    )
    rollup.build()
    return rollup.apply(read_table(spark, data_dir, "point_writes"))


def points_line_protocol(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export stored points in line protocol, as text files and as batches of at most 500 lines."""
    points_df = repartition_if_few_splits(inputs.points(spark, data_dir), *POINT_KEY)
    return line_files.export_lines(
        points_df, output or make_unique_path(spark, "export")
    ).drop("batch_id")


def line_protocol_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a line protocol export into a point table, quarantining malformed lines."""
    output = output or make_unique_path(spark, "import")
    lines_df = repartition_if_few_splits(
        read_table(spark, data_dir, "point_lines"), "line_id"
    )
    return line_files.import_lines(lines_df, f"{output}/points", f"{output}/quarantine")


def points_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each stored point into one row per non-null field."""
    return points.unpivot_points(inputs.points(spark, data_dir))


def series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot field-level writes into one row per tag set and timestamp."""
    return points.pivot_field_writes(read_table(spark, data_dir, "series_values"))


def _create_working_store(
    spark: SparkSession, data_dir: str, output: str
) -> PointStore:
    return PointStore.create(inputs.points(spark, data_dir), f"{output}/points")
