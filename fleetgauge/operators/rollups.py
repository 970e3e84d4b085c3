"""Materialized rollups that let charts avoid scanning the raw data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from fleetgauge.functions.clock import HOUR, MINUTE, bucket_start
from fleetgauge.functions.levels import BREACH
from fleetgauge.operators.maintenance import upsert
from fleetgauge.operators.points import finite_field_value
from fleetgauge.operators.samples import SERIES_KEY
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.operators.windows import (
    TOTAL_COLUMNS,
    roll_up_windows,
    aggregate_sample_windows,
    with_average,
)
from fleetgauge.sources.dated_table import DatePartitionedTable
from fleetgauge.sources.point_store import PointStore

TIER_SECONDS = (MINUTE, 10 * MINUTE, HOUR)

_HOUR_KEY = ["measurement", "host", "hour_start"]
_HOURLY_ROLLUP_SCHEMA = (
    "measurement string, host string, hour_start timestamp, point_count bigint, breach_points bigint, "
    "mean_avg double, peak_value double"
)


def write_tiers(
    samples_df: DataFrame, path: str, tiers: Sequence[int] = TIER_SECONDS
) -> DataFrame:
    """Write one date-partitioned table of series aggregates per tier under ``path``, and return their union.

    Only the finest tier reads the samples. Every other tier is rolled up from the previous one.
    """
    if any(coarse % fine for fine, coarse in pairwise(tiers)):
        raise ValueError("each tier must be a multiple of the one before")
    tier_dfs: list[DataFrame] = []
    for tier_seconds in tiers:
        totals_df = (
            roll_up_windows(tier_dfs[-1], tier_seconds, SERIES_KEY)
            if tier_dfs
            else aggregate_sample_windows(samples_df, tier_seconds, SERIES_KEY)
        )
        tier_df = with_average(
            totals_df.select(
                lit(tier_seconds).alias("tier_seconds"),
                *SERIES_KEY,
                "window_start",
                *TOTAL_COLUMNS,
            )
        )
        table = DatePartitionedTable(
            samples_df.sparkSession,
            f"{path}/tier-{tier_seconds}",
            tier_df.schema,
            "window_start",
        )
        table.replace(tier_df, "rollup")
        tier_dfs.append(table.read())
    return reduce(DataFrame.unionByName, tier_dfs)


class HourlyRollup:
    """Aggregates per measurement, host and hour, maintained incrementally from a point store."""

    def __init__(self, store: PointStore, path: str):
        self.store = store
        self.table = DatePartitionedTable(
            store.spark, path, _HOURLY_ROLLUP_SCHEMA, "hour_start"
        )

    def build(self) -> None:
        """Rebuild the full rollup from the stored points."""
        self.table.replace(_aggregate_hourly(_with_hour(self.store.points())), "build")

    def apply(self, writes_df: DataFrame) -> DataFrame:
        """Upsert ``writes_df`` into the store and recompute only the affected hours.

        Those hours are recomputed from the points, as a correction may lower a peak. Returns the
        full updated rollup, with an ``is_refreshed`` flag.
        """
        affected_dates = upsert(self.store, writes_df)
        affected_hours_df = _with_hour(writes_df).select(*_HOUR_KEY).distinct()
        if affected_dates:
            recomputed_df = _aggregate_hourly(
                skew_aware_join(
                    _with_hour(self.store.points(affected_dates)),
                    affected_hours_df,
                    _HOUR_KEY,
                )
            )
            unchanged_df = self.table.read(affected_dates).join(
                affected_hours_df, _HOUR_KEY, "left_anti"
            )
            self.table.replace(unchanged_df.unionByName(recomputed_df), "refresh")
        flagged_df = self.table.read(affected_dates).join(
            affected_hours_df.withColumn("is_refreshed", lit(True)), _HOUR_KEY, "left"
        )
        other_dates_df = self.table.read(self.table.folders().keys() - affected_dates)
        return flagged_df.unionByName(other_dates_df, allowMissingColumns=True).fillna(
            {"is_refreshed": False}
        )


def _with_hour(points_df: DataFrame) -> DataFrame:
    return points_df.withColumn("hour_start", bucket_start("point_time", HOUR))


def _aggregate_hourly(points_df: DataFrame) -> DataFrame:
    return points_df.groupBy(*_HOUR_KEY).agg(
        count("*").alias("point_count"),
        count_if(col("status") == BREACH).alias("breach_points"),
        avg(finite_field_value("avg_value")).alias("mean_avg"),
        F.max(finite_field_value("max_value")).alias("peak_value"),
    )
