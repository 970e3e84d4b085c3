"""Point store maintenance jobs. Each can be safely interrupted at any time and rerun."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, try_sum

from fleetgauge import schemas
from fleetgauge.config import DEFAULT_RULES, MEASUREMENT, Rules
from fleetgauge.functions.clock import DAY, TimeRange, bucket_start
from fleetgauge.operators.decoding import decode_samples, valid_records
from fleetgauge.operators.points import (
    merge_writes,
    finite_field_value,
    windows_to_points,
)
from fleetgauge.operators.windows import (
    aggregate_record_windows,
    with_status_and_severity,
)
from fleetgauge.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from fleetgauge.sources.point_store import STORED_POINT_SCHEMA, PointStore

_DAILY_TOTALS_SCHEMA = (
    f"{schemas.POINT_KEY_SCHEMA}, avg_sum double, avg_count bigint, min_value double, max_value double, "
    "sample_count bigint, point_count bigint, generation bigint"
)


def upsert(store: PointStore, updates_df: DataFrame) -> set[date]:
    """Merge ``updates_df`` into the store and return the dates of the rewritten partitions."""
    dates = collect_distinct_dates(updates_df, "point_time")
    if dates:
        store.replace(merge_writes(store.points(dates), updates_df), "upsert")
    return dates


def read_points_after_upsert(
    store: PointStore, rewritten_dates: Collection[date]
) -> DataFrame:
    """Read all points with their ``change_kind``: as stored by the upsert for ``rewritten_dates``, else ``kept``."""
    merged_df = PointStore(
        store.spark, store.path, f"{STORED_POINT_SCHEMA}, change_kind string"
    ).read(rewritten_dates)
    unchanged_df = store.points(
        store.folders().keys() - set(rewritten_dates)
    ).withColumn("change_kind", lit("kept"))
    return unchanged_df.unionByName(merged_df.drop("write_order"))


def backfill(
    store: PointStore,
    records_df: DataFrame,
    time_range: TimeRange,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace a range of summary points with final window aggregates of the raw log, including late records.

    Returns all points after the backfill, with an ``is_backfilled`` flag. Only the date partitions in
    ``time_range`` are rewritten.
    """
    if not time_range.is_aligned(rules.window_seconds):
        raise ValueError("a backfill must start and stop at window edges")
    is_backfilled = (col("measurement") == MEASUREMENT) & time_range.holds("point_time")
    valid_df = valid_records(
        decode_samples(records_df.filter(time_range.holds("record_time")))
    )
    recomputed_df = windows_to_points(
        with_status_and_severity(aggregate_record_windows(valid_df, rules), rules)
    )
    unchanged_df = store.read(time_range.dates()).filter(~is_backfilled)
    store.replace(
        unchanged_df.unionByName(recomputed_df, allowMissingColumns=True),
        "backfill",
        time_range.dates(),
    )
    return store.points().withColumn("is_backfilled", is_backfilled)


class RetentionManager:
    """Rolls up expired date partitions of a point store into a tier of daily aggregates.

    Daily totals are written first, tagged with the store's last completed retention run as their
    *generation*. They become visible only once the raw points are removed from the store, which starts
    the next generation. As a result, an interrupted run is safe to retry, no point is counted in both
    tiers, and late points for an expired date are added to its totals by the next run.
    """

    def __init__(self, store: PointStore, daily_path: str):
        self.store = store
        self.daily = DatePartitionedTable(
            store.spark, daily_path, _DAILY_TOTALS_SCHEMA, "point_time"
        )

    def retire(self, before: date) -> None:
        """Replace points dated earlier than ``before`` (UTC) with one aggregate row per series and day."""
        expired_dates = [day for day in self.store.folders() if day < before]
        expired_df = self.store.points(expired_dates)
        if not expired_df.inputFiles():
            return
        generation = self.store.last_replacement("retention")
        daily_df = expired_df.groupBy(
            "measurement",
            "host",
            "status",
            bucket_start("point_time", DAY).alias("point_time"),
        ).agg(
            F.sum(finite_field_value("avg_value")).alias("avg_sum"),
            count(finite_field_value("avg_value")).alias("avg_count"),
            F.min(finite_field_value("min_value")).alias("min_value"),
            F.max(finite_field_value("max_value")).alias("max_value"),
            try_sum("sample_count").alias("sample_count"),
            count("*").alias("point_count"),
            lit(generation).cast("long").alias("generation"),
        )
        committed_df = self.daily.read(expired_dates).filter(
            col("generation") < generation
        )
        self.daily.replace(committed_df.unionByName(daily_df), "retention")
        self.store.replace(expired_df.limit(0), "retention", expired_dates)
        self.store.clear_own_superseded()

    def read(self) -> DataFrame:
        """Return the union of the raw and daily tiers, with ``tier`` and ``point_count`` columns."""
        committed_df = self.daily.read().filter(
            col("generation") < self.store.last_replacement("retention")
        )
        daily_df = committed_df.groupBy(*schemas.POINT_KEY).agg(
            try_divide(F.sum("avg_sum"), F.sum("avg_count")).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            try_sum("sample_count").alias("sample_count"),
            F.sum("point_count").alias("point_count"),
        )
        raw_df = self.store.points().select(
            lit("raw").alias("tier"), "*", lit(1).alias("point_count")
        )
        return daily_df.select(lit("daily").alias("tier"), "*").unionByName(raw_df)
