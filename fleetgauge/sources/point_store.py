"""Time-series point tables that back the dashboard."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.operators.points import (
    FIELD_VERSION_COLUMNS,
    latest_points,
    newest_fields,
    with_field_versions,
)
from fleetgauge.sources.dated_table import DatePartitionedTable
from fleetgauge.sources.folders import read_parquet

STORED_POINT_SCHEMA = f"{schemas.POINT_SCHEMA}, write_order array<bigint>"
# At one write every five seconds, compaction runs hourly.
COMMITS_PER_COMPACTION = 720
# Tables that are read as often as they are written compact sooner, to minimise the folders listed per date.
COMMITS_PER_LIVE_MERGE = 120


class PointStore(DatePartitionedTable):
    """A merge-on-read table keyed by measurement, tag set and time, keeping the highest ``write_order``.

    Streaming writes are append-only, so their cost scales with batch size rather than table size.
    Recent appends are merged periodically, which rewrites each point once. Points with multiple
    versions are deduplicated on read, or permanently by ``compact``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = STORED_POINT_SCHEMA
    ):
        super().__init__(spark, path, schema, "point_time")
        self.path = path

    @classmethod
    def create(cls, points: DataFrame, path: str) -> PointStore:
        """Create a store from points that are already deduplicated."""
        store = cls(points.sparkSession, path)
        store.add(points.select(*schemas.POINT_COLUMNS), "initial")
        return store

    def write(self, points: DataFrame, label: str) -> None:
        """Upsert points that have a ``write_order`` column. Replayed or empty batches are skipped."""
        if not points.isEmpty():
            self.add(
                latest_points(points.select(*schemas.POINT_COLUMNS, "write_order")),
                label,
            )
            self.merge_additions(COMMITS_PER_COMPACTION, latest_points)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the deduplicated rows. Only date partitions that span multiple commits require a shuffle."""
        compacted, uncompacted = [], []
        for day, folders in self.folders().items():
            if dates is None or day in dates:
                (compacted if len(folders) == 1 else uncompacted).extend(folders)
        df = read_parquet(self.spark, compacted, self.schema)
        return (
            df.unionByName(
                latest_points(read_parquet(self.spark, uncompacted, self.schema))
            )
            if uncompacted
            else df
        )

    def points(self, dates: Collection[date] | None = None) -> DataFrame:
        return self.read(dates).select(*schemas.POINT_COLUMNS)

    def compact(self) -> None:
        """Compact each date partition that spans multiple commits into a single folder."""
        dates = [day for day, folders in self.folders().items() if len(folders) > 1]
        if dates:
            self.replace(self.read(dates), "compaction", dates)


class FieldUpsertStore(DatePartitionedTable):
    """A point table with streaming field-level upserts, where each field keeps its latest finite value.

    Batches are appended rather than joined to the table, and each field is versioned separately.
    Write cost therefore scales with batch size, and late, duplicate or out-of-order writes are safe.
    """

    def __init__(self, spark: SparkSession, path: str):
        version_schema = ", ".join(
            f"{column} bigint" for column in FIELD_VERSION_COLUMNS.values()
        )
        super().__init__(
            spark, path, f"{schemas.POINT_SCHEMA}, {version_schema}", "point_time"
        )

    def start_from(self, points: DataFrame) -> None:
        """Load the initial snapshot of points. Does nothing if the store already has a commit."""
        # Commit as an overwrite so that compacting appends never rewrites the snapshot.
        if not self._root.latest():
            self.replace(points.select(*schemas.POINT_COLUMNS), "initial")

    def write(self, writes: DataFrame, label: str) -> None:
        """Upsert a batch of field writes. Replayed batches are skipped."""
        self.add(newest_fields(with_field_versions(writes)), label)
        self.merge_additions(COMMITS_PER_LIVE_MERGE, newest_fields)

    def points(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the merged points. Filters on time and tags are pushed down to the scan."""
        return newest_fields(self.read(dates)).select(*schemas.POINT_COLUMNS)
