"""A Parquet table partitioned by UTC date, with atomic commits so an interrupted job never leaves a partial write."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import utc_date
from fleetgauge.sources.folders import Commit, CommitLog, read_parquet

_ADDS = "add."
_MERGES = "merge."
_REPLACES = "replace."
_LIVE_MANIFEST_FILE = "_live.json"


def collect_distinct_dates(df: DataFrame, time: str) -> set[date]:
    """Collect the distinct UTC dates of the ``time`` column. The result size depends on days, not row count."""
    return {row[0] for row in df.select(utc_date(time)).distinct().collect()}


class DatePartitionedTable:
    """A table stored as ``commit-N-LABEL/date=D``. Each commit appends to or overwrites its date partitions.

    Writes never modify or delete files, so concurrent readers see a consistent snapshot. Each commit
    includes a manifest of the live folders, so readers don't need to replay earlier commits.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time: str
    ):
        self.spark = spark
        self.schema = schema
        self.time = time
        self._root = CommitLog(spark, path)
        self._written: set[str] = set()

    def folders(self) -> dict[date, list[str]]:
        """Return the live folder paths for each date partition."""
        folders_by_date: dict[date, list[str]] = {}
        for entry in self._live():
            folders_by_date.setdefault(_parse_partition_date(entry), []).append(
                self._root / entry
            )
        return folders_by_date

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by later commits, which an operator can delete."""
        entries = self._root.glob("commit-*/date=*")
        live_entries = set(self._live())
        return [self._root / entry for entry in entries if entry not in live_entries]

    def clear_own_superseded(self) -> None:
        """Delete the superseded folders written by this instance. Folders from other runs are retained."""
        for entry in self._written.difference(self._live()):
            self._root.remove_if_own(entry)
            self._written.remove(entry)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Other partitions are pruned before file listing."""
        selected_partitions = [
            folders
            for day, folders in self.folders().items()
            if dates is None or day in dates
        ]
        return read_parquet(
            self.spark,
            [folder for folders in selected_partitions for folder in folders],
            self.schema,
        )

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df`` to its date partitions. Idempotent per ``label``."""
        if not self._root.with_label(_ADDS + label):
            self._commit(df, _ADDS + label, supersedes=lambda entry: False)

    def replace(self, df: DataFrame, label: str, dates: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df``. Any of ``dates`` absent from ``df`` is truncated."""
        self._commit(df, _REPLACES + label, supersedes=lambda entry: True, dates=dates)

    def merge_additions(
        self, min_appends: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact only the appended folders of each date with at least ``min_appends`` since its last merge."""
        appends_by_date: dict[date, list[str]] = {}
        for entry in filter(_is_append, self._live()):
            appends_by_date.setdefault(_parse_partition_date(entry), []).append(
                self._root / entry
            )
        if to_merge := [
            path
            for paths in appends_by_date.values()
            if len(paths) >= min_appends
            for path in paths
        ]:
            # The folders superseded by the previous merge no longer have active readers.
            self.clear_own_superseded()
            self._commit(
                merge_fn(read_parquet(self.spark, to_merge, self.schema)),
                f"{_MERGES}additions",
                _is_append,
            )

    def last_replacement(self, label: str) -> int:
        """Return the number of the latest overwrite commit with this label, or -1 if there is none."""
        return max(
            (
                commit.number
                for commit in self._root.commits()
                if commit.label == _REPLACES + label
            ),
            default=-1,
        )

    def _live(self) -> list[str]:
        latest = self._root.latest()
        return (
            json.loads(self._root.read_text(f"{latest.name}/{_LIVE_MANIFEST_FILE}"))
            if latest
            else []
        )

    def _commit(
        self,
        df: DataFrame,
        label: str,
        supersedes: Callable[[str], bool],
        dates: Collection[date] = (),
    ) -> None:
        """Commit ``df``. Existing folders of the written dates that match ``supersedes`` leave the manifest."""
        # Sort by time within each file so that narrow range scans can skip most row groups.
        sorted_df = df.withColumn("date", utc_date(self.time)).sortWithinPartitions(
            "date", self.time
        )
        commit = self._root.next_commit(label)
        with self._root.publishing(commit) as staging:
            sorted_df.write.mode("append").partitionBy("date").parquet(staging.path)
            for day in dates:
                staging.make(f"date={day}")
            new_entries = [f"{commit.name}/{name}" for name in staging.glob("date=*")]
            affected_dates = set(map(_parse_partition_date, new_entries))
            retained = [
                entry
                for entry in self._live()
                if not (
                    _parse_partition_date(entry) in affected_dates and supersedes(entry)
                )
            ]
            staging.write_text(_LIVE_MANIFEST_FILE, json.dumps(retained + new_entries))
        self._written.update(new_entries)


def _parse_partition_date(entry: str) -> date:
    return date.fromisoformat(entry.partition("/date=")[2])


def _is_append(entry: str) -> bool:
    return Commit.named(entry).label.startswith(_ADDS)
