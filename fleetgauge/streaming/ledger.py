"""Parquet-backed storage for the results and state of micro-batch jobs.

Spark's custom stateful operators send all of a key's rows in a batch to one task, and its
aggregations support only one watermark. Jobs that need more store their state as tables instead,
so each batch is an ordinary query plan that can split hot keys like any batch job.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.sources.folders import (
    Commit,
    CommitLog,
    Folder,
    read_parquet,
    save_parquet,
)
from fleetgauge.streaming.runner import Batch, Job

_MANIFEST_FILE = "_manifest.json"
# Superseded state is retained for this many batches, as readers may still be using it.
STATES_KEPT = 20
# The results of this many batches are compacted into one folder, then this many of those folders, and so
# on, as long as a compaction writes at most COMPACTION_BYTES. This lets few folders cover a long history.
MERGE_FAN = 16
COMPACTION_BYTES = 2**30
_TARGET_FILE_BYTES = 2**27


class CorruptStateError(RuntimeError):
    """Raised when the saved state is incomplete or doesn't match the checkpoint and settings."""


@dataclass
class LedgerEntry:
    """The tables written by one batch, and its optional eviction ``horizon`` in epoch microseconds."""

    spark: SparkSession
    folder: Folder
    schemas: dict[str, StructType] = field(default_factory=dict)
    horizon: int | None = None

    def read(self, table: str) -> DataFrame:
        return read_parquet(
            self.spark, [self.folder / f"table={table}"], self.schemas[table]
        )

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a table and return a DataFrame that reads it back."""
        self.schemas[table] = rows.schema
        return save_parquet(rows, self.folder / f"table={table}")

    def route(self, rows: DataFrame, **tables: Column) -> None:
        """Write each row to every table whose condition it matches, in a single pass."""
        target_tables = array(
            *[when(condition, name) for name, condition in tables.items()]
        )
        routed = rows.withColumn("table", explode(target_tables)).filter(
            col("table").isNotNull()
        )
        routed.write.mode("append").partitionBy("table").parquet(self.folder.path)
        for name in tables:
            self.folder.make(f"table={name}")
            self.schemas[name] = rows.schema


class Ledger:
    """Stores one entry per batch, committed atomically to keep results and state consistent.

    ``state_tables`` are read from the latest entry only. All other tables accumulate across entries.
    ``layout`` describes the settings that the state depends on, so it must not change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_tables: tuple[str, ...] = (),
        layout: str = "",
    ):
        self.spark = spark
        self._root = CommitLog(spark, path)
        self._state_tables = state_tables
        self._layout = layout

    def has(self, batch: Batch) -> bool:
        return self._root.has(Commit(batch.number, batch.job_id).name)

    def batch_count(self) -> int:
        latest_commit = self._root.latest()
        return latest_commit.number + 1 if latest_commit else 0

    def entry_of(self, batch: Batch) -> LedgerEntry:
        return self._open(Commit(batch.number, batch.job_id))

    def entry_before(self, batch: Batch) -> LedgerEntry | None:
        """Return the previous batch's entry. Raise if it is corrupt, as totals would otherwise silently reset."""
        if batch.number > 0:
            return self._open(Commit(batch.number - 1, batch.job_id))
        if self._root.latest():
            raise CorruptStateError(
                f"{self._root.path} holds state, but the position that goes with it is gone"
            )
        return None

    @contextmanager
    def writing(self, batch: Batch) -> Iterator[LedgerEntry]:
        commit = Commit(batch.number, batch.job_id)
        self._merge_results_before(commit)
        with self._root.publishing(commit) as staging_folder:
            entry = LedgerEntry(self.spark, staging_folder)
            yield entry
            manifest = {
                "schemas": {
                    name: schema.jsonValue() for name, schema in entry.schemas.items()
                },
                "horizon": entry.horizon,
                "layout": self._layout,
                "state_files": self._state_files(staging_folder),
            }
            staging_folder.write_text(_MANIFEST_FILE, json.dumps(manifest))
        expired_commit = Commit(batch.number - STATES_KEPT, batch.job_id)
        for table in self._state_tables:
            self._root.remove_if_own(f"{expired_commit.name}/table={table}")

    def read(
        self, schema: StructType | str, *tables: str, batches: int | None = None
    ) -> DataFrame:
        """Return the union of ``tables`` as of the latest batch, or as of the first ``batches`` batches."""
        latest_commit, folders = self._root.latest(), []
        if latest_commit and batches != 0:
            as_of_commit = Commit(
                latest_commit.number if batches is None else batches - 1,
                latest_commit.label,
            )
            for table in tables:
                parts = (
                    [as_of_commit.name]
                    if table in self._state_tables
                    else self._parts(as_of_commit.label, 0, as_of_commit.number + 1)
                )
                folders += filter(
                    self._root.has, [f"{part}/table={table}" for part in parts]
                )
        return read_parquet(self.spark, [self._root / name for name in folders], schema)

    def _parts(self, job_id: str, first: int, stop: int) -> list[str]:
        """Return the fewest folders that cover the results of the batches in ``[first, stop)``."""
        parts = []
        while first < stop:
            span = 1
            while first % (span * MERGE_FAN) == 0 and first + span * MERGE_FAN <= stop:
                span *= MERGE_FAN
            while span > 1 and not self._root.has(_compacted_folder_name(first, span)):
                span //= MERGE_FAN
            parts.append(
                _compacted_folder_name(first, span)
                if span > 1
                else Commit(first, job_id).name
            )
            first += span
        return parts

    def _merge_results_before(self, commit: Commit) -> None:
        """Compact earlier results at the start of a batch, so an interrupted compaction is retried with it."""
        span = MERGE_FAN
        while commit.number and commit.number % span == 0:
            parts = self._parts(commit.label, commit.number - span, commit.number)
            if len(parts) == MERGE_FAN:
                self._merge(parts, _compacted_folder_name(commit.number - span, span))
            span *= MERGE_FAN

    def _merge(self, parts: list[str], name: str) -> None:
        sizes_by_table: dict[str, dict[str, int]] = {}
        for folder in self._root.glob(f"{{{','.join(parts)}}}/table=*"):
            if (table := folder.partition("/table=")[2]) not in self._state_tables:
                sizes_by_table.setdefault(table, {})[self._root / folder] = (
                    self._root.size(folder)
                )
        if (
            sum(sum(path_sizes.values()) for path_sizes in sizes_by_table.values())
            > COMPACTION_BYTES
        ):
            return
        with self._root.drafting(name) as staging_folder:
            for table, path_sizes in sizes_by_table.items():
                if total_bytes := sum(path_sizes.values()):
                    rows = self.spark.read.parquet(*path_sizes).coalesce(
                        1 + total_bytes // _TARGET_FILE_BYTES
                    )
                    rows.write.parquet(staging_folder / f"table={table}")

    def _open(self, commit: Commit) -> LedgerEntry:
        folder = Folder(self.spark, self._root / commit.name)
        if not folder.has(_MANIFEST_FILE):
            raise CorruptStateError(
                f"the state of batch {commit.number} is missing from {self._root.path}"
            )
        manifest = json.loads(folder.read_text(_MANIFEST_FILE))
        if self._state_files(folder) != manifest["state_files"]:
            raise CorruptStateError(
                f"the files in {folder.path} are not those that were saved"
            )
        if manifest["layout"] != self._layout:
            raise CorruptStateError(
                f"the state was saved for {manifest['layout']}, not {self._layout}"
            )
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in manifest["schemas"].items()
        }
        return LedgerEntry(self.spark, folder, schemas, manifest["horizon"])

    def _state_files(self, folder: Folder) -> list[str]:
        return [
            name
            for table in self._state_tables
            for name in folder.glob(f"table={table}/part-*")
        ]


class LedgerJob(ABC):
    """A streaming job that writes one ledger entry per batch and skips batches that are already committed."""

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        state_tables: tuple[str, ...] = (),
        layout: str = "",
    ):
        self.spark = spark
        self.job = job
        self.ledger = Ledger(spark, job.folder("ledger"), state_tables, layout)

    def start(self, stream: DataFrame) -> StreamingQuery:
        return self.job.for_each_batch(stream, self.process)

    def process(self, batch: Batch) -> None:
        if not self.ledger.has(batch):
            previous = self.ledger.entry_before(batch)
            with self.ledger.writing(batch) as entry:
                self._apply(batch, previous, entry)

    @abstractmethod
    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        """Write the batch's results and state. An exception stops the job before the checkpoint is committed."""


def _compacted_folder_name(first: int, span: int) -> str:
    return f"merged-{first}-{first + span - 1}"
