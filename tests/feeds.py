"""Test helpers for feeding micro-batches to streaming jobs and injecting write failures."""

import time
from pathlib import Path

import pyarrow.parquet as pq

from fleetgauge import schemas
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.tables import stream_parquet
from tests.support import make_arrow_table


class FileStreamSource:
    """File-based streaming source for tests. Each added file becomes one micro-batch."""

    def __init__(self, spark, folder: Path, schema: str = schemas.RECORD_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def add(self, rows) -> None:
        staging_path = self.folder / "_incoming"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{time.monotonic_ns()}.parquet")

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )

    def run(self, job, *batches) -> None:
        """Restart the job for each batch, or run it once if no batches are given."""
        for rows in batches or [None]:
            if rows is not None:
                self.add(rows)
            job.start(self.stream()).awaitTermination()


def make_time_skewed_batches(records: list[tuple]) -> list[list[tuple]]:
    """Split records into three offset-ordered batches, with one partition far ahead and one arriving last."""
    split_fractions = {0: (0.3, 0.6), 1: (0.31, 0.62), 2: (0.9, 0.9), 7: (0, 0)}
    batches = [[], [], []]
    for partition, fractions in split_fractions.items():
        rows = sorted(record for record in records if record[0] == partition)
        for i, record in enumerate(rows):
            batches[sum(i >= fraction * len(rows) for fraction in fractions)].append(
                record
            )
    return batches


def fail_rename_once(monkeypatch, folder_name: str) -> None:
    original_rename = Folder.rename
    pending_failures = [OSError("made-up failure")]

    def rename_or_fail(folder, name, new_name):
        if folder.path.endswith(folder_name) and pending_failures:
            raise pending_failures.pop()
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_or_fail)
