"""Helpers for starting a streaming job with a processing-time or available-now trigger."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.sources.folders import CommitLog

_log = logging.getLogger(__name__)

# Applied to each job unless already set in the session.
_STREAM_DEFAULTS = {
    # A batch is cached only briefly, and compressing it costs nearly as much as decoding it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class Batch:
    """One micro-batch. After a failure it is retried with the same rows and label."""

    rows: DataFrame
    number: int
    job_id: str

    @property
    def label(self) -> str:
        return f"{self.job_id}.{self.number}"

    def report(self, **counters: Callable[[], int]) -> None:
        """Log the batch's row counts. The counters are evaluated only if INFO logging is enabled."""
        if _log.isEnabledFor(logging.INFO):
            _log.info(
                "Batch %d: %s",
                self.number,
                ", ".join(f"{counter()} {name}" for name, counter in counters.items()),
            )


@dataclass(frozen=True)
class Job:
    """A job's checkpoint and state location, and its trigger settings.

    Without ``trigger_seconds`` the job processes all available input and then stops. With
    ``first_batch`` it reuses its state for a different source, whose batches are numbered from that value.
    """

    path: str
    trigger_seconds: float | None = None
    first_batch: int | None = None

    def folder(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[Batch], None], mode: str = "append"
    ) -> StreamingQuery:
        """Start the job. Each batch is checkpointed after ``handler`` returns; an exception stops the job."""
        job_id = self._identity(stream.sparkSession)

        def process_batch(rows: DataFrame, batch_number: int) -> None:
            start_time = time.monotonic()
            batch_number = batch_number + (self.first_batch or 0)
            handler(Batch(rows, batch_number, job_id))
            _log.info(
                "Batch %d of %s took %.1f seconds",
                batch_number,
                self.path,
                time.monotonic() - start_time,
            )

        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start the job, appending each row exactly once to a Parquet folder usable as a streaming source."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        # A query copies the session config when it starts.
        defaults = {
            **_STREAM_DEFAULTS,
            "spark.sql.shuffle.partitions": str(_default_partitions(spark)),
        }
        checkpoint_folder = (
            "position"
            if self.first_batch is None
            else f"position/from-{self.first_batch}"
        )
        with _temporary_conf_defaults(spark, defaults):
            return writer.option(
                "checkpointLocation", self.folder(checkpoint_folder)
            ).start()

    def _identity(self, spark: SparkSession) -> str:
        """Get or create a job ID tied to the checkpoint, since batch numbers reset when it is deleted."""
        id_log = CommitLog(spark, self.folder("position/identity"))
        if not id_log.commits():
            id_log.make(id_log.next_commit(uuid.uuid4().hex[:16]).name)
        return id_log.commits()[0].label


def _default_partitions(spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    return (
        cores if spark.sparkContext.master.startswith("local") else max(2 * cores, 200)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
