"""Streaming jobs that write summaries to the point store, a remote database or a status table."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from fleetgauge import schemas
from fleetgauge.config import FLUSH_POINTS
from fleetgauge.functions.levels import BREACH, NORMAL
from fleetgauge.operators.decoding import decode_points, valid_points, rejected_records
from fleetgauge.operators.line_files import to_lines
from fleetgauge.operators.points import latest_points
from fleetgauge.operators.shaping import repartition_if_few_splits
from fleetgauge.sources.point_store import PointStore
from fleetgauge.sources.remote import RECEIPT_SCHEMA, Sender, send_lines
from fleetgauge.sources.workspace import cached
from fleetgauge.streaming.ledger import LedgerEntry, LedgerJob
from fleetgauge.streaming.runner import Batch, Job

_STATUS_SCHEMA = (
    "host string, point_time timestamp, status string, avg_value double, sample_count bigint, "
    "last_breach_time timestamp"
)


class SummaryJob(LedgerJob):
    """Base job that decodes summaries into points and quarantines records that aren't valid JSON."""

    STATE_TABLES: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, job: Job):
        super().__init__(spark, job, self.STATE_TABLES)

    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        decoded_df = decode_points(
            repartition_if_few_splits(batch.rows, *schemas.POSITION_COLUMNS)
        )
        with cached(decoded_df):
            entry.save("skipped", rejected_records(decoded_df))
            write_order = array(col("record_partition").cast("long"), "record_offset")
            self._store(
                valid_points(decoded_df).withColumn("write_order", write_order),
                batch,
                previous,
                entry,
            )
            self._report(batch, entry, decoded_df)

    def _report(self, batch: Batch, entry: LedgerEntry, records: DataFrame) -> None:
        batch.report(
            records=records.count, rejected=lambda: entry.read("skipped").count()
        )

    def skipped(self) -> DataFrame:
        """Return all rejected records with their partition, offset, payload and ``reason``."""
        return self.ledger.read(f"{schemas.RECORD_SCHEMA}, reason string", "skipped")

    @abstractmethod
    def _store(
        self,
        points: DataFrame,
        batch: Batch,
        previous: LedgerEntry | None,
        entry: LedgerEntry,
    ) -> None:
        """Write the batch's points. An exception stops the job before its offsets are committed."""


class PointStoreJob(SummaryJob):
    """Appends each micro-batch to a point store with exactly-once semantics.

    On a live stream, the intended trigger interval is ``FLUSH_SECONDS``. Each batch writes all
    available data, and starts immediately after the previous one if there is a backlog.
    """

    def __init__(self, spark: SparkSession, job: Job, store: PointStore):
        super().__init__(spark, job)
        self.store = store

    def _store(
        self,
        points: DataFrame,
        batch: Batch,
        previous: LedgerEntry | None,
        entry: LedgerEntry,
    ) -> None:
        self.store.write(points, batch.label)


class PointDeliveryJob(SummaryJob):
    """Sends each batch to a remote database with at-least-once delivery, up to ``max_points`` per request."""

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        send: Sender,
        max_points: int = FLUSH_POINTS,
        keep_bodies: bool = False,
    ):
        super().__init__(spark, job)
        self.send = send
        self.max_points = max_points
        self.keep_bodies = keep_bodies

    def receipts(self) -> DataFrame:
        """Return one row per accepted request. ``body`` is null unless ``keep_bodies`` is set."""
        return self.ledger.read(f"batch_number bigint, {RECEIPT_SCHEMA}", "receipts")

    def _store(
        self,
        points: DataFrame,
        batch: Batch,
        previous: LedgerEntry | None,
        entry: LedgerEntry,
    ) -> None:
        # Requests run in parallel, so deduplicate to the latest version of each point before sending.
        receipts_df = send_lines(
            to_lines(latest_points(points)), self.send, self.max_points
        )
        batch_receipts_df = receipts_df.withColumn(
            "batch_number", lit(batch.number).cast("long")
        )
        entry.save(
            "receipts",
            batch_receipts_df if self.keep_bodies else batch_receipts_df.drop("body"),
        )


class LatestStatus(SummaryJob):
    """Maintains one row per host with its latest summary and last breach time."""

    STATE_TABLES = ("hosts",)

    def hosts(self) -> DataFrame:
        return self.ledger.read(_STATUS_SCHEMA, "hosts")

    def _store(
        self,
        points: DataFrame,
        batch: Batch,
        previous: LedgerEntry | None,
        entry: LedgerEntry,
    ) -> None:
        order_columns = [
            "point_time",
            "write_order",
            "status",
            "avg_value",
            "sample_count",
        ]
        status_df = points.filter(
            (col("host") != "") & col("status").isin(BREACH, NORMAL)
        ).select(
            "host",
            *order_columns,
            when(col("status") == BREACH, col("point_time")).alias("last_breach_time"),
        )
        if previous:
            status_df = status_df.unionByName(previous.read("hosts"))
        latest_df = status_df.groupBy("host").agg(
            F.max(struct(*order_columns)).alias("newest"),
            F.max("last_breach_time").alias("last_breach_time"),
        )
        entry.save("hosts", latest_df.select("host", "newest.*", "last_breach_time"))
