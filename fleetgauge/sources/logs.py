"""Keyed record logs backed by a Kafka topic or by a Parquet folder that emulates one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    try_add,
    unix_micros,
    when,
    xxhash64,
)

from fleetgauge import schemas
from fleetgauge.sources.folders import CommitLog, Folder, create_empty_df, read_parquet
from fleetgauge.sources.tables import stream_parquet

KAFKA_FORMAT = "kafka"
KAFKA_PREFIX = "kafka:"

_OFFSETS_PER_COMMIT = 2**32
_NEXT_OFFSET_FILE = "_next_offset"


@dataclass(frozen=True)
class FolderLog:
    """A folder-backed log. Partitions are only a column value, so a high partition count is cheap."""

    spark: SparkSession
    path: str
    partitions: int = 4096

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).has("."):
            return create_empty_df(self.spark, schemas.RECORD_SCHEMA)
        return (
            self.spark.read.schema(schemas.RECORD_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream the log from the consumer's checkpoint, or from the earliest record if there is none."""
        # The consumer may start before the producer has created the folder.
        Folder(self.spark, self.path).make(".")
        return stream_parquet(self.spark, self.path, schemas.RECORD_SCHEMA)

    def written_as(self, label: str) -> DataFrame:
        """Read the records committed with ``label``."""
        commit = CommitLog(self.spark, self.path).with_label(label)
        return read_parquet(
            self.spark,
            [f"{self.path}/{commit.name}"] if commit else [],
            schemas.RECORD_SCHEMA,
        )

    def append(self, messages: DataFrame, label: str, order: str | None = None) -> None:
        """Append rows of ``record_key``, ``record_time`` and ``payload``. Idempotent per ``label``.

        Records are hash-partitioned by key, and offsets increase across appends. Within an append,
        offsets follow ``order``, a unique numeric column, or ``record_time`` if it is omitted.
        """
        commit_log = CommitLog(self.spark, self.path)
        if commit_log.with_label(label):
            return
        start_offset = _read_next_offset(commit_log)
        partition = pmod(xxhash64("record_key"), lit(self.partitions)).cast("int")
        partitioned_df = messages.withColumn("record_partition", partition)
        if order:
            shift = (
                0
                if start_offset is None
                else max(start_offset - (messages.agg(F.min(order)).first()[0] or 0), 0)
            )
            self.add_records(
                partitioned_df.withColumn(
                    "record_offset", col(order).cast("long") + shift
                ),
                label,
            )
            return
        row_num = row_number().over(
            Window.partitionBy("record_partition").orderBy("record_time", "record_key")
        )
        records = partitioned_df.withColumn(
            "record_offset", row_num.cast("long") + (start_offset or 0)
        )
        with commit_log.publishing(commit_log.next_commit(label)) as staging:
            records.select(*schemas.RECORD_COLUMNS).write.mode("append").parquet(
                staging.path
            )
            staging.write_text(
                _NEXT_OFFSET_FILE, str((start_offset or 0) + _OFFSETS_PER_COMMIT)
            )

    def add_records(self, records: DataFrame, label: str) -> None:
        """Append records that already have a partition and offset. Idempotent per ``label``.

        Files are range-partitioned and timestamped in offset order, so rate-limited readers preserve that order.
        """
        commit_log = CommitLog(self.spark, self.path)
        if commit_log.with_label(label):
            return
        with commit_log.publishing(commit_log.next_commit(label)) as staging:
            by_offset = records.select(*schemas.RECORD_COLUMNS).repartitionByRange(
                "record_offset", "record_partition"
            )
            by_offset.write.mode("append").parquet(staging.path)
            staging.stamp_in_order("part-*")
            next_offset = greatest(
                try_add(F.max("record_offset"), lit(1)),
                lit(_read_next_offset(commit_log) or 0),
            )
            written_df = read_parquet(
                self.spark, [staging / "part-*"], schemas.RECORD_SCHEMA
            )
            staging.write_text(
                _NEXT_OFFSET_FILE, str(written_df.agg(next_offset).first()[0])
            )


def _read_next_offset(commit_log: CommitLog) -> int | None:
    latest = commit_log.latest()
    return (
        int(commit_log.read_text(f"{latest.name}/{_NEXT_OFFSET_FILE}"))
        if latest
        else None
    )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    spark: SparkSession
    bootstrap_servers: str
    topic: str
    records_per_batch: int | None = None

    def read(self) -> DataFrame:
        return _from_kafka_rows(
            self.spark.read.format(KAFKA_FORMAT).options(**self._read_options()).load()
        )

    def stream(self) -> DataFrame:
        """Stream the topic from the consumer's checkpoint, or from the earliest offsets if there is none."""
        return _from_kafka_rows(
            self.spark.readStream.format(KAFKA_FORMAT)
            .options(**self._read_options())
            .load()
        )

    def append(self, messages: DataFrame, label: str, order: str | None = None) -> None:
        """Produce rows of ``record_key``, ``record_time`` and ``payload`` with at-least-once delivery.

        The broker assigns offsets and timestamps. ``label`` and the value of ``order`` are sent as
        headers so consumers can detect replayed batches and recover the send order. Kafka only
        preserves order per producer, so a single task sends each key's records in order.
        """
        writer = (
            _to_kafka_rows(messages, label, order)
            .write.format(KAFKA_FORMAT)
            .mode("append")
        )
        writer.options(
            topic=self.topic, **{"kafka.bootstrap.servers": self.bootstrap_servers}
        ).save()

    def _read_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.records_per_batch)}
            if self.records_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **rate_limit,
        }


RecordLog = FolderLog | KafkaLog


def open_log(
    spark: SparkSession,
    location: str,
    bootstrap_servers: str,
    records_per_batch: int | None = None,
) -> RecordLog:
    """Open ``location``, either ``kafka:TOPIC`` or a folder path. Folder logs limit batches by bytes, not records."""
    if location.startswith(KAFKA_PREFIX):
        return KafkaLog(
            spark,
            bootstrap_servers,
            location.removeprefix(KAFKA_PREFIX),
            records_per_batch,
        )
    return FolderLog(spark, location)


def _to_kafka_rows(
    messages: DataFrame, label: str, order: str | None = None
) -> DataFrame:
    """Convert messages to Kafka sink rows. The sink can't set timestamps, so ``record_time`` goes in a header."""
    headers = {"record_time": unix_micros("record_time"), "batch": lit(label)}
    if order:
        headers["order"] = col(order)
    header_structs = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in headers.items()
    ]
    sort_key = col(order or "record_time")
    by_key = messages.repartition(
        "record_key", when(col("record_key").isNull(), sort_key)
    )
    return by_key.sortWithinPartitions(sort_key).select(
        col("record_key").alias("key"),
        col("payload").alias("value"),
        array(*header_structs).alias("headers"),
    )


def _from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, preferring the ``record_time`` header over the broker timestamp."""
    time_header = get(
        F.filter("headers", lambda header: header["key"] == "record_time"), 0
    )["value"]
    return df.select(
        col("partition").alias("record_partition"),
        col("offset").alias("record_offset"),
        coalesce(
            timestamp_micros(time_header.cast("string").try_cast("long")), "timestamp"
        ).alias("record_time"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
    )
