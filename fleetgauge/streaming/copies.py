"""Deduplicate records that a producer delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from fleetgauge.functions.clock import (
    HOUR,
    bucket_number,
    bucket_start_from_number,
    utc_date,
)
from fleetgauge.functions.messages import record_digest
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.dated_table import DatePartitionedTable
from fleetgauge.sources.logs import FolderLog
from fleetgauge.streaming.ledger import LedgerEntry, LedgerJob
from fleetgauge.streaming.runner import Batch, Job

# A batch with more distinct hours than this falls back to a full scan of the digest table.
MAX_LISTED_HOURS = 1_000
BATCHES_PER_COMPACTION = 120

_DIGEST_SCHEMA = "hour_start timestamp, hour bigint, digest binary, batch bigint"
# Null and pre-1970 timestamps are clamped to hour 0; those after this hour (in the year 9955) are clamped to it.
_MAX_EPOCH_HOUR = 70_000_000


class DeduplicationJob(LedgerJob):
    """Deduplicates records by key, time and payload, appending the first occurrence to the output log.

    Digests are retained indefinitely, so duplicates are detected however late they arrive. Duplicates
    have the same timestamp, so a batch only needs the digests for the event-time hours it contains.
    """

    def __init__(self, spark: SparkSession, job: Job, cleaned: FolderLog):
        super().__init__(spark, job, ("originals",))
        self.cleaned = cleaned
        self._digests = DatePartitionedTable(
            spark, job.folder("digests"), _DIGEST_SCHEMA, "hour_start"
        )

    def _apply(
        self, batch: Batch, previous: LedgerEntry | None, entry: LedgerEntry
    ) -> None:
        hour = least(
            greatest(bucket_number("record_time", HOUR), lit(0)), lit(_MAX_EPOCH_HOUR)
        )
        records = batch.rows.withColumns(
            {
                "hour": hour,
                "hour_start": bucket_start_from_number(hour, HOUR),
                "digest": record_digest(),
            }
        )
        first_seen = records.groupBy("hour_start", "hour", "digest").agg(
            F.min(struct(*POSITION_COLUMNS)).alias("first")
        )
        if previous:
            # Only compare against earlier batches: a replayed batch may already have written its own digests.
            prior_digests = self._digests_for(records).filter(
                col("batch") < batch.number
            )
            first_seen = first_seen.join(prior_digests, "digest", "left_anti")
        originals = entry.save("originals", first_seen)
        join_keys = list(POSITION_COLUMNS)
        duplicates = entry.save(
            "copies",
            records.select(join_keys).join(
                originals.select("first.*"), join_keys, "left_anti"
            ),
        )
        self.cleaned.add_records(
            batch.rows.join(duplicates, join_keys, "left_anti"), batch.label
        )
        self._digests.add(
            originals.drop("first").withColumn("batch", lit(batch.number).cast("long")),
            batch.label,
        )
        self._digests.merge_additions(BATCHES_PER_COMPACTION, lambda digests: digests)
        batch.report(copies=duplicates.count)

    def _digests_for(self, records: DataFrame) -> DataFrame:
        date_by_hour = dict(
            records.select("hour", utc_date("hour_start"))
            .distinct()
            .take(MAX_LISTED_HOURS + 1)
        )
        if len(date_by_hour) > MAX_LISTED_HOURS:
            return self._digests.read()
        return self._digests.read(set(date_by_hour.values())).filter(
            col("hour").isin(list(date_by_hour))
        )
