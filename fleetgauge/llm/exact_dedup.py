"""Exact document deduplication, ignoring whitespace.

Each partition counts its text fingerprints in quotient filters, one per shard of the fingerprint
range, and the filters are then merged by shard. Only rows whose fingerprint occurs more than once
are compared byte for byte, so a fingerprint collision costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from fleetgauge.llm import quotient_filter
from fleetgauge.llm.arrays import run_starts
from fleetgauge.llm.joins import (
    is_broadcastable,
    join_salted,
    salted,
    split_by_ids,
    aggregate_salted,
)
from fleetgauge.llm.quotient_filter import QuotientFilter
from fleetgauge.llm.words import SPACE_PATTERN, text_or_empty
from fleetgauge.operators.skew import find_hot_groups
from fleetgauge.sources.workspace import staged

FINGERPRINT_BITS = 60
# Approximate maximum rows per shard, and the number of batches after which a partition starts new filters.
SHARD_ROWS = 2**20
BATCHES_PER_FILTER = 256


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select one row to keep per group.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without whitespace). The longest original text is kept, with ties
    broken by smallest id, nulls last. If rows still tie, as duplicate rows do, exactly one is kept.

    Null text is treated as empty, so it matches every blank text. Other columns are ignored, and
    empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    digests = _digests(docs)
    candidate_ids = _find_candidate_ids(digests, fingerprint_bits)
    _, unique_digests = split_by_ids(digests, candidate_ids)
    verified = _group_by_content(split_by_ids(docs, candidate_ids)[0])
    digest = sha2("content", 256).alias("text_sha256")
    grouped = verified.select("row.doc_id", "keep_id", "group_size", "kept", digest)
    return grouped.union(
        unique_digests.select(
            "doc_id", "doc_id", lit(1), lit(True), lower(F.hex("digest"))
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all input columns."""
    candidates, unique_docs = split_by_ids(
        docs, _find_candidate_ids(_digests(docs), fingerprint_bits)
    )
    return unique_docs.union(
        _group_by_content(candidates).filter("kept").select("row.*")
    )


def _normalized_content() -> Column:
    return regexp_replace(text_or_empty(), SPACE_PATTERN, "").cast("binary")


def _digests(docs: DataFrame) -> DataFrame:
    return staged(
        docs.select("doc_id", unhex(sha2(_normalized_content(), 256)).alias("digest")),
        "digests",
    )


def _find_candidate_ids(digests: DataFrame, bits: int) -> DataFrame:
    """Return the ids of the rows whose fingerprint occurs more than once."""
    if not 1 <= bits <= FINGERPRINT_BITS:
        raise ValueError(f"a fingerprint has between 1 and {FINGERPRINT_BITS} bits")
    digest_prefix = conv(
        substring(F.hex("digest"), 1, FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    fingerprints = digests.select(
        "doc_id",
        shiftright(digest_prefix, FINGERPRINT_BITS - bits).alias("fingerprint"),
    )
    num_shards = max(
        digests.count() // SHARD_ROWS,
        digests.sparkSession.sparkContext.defaultParallelism,
    )
    repeated = _find_repeated_fingerprints(
        fingerprints.select("fingerprint"), max(bits - num_shards.bit_length(), 1)
    )
    if is_broadcastable(repeated):
        candidates = fingerprints.join(broadcast(repeated), "fingerprint")
    else:
        hot_keys = find_hot_groups(repeated, ["fingerprint"], weight="count")
        candidates = (
            hot_keys.join(fingerprints, repeated)
            if hot_keys
            else fingerprints.join(repeated, "fingerprint")
        )
    return staged(candidates.select("doc_id").distinct(), "suspects")


def _find_repeated_fingerprints(df: DataFrame, stored_bits: int) -> DataFrame:
    """Return the fingerprints that occur more than once, each with its ``count``.

    The filters store a fingerprint's low ``stored_bits`` bits, and the remaining high bits are its shard id.
    """

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while arrays := [
            batch["fingerprint"].to_numpy()
            for batch in islice(batches, BATCHES_PER_FILTER)
        ]:
            fingerprints, counts = np.unique(np.concatenate(arrays), return_counts=True)
            shards, low_bits = np.divmod(fingerprints, 2**stored_bits)
            starts = np.flatnonzero(run_starts(shards))
            by_shard = zip(
                shards[starts].tolist(),
                np.split(low_bits, starts[1:]),
                np.split(counts, starts[1:]),
            )
            rows = [
                {"shard": shard, **asdict(QuotientFilter.of(*data, stored_bits))}
                for shard, *data in by_shard
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def merge(filters: pa.Table) -> pa.Table:
        partial_filters = [
            QuotientFilter(**fields)
            for fields in filters.drop_columns("shard").to_pylist()
        ]
        low_bits, counts = QuotientFilter.merged(partial_filters).entries()
        fingerprints = filters["shard"][0].as_py() << stored_bits | low_bits
        return pa.table({"fingerprint": fingerprints, "count": counts}).filter(
            counts > 1
        )

    filters = df.mapInArrow(build_filters, f"shard long, {quotient_filter.SCHEMA}")
    return staged(
        filters.groupBy("shard").applyInArrow(merge, "fingerprint long, count long"),
        "repeated-fingerprints",
    )


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Group rows by their normalized bytes. Rows are materialized first so the ``serial`` tie-breaker is stable."""
    numbered = candidates.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial")
    )
    materialized = staged(numbered, "copies")
    doc_id = col("row.doc_id")
    sort_key = struct(
        -length(text_or_empty()), doc_id.isNull(), doc_id.alias("doc_id"), "serial"
    )
    rows = salted(materialized.withColumn("text", col("row.text")), "serial")
    rows = rows.select(
        "row",
        "_salt",
        _normalized_content().alias("content"),
        sort_key.alias("precedence"),
    )
    groups = aggregate_salted(
        rows,
        ["content"],
        F.min("precedence").alias("keeper"),
        count("*").alias("group_size"),
    )
    dedup_cols = {
        "keep_id": col("keeper.doc_id"),
        "kept": col("precedence.serial") == col("keeper.serial"),
    }
    return join_salted(rows, groups, ["content"]).withColumns(dedup_cols)
