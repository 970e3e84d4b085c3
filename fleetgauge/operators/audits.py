"""Data quality audits of the record logs and their producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import bucket_start, floor_div
from fleetgauge.functions.messages import record_digest
from fleetgauge.operators.decoding import MALFORMED, decode_samples
from fleetgauge.operators.lateness import is_closed, with_stream_time
from fleetgauge.operators.ordered import (
    MergeableAggregate,
    repartition_by_block,
    offset_block_id,
    block_span_id,
    with_running_totals,
)
from fleetgauge.operators.percentiles import compute_exact_percentiles
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.sources.workspace import staged


def sender_quality(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw records per key by ingestion outcome, along with duplicates and host/key mismatches."""
    is_valid = col("reason").isNull()
    decoded = decode_samples(records).select(
        *POSITION_COLUMNS,
        "record_time",
        "record_key",
        "metric_name",
        "reason",
        (col("host") != col("record_key")).alias("names_other_host"),
        record_digest().alias("digest"),
    )
    stream_time_df = with_stream_time(
        decoded, rules, time=when(is_valid, col("record_time"))
    )
    is_accepted = is_valid & ~is_closed(rules)
    outcomes = {
        "record_count": lit(True),
        "accepted_count": is_accepted,
        "late_count": is_valid & is_closed(rules),
        "malformed_count": col("reason") == MALFORMED,
        "invalid_count": col("reason") != MALFORMED,
    }
    per_metric = stream_time_df.groupBy("record_key", "metric_name").agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()],
        count_if(is_accepted & col("names_other_host")).alias("other_host_count"),
        (count("*") - count_distinct("digest")).alias("resent_count"),
    )
    return per_metric.groupBy("record_key").agg(
        *[
            F.sum(name).alias(name)
            for name in (*outcomes, "resent_count", "other_host_count")
        ],
        count_if(per_metric["accepted_count"] > 0).alias("metric_names"),
    )


def offset_audit(
    records: DataFrame, keys: tuple[str, ...] = ("record_partition",)
) -> DataFrame:
    """Report each partition's offset range, offset gaps, out-of-order count and maximum timestamp lag."""
    positions = records.select(
        *keys, "record_offset", "record_time", offset_block_id().alias("block")
    )
    blocks = repartition_by_block(positions, [*keys, "block"])
    max_time_agg = {"newest": MergeableAggregate.max("record_time")}
    with_max_time = with_running_totals(
        blocks, keys, ["block"], ["record_offset"], max_time_agg, in_spans=True
    )

    lag_micros = unix_micros("newest") - unix_micros("record_time")
    offset_bounds = dict.fromkeys(["first_offset", "last_offset"], col("record_offset"))
    counts = {
        "record_count": lit(1),
        "hole_count": lit(0),
        "out_of_order_count": (lag_micros > 0).cast("int"),
    }
    ranges = with_max_time.withColumns(
        {**offset_bounds, **counts, "lag": lag_micros, "span": block_span_id("block")}
    )
    for level_keys in (["span", "block"], ["span"], []):
        ranges = _merge_offset_ranges(ranges, [*keys, *level_keys])
    return ranges.select(
        *keys,
        "record_count",
        *offset_bounds,
        "hole_count",
        (col("last_offset") - col("first_offset") - (col("record_count") - 1)).alias(
            "missing_offsets"
        ),
        "out_of_order_count",
        floor_div(col("lag"), 1000).alias("max_lag_ms"),
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's offset ranges into one, adding the gaps between them to ``hole_count``."""
    previous_offset = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    flagged = ranges.withColumn(
        "follows_hole", previous_offset + 1 < col("first_offset")
    )
    return flagged.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("hole_count") + count_if("follows_hole")).alias("hole_count"),
        F.sum("out_of_order_count").alias("out_of_order_count"),
        F.max("lag").alias("lag"),
    )


def clock_skew(valid_records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report each host's clock skew (payload timestamp minus record time) in milliseconds.

    ``moved_count`` counts the samples whose payload timestamp falls in a different window.
    """
    payload_millis = col("payload_ts")
    record_millis = unix_millis("record_time")
    window_start_millis = unix_millis(bucket_start("record_time", rules.window_seconds))
    skews = valid_records.filter(payload_millis.isNotNull()).select(
        "host",
        coalesce(
            try_subtract(payload_millis, record_millis),
            payload_millis.cast("double") - record_millis,
        ).alias("skew"),
        (
            ~payload_millis.between(
                window_start_millis,
                window_start_millis + (rules.window_seconds * 1000 - 1),
            )
        )
        .cast("int")
        .alias("moved"),
    )
    # The median takes multiple passes, so stage the input to parse the JSON only once.
    report = compute_exact_percentiles(
        staged(skews, "clock-skews"),
        ["host"],
        "skew",
        {"median_skew_ms": 50},
        {
            "min_skew_ms": MergeableAggregate.min("skew"),
            "max_skew_ms": MergeableAggregate.max("skew"),
            "moved_count": MergeableAggregate.sum("moved"),
        },
    )
    return report.select(
        "host",
        col("sample_count").alias("record_count"),
        "min_skew_ms",
        "median_skew_ms",
        "max_skew_ms",
        "moved_count",
    )
