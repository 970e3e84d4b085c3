"""Detect schema drift that lenient decoding would hide: fields that producers add, drop or retype."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    posexplode,
    transform,
    when,
)

from fleetgauge.functions.json_fields import (
    JsonLayout,
    field_types,
    payload_shape,
    typed_field,
)
from fleetgauge.operators.shaping import compute_once
from fleetgauge.sources.workspace import checkpoint_reliably

MISSING = "missing"


def profile_fields(logs: Mapping[str, tuple[DataFrame, JsonLayout]]) -> DataFrame:
    """Compute the record count, distinct key count and time range per log, top-level field and JSON type.

    ``logs`` maps each log name to its records and the layout its consumers expect. Only payloads that
    are a single strict JSON object are counted. An expected field absent from a record gets the type
    ``missing``, so ``record_share`` sums to 1 for each expected field.
    """
    field_dfs = [
        _fields_by_key(*log).withColumn("log_name", lit(name))
        for name, log in logs.items()
    ]
    field_stats_df = checkpoint_reliably(
        reduce(DataFrame.unionByName, field_dfs)
        .groupBy("log_name", "field_name", "json_type", "is_expected")
        .agg(
            F.sum("records").alias("record_count"),
            count_distinct("record_key").alias("key_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum(when(col("place") == 0, col("records"))).alias("as_first_field"),
        )
    )
    # Counting first fields counts each record once. The result has one row per log, so it is safe to broadcast.
    log_sizes_df = field_stats_df.groupBy("log_name").agg(
        F.sum("as_first_field").alias("log_size")
    )
    return (
        field_stats_df.join(broadcast(log_sizes_df), "log_name")
        .withColumn("record_share", col("record_count") / col("log_size"))
        .drop("as_first_field", "log_size")
    )


def _fields_by_key(records_df: DataFrame, layout: JsonLayout) -> DataFrame:
    """Count records by key and payload shape, then explode each shape into its fields.

    Aggregating first avoids shuffling payloads and parses compact ones once per key, not per record.
    """
    with_shape_df = records_df.withColumn(
        "outline", payload_shape(col("payload"), layout)
    )
    fallback_fields = when(col("outline").isNull(), field_types(col("payload"))).alias(
        "unusual"
    )
    shape_stats_df = with_shape_df.groupBy(
        "record_key", "outline", fallback_fields
    ).agg(
        count("*").alias("records"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )
    passthrough_cols = ["record_key", "records", "first_time", "last_time"]
    parsed_df = compute_once(
        shape_stats_df,
        passthrough_cols,
        [coalesce("unusual", field_types(col("outline"))).alias("fields")],
    )
    missing_fields = array_except(lit(list(layout.fields)), "fields.field_name")
    all_fields = concat(
        "fields",
        transform(missing_fields, lambda name: typed_field(name, lit(MISSING))),
    )
    return parsed_df.select(
        *passthrough_cols, posexplode(all_fields).alias("place", "field")
    ).select(
        *passthrough_cols,
        "place",
        "field.*",
        col("field.field_name").isin(*layout.fields).alias("is_expected"),
    )
