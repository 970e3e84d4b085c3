"""Decode JSON records into typed samples, points and alerts. Malformed payloads never raise errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fleetgauge.config import MEASUREMENT
from fleetgauge.functions.clock import truncate_to_millis
from fleetgauge.functions.json_fields import JsonField, JsonMessage, PayloadReader
from fleetgauge.functions.messages import (
    ALERT_LAYOUT,
    ALERT_TYPE,
    SAMPLE_LAYOUT,
    SUMMARY_LAYOUT,
)
from fleetgauge.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_text_to_long,
    finite_or_null,
    is_finite,
)
from fleetgauge.functions.text import full_match_or_null, is_blank, strip
from fleetgauge.schemas import POINT_COLUMNS, POSITION_COLUMNS, RECORD_COLUMNS

MALFORMED = "malformed"

_STAT_FIELDS = ("avg", "min", "max")


def decode_samples(records_df: DataFrame) -> DataFrame:
    """Add the parsed sample columns to each raw record, with a rejection ``reason`` if it is invalid.

    Unknown fields and text after the object are ignored, and numeric strings are accepted. When the
    reason is ``malformed``, ``cause`` gives the parse error and the sample columns are undefined.
    """
    malformed_cause = (
        when(~col("is_object"), "not_a_json_object")
        .when(col("has_nested_name"), "nested_name")
        .when(col("gives_value") & col("metric_value").isNull(), "unreadable_value")
        .when(col("gives_time") & col("payload_ts").isNull(), "unreadable_timestamp")
    )
    rejection_reason = (
        when(col("cause").isNotNull(), MALFORMED)
        .when(is_blank("host"), "blank_host")
        .when(is_blank("metric_name"), "blank_metric")
        .when(col("metric_value").isNull(), "missing_value")
        .when(~is_finite("metric_value"), "non_finite")
        .when(col("record_key").isNull(), "null_key")
        .when(col("record_time").isNull(), "missing_time")
    )
    sample_cols = ["host", "metric_name", "metric_value", "payload_ts"]
    return (
        _read_sample(records_df)
        .select(*records_df.columns, *sample_cols, malformed_cause.alias("cause"))
        .withColumn("reason", rejection_reason)
    )


def valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation. Downstream, ``host`` is the record key."""
    return decoded_df.filter(col("reason").isNull()).select(
        *POSITION_COLUMNS,
        "record_time",
        col("record_key").alias("host"),
        col("host").alias("payload_host"),
        "metric_name",
        "metric_value",
        "payload_ts",
    )


def rejected_records(decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the records with a rejection ``reason``, including their partition, offset and full payload.

    Rejected records are sparse, so they are rebalanced to avoid writing a small file per input split.
    """
    rejected_df = decoded_df.filter(col("reason").isNotNull())
    return rejected_df.select(*RECORD_COLUMNS, "reason", *extra_cols).hint("rebalance")


def decode_points(records_df: DataFrame) -> DataFrame:
    """Add the parsed point columns to each summary record, with a rejection ``reason`` if it is invalid.

    Missing tags default to empty strings and unparseable numbers to 0. Points use the record time
    rather than the ingestion time, so replays are idempotent. Only rejected records keep their
    payload.
    """
    return _read_point(records_df).withColumns(
        {
            "measurement": lit(MEASUREMENT),
            "point_time": truncate_to_millis("record_time"),
            "payload": when(col("reason").isNotNull(), col("payload")),
            **{
                f"{name}_value": finite_or_null(col(f"{name}_value"))
                for name in _STAT_FIELDS
            },
        }
    )


def valid_points(decoded_df: DataFrame) -> DataFrame:
    """Return the valid points from ``decode_points``, with their source partition and offset."""
    return decoded_df.filter(col("reason").isNull()).select(
        *POSITION_COLUMNS, *POINT_COLUMNS
    )


def decode_alerts(records_df: DataFrame) -> DataFrame:
    """Decode keyed records whose payload is a single alert-type JSON object with a finite numeric ``avg``."""
    alerts_df = _read_alert(records_df.filter(col("record_key").isNotNull())).filter(
        is_finite("avg_value")
    )
    return alerts_df.select(
        *POSITION_COLUMNS,
        col("record_key").alias("host"),
        col("record_time").alias("alert_time"),
        "avg_value",
        "severity",
    )


def summaries_with_status(records_df: DataFrame, status: str) -> DataFrame:
    """Return the host and time of keyed records whose payload is a single JSON object with this exact status."""
    summaries_df = _read_status(
        records_df.filter(col("record_key").isNotNull())
    ).filter(col("status") == status)
    return summaries_df.select(
        col("record_key").alias("host"), col("record_time").alias("summary_time")
    )


def _extract_sample(message: JsonMessage) -> Column:
    def has_content(field: JsonField) -> Column:
        return (
            (field.literal.isNotNull() & ~field.is_null)
            | field.is_nested
            | (strip(field.string) != "")
        )

    host, metric_name, value, timestamp = (
        message.fields[key] for key in ("host", "metric_name", "value", "timestamp")
    )
    quoted_value = full_match_or_null(
        strip(value.string), f"{DECIMAL_PATTERN}|NaN|-?Infinity"
    )
    quoted_timestamp = full_match_or_null(strip(timestamp.string), INTEGER_PATTERN)
    return struct(
        when(~host.is_null, host.text).alias("host"),
        when(~metric_name.is_null, metric_name.text).alias("metric_name"),
        coalesce(value.literal, quoted_value).try_cast("double").alias("metric_value"),
        coalesce(
            decimal_text_to_long(timestamp.literal), quoted_timestamp.try_cast("long")
        ).alias("payload_ts"),
        message.starts_with_object.alias("is_object"),
        (host.is_nested | metric_name.is_nested).alias("has_nested_name"),
        has_content(value).alias("gives_value"),
        has_content(timestamp).alias("gives_time"),
    )


def _extract_point(message: JsonMessage) -> Column:
    def extract_numeric_text(name: str) -> Column:
        field = message.fields[name]
        literal = when(field.literal == "true", "1").when(
            ~field.literal.isin("false", "null"), field.literal
        )
        return coalesce(
            literal, full_match_or_null(strip(field.string), DECIMAL_PATTERN), lit("0")
        )

    is_json = message.starts_with_object | message.is_one_value
    return struct(
        *[
            coalesce(message.fields[tag].text, lit("")).alias(tag)
            for tag in ("host", "status")
        ],
        *[
            extract_numeric_text(name).try_cast("double").alias(f"{name}_value")
            for name in _STAT_FIELDS
        ],
        decimal_text_to_long(extract_numeric_text("count")).alias("sample_count"),
        when(
            ~is_json, when(is_blank("payload"), "empty_payload").otherwise("not_json")
        ).alias("reason"),
    )


def _extract_alert(message: JsonMessage) -> Column:
    is_alert = (message.fields["type"].string == ALERT_TYPE) & message.is_one_value
    return struct(
        when(is_alert, message.fields["avg"].literal.try_cast("double")).alias(
            "avg_value"
        ),
        message.fields["severity"].string.alias("severity"),
    )


def _extract_status(message: JsonMessage) -> Column:
    return struct(
        when(message.is_one_value, message.fields["status"].string).alias("status")
    )


_read_sample = PayloadReader(SAMPLE_LAYOUT, _extract_sample)
_read_point = PayloadReader(SUMMARY_LAYOUT, _extract_point)
_read_alert = PayloadReader(ALERT_LAYOUT, _extract_alert)
_read_status = PayloadReader(SUMMARY_LAYOUT, _extract_status)
