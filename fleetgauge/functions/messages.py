"""JSON serialization of sample, summary and alert messages, and human-readable formatting."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    unix_millis,
    when,
)

from fleetgauge.functions.json_fields import (
    JSON_NUMBER_PATTERN,
    TEXT_PATTERN,
    JSON_INTEGER_PATTERN,
    JsonLayout,
)
from fleetgauge.functions.numbers import format_fixed_decimal
from fleetgauge.functions.text import matches

# Alert type, log line format and label format. Downstream consumers match on all three.
ALERT_TYPE = "THRESHOLD_BREACH"
ALARM_FORMAT = "ALARM: Host %s breached threshold. Avg CPU: %s%%"
LABEL_FORMAT = "[%s] %s: %s"

# The fields of each message, in serialization order.
SAMPLE_LAYOUT = JsonLayout(
    {
        "host": TEXT_PATTERN,
        "metric_name": TEXT_PATTERN,
        "value": JSON_NUMBER_PATTERN,
        "timestamp": JSON_INTEGER_PATTERN,
    },
    usual_tail=', ?"valid": ?true',
)
SUMMARY_LAYOUT = JsonLayout(
    {
        "host": TEXT_PATTERN,
        "metric": TEXT_PATTERN,
        "avg": JSON_NUMBER_PATTERN,
        "min": JSON_NUMBER_PATTERN,
        "max": JSON_NUMBER_PATTERN,
        "count": JSON_INTEGER_PATTERN,
        "status": TEXT_PATTERN,
    }
)
ALERT_LAYOUT = JsonLayout(
    {
        "type": TEXT_PATTERN,
        "host": TEXT_PATTERN,
        "metric": TEXT_PATTERN,
        "avg": JSON_NUMBER_PATTERN,
        "threshold": JSON_NUMBER_PATTERN,
        "severity": TEXT_PATTERN,
    }
)


def sample_payload() -> Column:
    """Serialize a sample row as JSON, including null fields and encoding non-finite values as strings."""
    fields = struct(
        "host",
        "metric_name",
        col("metric_value").alias("value"),
        unix_millis("sample_time").alias("timestamp"),
    )
    return to_json(fields, {"ignoreNullFields": "false"})


# Cache the summary and alert expressions: they are slow to build and used in every micro-batch.
@cache
def summary_payload() -> Column:
    """Serialize a window's aggregates and status as summary JSON, with two decimal places."""
    return _json_object(
        host=_json_string("host"),
        metric=_json_string("metric"),
        avg=format_fixed_decimal(col("avg_value"), 2),
        min=format_fixed_decimal(col("min_value"), 2),
        max=format_fixed_decimal(col("max_value"), 2),
        count=col("sample_count").cast("string"),
        status=_json_string("status"),
    )


@cache
def alert_payload() -> Column:
    """Serialize an alert row as JSON, with two decimal places."""
    return _json_object(
        type=lit(f'"{ALERT_TYPE}"'),
        host=_json_string("host"),
        metric=_json_string("metric"),
        avg=format_fixed_decimal(col("avg_value"), 2),
        threshold=format_fixed_decimal(col("threshold"), 2),
        severity=_json_string("severity"),
    )


def format_alarm(host: Column, average: Column) -> Column:
    return format_string(ALARM_FORMAT, host, format_fixed_decimal(average, 2))


def format_sample_label(host: Column, metric_name: Column, value: Column) -> Column:
    return format_string(
        LABEL_FORMAT, host, metric_name, format_fixed_decimal(value, 2)
    )


def format_percent(value: Column) -> Column:
    return concat(format_fixed_decimal(value, 1), lit("%"))


def _json_string(col_name: str) -> Column:
    needs_no_escaping = matches(col(col_name), TEXT_PATTERN)
    escaped = btrim(to_json(array(col_name)), lit("[]"))
    return when(needs_no_escaping, concat(lit('"'), col_name, lit('"'))).otherwise(
        escaped
    )


def _json_object(**encoded_fields: Column) -> Column:
    """Build a JSON object from pre-encoded values, preserving the exact formatting of numbers."""
    members = [
        concat(lit(f'"{name}":'), value) for name, value in encoded_fields.items()
    ]
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def record_digest() -> Column:
    """Hash a record's key, time and payload with SHA-256. Length prefixes disambiguate nulls and field boundaries."""
    header_values = [
        unix_micros("record_time"),
        octet_length("record_key"),
        octet_length("payload"),
    ]
    header = [coalesce(value.cast("string"), lit("null")) for value in header_values]
    return unhex(sha2(concat_ws(" ", *header, "record_key", "payload"), 256))
