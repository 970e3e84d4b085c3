"""Explicit schemas for all library inputs. Schema inference is never used."""

# A keyed log record. Offsets define the arrival order within a partition.
RECORD_SCHEMA = "record_partition int, record_offset bigint, record_time timestamp, record_key string, payload string"
POSITION_COLUMNS = ("record_partition", "record_offset")
RECORD_COLUMNS = (*POSITION_COLUMNS, "record_time", "record_key", "payload")

# A typed metric sample reported by a host's agent.
SAMPLE_SCHEMA = "sample_id bigint, host string, metric_name string, metric_value double, sample_time timestamp"

# A stored time-series point: a measurement, two tags, a timestamp and four fields.
POINT_KEY = ("measurement", "host", "status", "point_time")
POINT_FIELDS = {
    "avg": "avg_value",
    "min": "min_value",
    "max": "max_value",
    "count": "sample_count",
}
POINT_COLUMNS = (*POINT_KEY, *POINT_FIELDS.values())
POINT_KEY_SCHEMA = (
    "measurement string, host string, status string, point_time timestamp"
)
POINT_SCHEMA = f"{POINT_KEY_SCHEMA}, avg_value double, min_value double, max_value double, sample_count bigint"

POINT_WRITE_SCHEMA = f"write_seq bigint, {POINT_SCHEMA}"
FIELD_WRITE_SCHEMA = (
    f"write_seq bigint, {POINT_KEY_SCHEMA}, field_name string, field_value double"
)
TEXT_LINE_SCHEMA = "line_id bigint, line_text string"
JOB_SETTING_SCHEMA = (
    "application_id string, window_seconds string, alert_threshold string"
)
