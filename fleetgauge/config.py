"""Configuration for the analysis and store jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

# Measurement and metric names shared by producers, consumers and the point store.
MEASUREMENT = "server_metrics"
CPU = "cpu_usage"
MEMORY = "mem_usage"
DISK = "disk_usage"
NETWORK_BYTES = "net_bytes_total"

# The store job flushes once this many points are buffered, or after this many seconds.
FLUSH_POINTS = 500
FLUSH_SECONDS = 5


@dataclass(frozen=True)
class Rules:
    """Windowing parameters and the alert thresholds applied to window averages."""

    window_seconds: int = 60
    grace_seconds: int = 10
    commit_seconds: int = 1
    threshold: float = 85.0
    warning_above: float = 75.0
    critical_above: float = 90.0

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.commit_seconds < 1:
            raise ValueError(
                "the window and the commit interval must be at least one second"
            )
        if self.grace_seconds < 0:
            raise ValueError("the grace period must not be negative")


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Settings:
    """Source, sink and rule configuration for a deployment."""

    rules: Rules = DEFAULT_RULES
    application_id: str = "fleetgauge"
    bootstrap_servers: str = "localhost:9092"
    input_topic: str = "raw-metrics"
    output_topic: str = "analyzed-metrics"
    alerts_topic: str = "metric-alerts"
    database_url: str = "http://localhost:8086"
    database_org: str = ""
    database_bucket: str = "telemetry"
    database_token: str = field(default="", repr=False)

    @classmethod
    def from_environment(cls, environ: Mapping[str, str] = os.environ) -> Settings:
        """Load settings from environment variables, treating blank values as unset."""

        def get_env(name: str, default):
            raw_value = environ.get(name, "").strip()
            try:
                return type(default)(raw_value) if raw_value else default
            except ValueError:
                raise ValueError(
                    f"{name} must be a number such as {default}, not {raw_value!r}"
                ) from None

        return cls(
            rules=Rules(
                window_seconds=get_env("WINDOW_SECONDS", Rules.window_seconds),
                threshold=get_env("ALERT_THRESHOLD", Rules.threshold),
            ),
            application_id=get_env("KAFKA_APPLICATION_ID", cls.application_id),
            bootstrap_servers=get_env("KAFKA_BOOTSTRAP_SERVERS", cls.bootstrap_servers),
            input_topic=get_env("KAFKA_INPUT_TOPIC", cls.input_topic),
            output_topic=get_env("KAFKA_OUTPUT_TOPIC", cls.output_topic),
            alerts_topic=get_env("KAFKA_ALERTS_TOPIC", cls.alerts_topic),
            database_url=get_env("INFLUXDB_URL", cls.database_url),
            database_org=get_env("INFLUXDB_ORG", cls.database_org),
            database_bucket=get_env("INFLUXDB_BUCKET", cls.database_bucket),
            database_token=get_env("INFLUXDB_TOKEN", cls.database_token),
        )
