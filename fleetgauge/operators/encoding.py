"""Encode typed rows as record log messages, keyed by host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetgauge.functions.messages import alert_payload, sample_payload, summary_payload


def sample_messages(samples_df: DataFrame) -> DataFrame:
    """Encode each sample as a message, including invalid ones. ``sample_id`` is kept as the send order."""
    return samples_df.select(
        "sample_id", *_message_columns("sample_time", sample_payload())
    )


def summary_messages(windows_df: DataFrame) -> DataFrame:
    """Encode each window and its status as a message, timestamped with the window's latest event time."""
    return windows_df.select(*_message_columns("update_time", summary_payload()))


def alert_messages(alerts_df: DataFrame) -> DataFrame:
    """Encode each alert as a message with the same timestamp as its window's summary."""
    return alerts_df.select(*_message_columns("update_time", alert_payload()))


def _message_columns(time_col: str, payload: Column) -> list[Column]:
    return [
        col("host").alias("record_key"),
        col(time_col).alias("record_time"),
        payload.alias("payload"),
    ]
