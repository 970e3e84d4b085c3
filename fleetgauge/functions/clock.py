"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def _span(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS


def bucket_number(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned, half-open bucket containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), _span(seconds))


def bucket_start(timestamp: Column | str, seconds: Column | int) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _span(seconds)))


def bucket_end(timestamp: Column | str, seconds: int) -> Column:
    return add_seconds(bucket_start(timestamp, seconds), seconds)


def bucket_start_from_number(bucket_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return timestamp_micros(bucket_index * _span(seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + _span(seconds))


def seconds_between(start: Column | str, stop: Column | str) -> Column:
    return (unix_micros(stop) - unix_micros(start)) / MICROS


def truncate_to_millis(timestamp: Column | str) -> Column:
    return timestamp_millis(unix_millis(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return pmod(bucket_number(timestamp, HOUR), lit(24)).cast("int")


def epoch_micros(instant: datetime) -> int:
    return (instant - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def instant_bucket_number(instant: datetime, seconds: int) -> int:
    """Compute ``bucket_number`` for a Python datetime."""
    return epoch_micros(instant) // (seconds * MICROS)


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval, ``[start, stop)``."""

    start: datetime
    stop: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.stop.tzinfo is None:
            raise ValueError("both ends of a time range need a time zone")
        if self.start >= self.stop:
            raise ValueError("a time range must start before it stops")

    @classmethod
    def before(cls, now: datetime, seconds: int) -> TimeRange:
        return cls(now - timedelta(seconds=seconds), now)

    @classmethod
    def after(cls, start: datetime, seconds: int) -> TimeRange:
        return cls(start, start + timedelta(seconds=seconds))

    def holds(self, timestamp_col: str) -> Column:
        """Return a range predicate, using plain literals so Spark can push it down to the scan."""
        return (col(timestamp_col) >= lit(self.start)) & (
            col(timestamp_col) < lit(self.stop)
        )

    def buckets(self, seconds: int) -> range:
        """Return the indices of the buckets that overlap the range."""
        last_instant = self.stop - timedelta(microseconds=1)
        return range(
            instant_bucket_number(self.start, seconds),
            instant_bucket_number(last_instant, seconds) + 1,
        )

    def dates(self) -> list[date]:
        """Return the UTC dates that overlap the range."""
        return [date(1970, 1, 1) + timedelta(days=day) for day in self.buckets(DAY)]

    def is_aligned(self, seconds: int) -> bool:
        return all(
            epoch_micros(bound) % (seconds * MICROS) == 0
            for bound in (self.start, self.stop)
        )
