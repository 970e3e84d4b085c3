"""Time interval operations: hold durations of readings and gap-based sessionisation of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    sequence,
    unix_micros,
)

from fleetgauge.functions.clock import (
    MICROS,
    bucket_number,
    floor_div,
    add_seconds,
    bucket_start_from_number,
)
from fleetgauge.operators.ordered import with_next


def compute_hold_durations(
    readings: DataFrame, time_col: str, hold_seconds: int, window_seconds: int
) -> DataFrame:
    """Return one row per reading and window it overlaps, with ``window_start`` and ``held_micros``.

    A reading is valid until its host's next reading, for at most ``hold_seconds``. ``readings`` must
    come from ``aggregate_by_timestamp``.
    """
    valid_until = least(col(f"next_{time_col}"), add_seconds(time_col, hold_seconds))
    last_window = floor_div(unix_micros(valid_until) - 1, window_seconds * MICROS)
    exploded = with_next(readings, ["host"], time_col).withColumn(
        "window",
        explode(sequence(bucket_number(time_col, window_seconds), last_window)),
    )
    start = bucket_start_from_number(col("window"), window_seconds)
    end = bucket_start_from_number(col("window") + 1, window_seconds)
    overlap_micros = unix_micros(least(valid_until, end)) - unix_micros(
        greatest(col(time_col), start)
    )
    return exploded.select(
        *readings.columns,
        start.alias("window_start"),
        overlap_micros.alias("held_micros"),
    )


def merge_spans(
    spans: DataFrame, max_gap_micros: int, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge each host's spans (``first_time`` to ``last_time``) that are at most ``max_gap_micros`` apart.

    An event is a zero-length span. Each of ``extra_aggs`` must be aliased to its input column. Spans
    that start in the same gap-sized bucket always merge, so they are pre-aggregated before the shuffle
    and the window function processes one row per bucket, regardless of the host's event volume.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *extra_aggs,
    ]
    buckets = spans.groupBy(
        "host", floor_div(unix_micros("first_time"), max_gap_micros + 1)
    ).agg(*agg_exprs)
    host_window = Window.partitionBy("host").orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "follows_gap",
            unix_micros("first_time") - unix_micros(previous_max_end) > max_gap_micros,
        )
        .withColumn(
            "run",
            count_if("follows_gap").over(
                host_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("host", "run")
        .agg(*agg_exprs)
        .drop("run")
    )
