"""Time series analysis of breaches: episodes, flapping, time in breach and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    every,
    greatest,
    lead,
    lit,
    row_number,
    some,
    stddev_pop,
    when,
)

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import DAY, HOUR, MICROS, bucket_start, utc_date
from fleetgauge.functions.levels import BREACH, NORMAL, severity
from fleetgauge.functions.numbers import TOLERANCE
from fleetgauge.operators.ordered import aggregate_by_timestamp, with_previous
from fleetgauge.operators.points import select_points
from fleetgauge.operators.samples import compute_minute_means, minute_start
from fleetgauge.operators.spans import compute_hold_durations


def find_breach_episodes(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group each host's consecutive breaching minutes into episodes. A minute without samples also ends one."""
    minute = col("minute")
    host_window = Window.partitionBy("host").orderBy("minute")
    breach_minutes = (
        compute_minute_means(samples)
        .withColumn(
            "is_followed", lead(minute).over(host_window).eqNullSafe(minute + 1)
        )
        .filter(col("avg_value") > rules.threshold)
        .withColumn("run", minute - row_number().over(host_window))
    )
    return (
        breach_minutes.groupBy("host", "run")
        .agg(
            minute_start(F.min(minute)).alias("episode_start"),
            minute_start(F.max(minute) + 1).alias("episode_end"),
            count("*").alias("minute_count"),
            F.max("avg_value").alias("peak_avg"),
            severity(F.max("avg_value"), rules).alias("severity"),
            every("is_followed").alias("is_recovered"),
        )
        .drop("run")
    )


def detect_anomalies(
    samples: DataFrame,
    history_minutes: int = 15,
    min_history: int = 5,
    score_threshold: float = 3.0,
) -> DataFrame:
    """Return minutes whose absolute z-score against the host's trailing window exceeds ``score_threshold``."""
    trailing_window = (
        Window.partitionBy("host").orderBy("minute").rangeBetween(-history_minutes, -1)
    )
    rolling_stats = compute_minute_means(samples).withColumns(
        {
            "known_minutes": count("*").over(trailing_window),
            "baseline": avg("avg_value").over(trailing_window),
            "spread": greatest(stddev_pop("avg_value").over(trailing_window), lit(1.0)),
        }
    )
    z_score = (col("avg_value") - col("baseline")) / col("spread")
    return rolling_stats.filter(
        (col("known_minutes") >= min_history)
        & (F.abs(z_score) > score_threshold + TOLERANCE)
    ).select(
        "host",
        minute_start(),
        "avg_value",
        "baseline",
        "spread",
        z_score.alias("score"),
    )


def detect_flapping(points: DataFrame, min_changes: int = 4) -> DataFrame:
    """Return the hours in which a host's status changed, flagging ``min_changes`` or more as flapping."""
    with_previous_status = with_previous(
        _status_per_instant(points), ["host"], "point_time"
    )
    is_in_breach = col("in_breach")
    was_in_breach = col("previous_in_breach")
    per_hour = with_previous_status.groupBy(
        "host", bucket_start("point_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("point_count"),
        count_if(is_in_breach & ~was_in_breach).alias("to_breach"),
        count_if(~is_in_breach & was_in_breach).alias("to_normal"),
    )
    change_count = col("to_breach") + col("to_normal")
    return per_hour.filter(change_count > 0).withColumn(
        "is_flapping", change_count >= min_changes
    )


def time_in_breach(points: DataFrame, hold_seconds: int = HOUR) -> DataFrame:
    """Compute the observed duration, breach duration and their ratio per host and UTC day."""
    intervals = compute_hold_durations(
        _status_per_instant(points), "point_time", hold_seconds, DAY
    )
    observed_micros = F.sum("held_micros")
    breach_micros = F.sum(when(col("in_breach"), col("held_micros")).otherwise(0))
    return intervals.groupBy("host", utc_date("window_start").alias("report_date")).agg(
        (observed_micros / MICROS).alias("observed_seconds"),
        (breach_micros / MICROS).alias("breach_seconds"),
        (breach_micros / observed_micros).alias("breach_share"),
    )


def _status_per_instant(points: DataFrame) -> DataFrame:
    """Return one ``in_breach`` flag per host and timestamp. A breach takes precedence over a normal point."""
    known_status_points = select_points(points).filter(
        col("status").isin(BREACH, NORMAL)
    )
    return aggregate_by_timestamp(
        known_status_points,
        ["host"],
        "point_time",
        some(col("status") == BREACH).alias("in_breach"),
    )
