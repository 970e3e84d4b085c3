"""Dashboard queries: the six panels, plus fleet-wide status boards and charts."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import DAY, TimeRange
from fleetgauge.functions.levels import BREACH, threshold_level
from fleetgauge.functions.numbers import is_finite
from fleetgauge.operators import changelog, fleet, panels
from fleetgauge.operators.panels import (
    CHART_SECONDS,
    PERIOD_SECONDS,
    RECENT_SECONDS,
    TAGS,
)
from fleetgauge.operators.points import select_points, unpivot_points
from fleetgauge.plans import inputs
from fleetgauge.plans.inputs import AS_OF
from fleetgauge.schemas import POINT_FIELDS


def series_select(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Select recent averages, one day's min and max values, and recent breaches by time range, field and tag."""
    points = inputs.points(spark, data_dir)
    day_range = TimeRange.after(inputs.start_of_day(now, days_back=2), DAY)
    selections = {
        "recent_avg": unpivot_points(
            select_points(points, TimeRange.before(now, CHART_SECONDS)), ["avg"]
        ),
        "day_extremes": unpivot_points(
            select_points(points, day_range), ["min", "max"]
        ),
        "recent_breaches": unpivot_points(
            select_points(points, TimeRange.before(now, RECENT_SECONDS), status=BREACH)
        ),
    }
    labelled_dfs = [
        df.select(lit(name).alias("selection"), "*") for name, df in selections.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs).drop("measurement")


def downsample_avg(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the mean of ``avg`` per series and period for the CPU-by-host chart."""
    downsampled = panels.downsample(
        inputs.points(spark, data_dir), ["avg"], TimeRange.before(now, CHART_SECONDS)
    )
    return downsampled.drop("field_name")


def downsample_min_max(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the means of ``min`` and ``max`` per series and period for the range chart."""
    return panels.downsample(
        inputs.points(spark, data_dir),
        ["min", "max"],
        TimeRange.before(now, CHART_SECONDS),
    )


def current_status(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest average of each series in the last minute."""
    return panels.current_status(inputs.points(spark, data_dir), now)


def breach_count(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count breaching points per host and field in the last five minutes."""
    return panels.count_breaches(inputs.points(spark, data_dir), now)


def total_processed(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Sum the ``count`` field per series over the last five minutes."""
    return panels.total_processed(inputs.points(spark, data_dir), now)


def recent_points(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest 20 points of each series in the last five minutes."""
    recent = panels.recent_points(inputs.points(spark, data_dir), now)
    return recent.select(*TAGS, "point_time", "recency", *POINT_FIELDS.values())


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    chart_seconds: int = CHART_SECONDS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Compute all six panels as one long-format table, using the same points and the same ``now``."""
    return panels.refresh(
        inputs.points(spark, data_dir), now, chart_seconds, period_seconds
    )


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored average a threshold band: green below 75, yellow from 75, red from 85."""
    valid_points = select_points(inputs.points(spark, data_dir)).filter(
        is_finite("avg_value")
    )
    return valid_points.select(
        *TAGS,
        "point_time",
        "avg_value",
        threshold_level(col("avg_value")).alias("band"),
    )


def replay_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the raw log to compute the dashboard metrics alongside the actual sample count."""
    return changelog.replayed_figures(
        inputs.read_valid_records(spark, data_dir), now, rules
    )


def host_status_board(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return one row per host with its latest status, threshold band, recent breaches and staleness flag."""
    return fleet.status_board(inputs.points(spark, data_dir), now)


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet load per minute, counting each host's window once."""
    return fleet.overview(inputs.points(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by average CPU in each five-minute window."""
    return fleet.get_busiest_hosts(inputs.read_cpu_samples(spark, data_dir))


def load_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts per CPU level and minute."""
    return fleet.build_heatmap(inputs.read_cpu_samples(spark, data_dir))
