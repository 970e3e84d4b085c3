"""Filter time-series points, convert them between wide and long format, and merge writes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from fleetgauge.config import MEASUREMENT
from fleetgauge.functions.clock import TimeRange, truncate_to_millis
from fleetgauge.functions.numbers import double_to_long, finite_or_null, is_finite
from fleetgauge.schemas import POINT_FIELDS, POINT_KEY

# Maps each field column to its version column, which holds the ``write_seq`` that set the value.
FIELD_VERSION_COLUMNS = {column: f"{name}_seq" for name, column in POINT_FIELDS.items()}


def finite_field_value(column: str) -> Column:
    """Return a field's value, or null if it is missing or non-finite."""
    return col(column) if column == "sample_count" else finite_or_null(col(column))


def drop_empty_points(points: DataFrame) -> DataFrame:
    """Replace non-finite field values with null, and drop points whose fields are all null."""
    field_cols = list(POINT_FIELDS.values())
    return points.withColumns(
        {column: finite_field_value(column) for column in field_cols}
    ).dropna("all", subset=field_cols)


def select_points(
    points: DataFrame,
    time_range: TimeRange | None = None,
    measurement: str = MEASUREMENT,
    **tags: str,
) -> DataFrame:
    """Filter points by measurement, and optionally by time range and tag values."""
    for column, value in {"measurement": measurement, **tags}.items():
        points = points.filter(col(column) == value)
    return (
        points if time_range is None else points.filter(time_range.holds("point_time"))
    )


def select_host_loads(points: DataFrame) -> DataFrame:
    """Select the finite stored averages that have a non-empty host, for model training."""
    valid_df = select_points(points).filter(
        (col("host") != "") & is_finite("avg_value")
    )
    return valid_df.select("host", "status", "point_time", "avg_value")


def unpivot_points(
    points: DataFrame, fields: Iterable[str] = tuple(POINT_FIELDS)
) -> DataFrame:
    """Unpivot to one row per point and finite field value. Only the requested fields are read."""
    value_cols = [col(POINT_FIELDS[name]).cast("double").alias(name) for name in fields]
    unpivoted_df = points.select(*POINT_KEY, *value_cols).unpivot(
        list(POINT_KEY), None, "field_name", "field_value"
    )
    return unpivoted_df.filter(is_finite("field_value"))


def pivot_field_writes(field_writes_df: DataFrame) -> DataFrame:
    """Pivot to one point per tag set and timestamp, using the latest finite write of each field."""
    valid_df = field_writes_df.filter(
        col("field_name").isin(*POINT_FIELDS) & is_finite("field_value")
    )
    pivoted_df = valid_df.groupBy(*POINT_KEY).agg(
        *[
            max_by(
                "field_value", when(col("field_name") == name, col("write_seq"))
            ).alias(column)
            for name, column in POINT_FIELDS.items()
        ]
    )
    return pivoted_df.withColumn("sample_count", double_to_long(col("sample_count")))


def windows_to_points(windows_df: DataFrame) -> DataFrame:
    """Convert each classified window to a point with the same values as its summary JSON."""
    return windows_df.select(
        lit(MEASUREMENT).alias("measurement"),
        "host",
        "status",
        truncate_to_millis("update_time").alias("point_time"),
        *[
            F.round(column, 2).alias(column)
            for column in ("avg_value", "min_value", "max_value")
        ],
        "sample_count",
    )


def latest_points(points: DataFrame) -> DataFrame:
    """Deduplicate by point key, keeping the row with the highest ``write_order``."""
    value_cols = [
        column for column in points.columns if column not in (*POINT_KEY, "write_order")
    ]
    latest_df = points.groupBy(*POINT_KEY).agg(
        F.max(struct("write_order", *value_cols)).alias("latest")
    )
    return latest_df.select(*POINT_KEY, "latest.*").select(*points.columns)


def merge_writes(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Upsert ``writes_df`` field by field, using the latest finite value and falling back to the stored one.

    ``change_kind`` indicates whether a point was ``inserted``, ``updated`` or ``kept``. This is a single
    aggregation rather than a join, so a point with very many writes doesn't cause skew.
    """
    write_seq = col("write_seq")

    def merge_field(column: str) -> Column:
        latest_value = max_by(
            column, when(finite_field_value(column).isNotNull(), write_seq)
        )
        return coalesce(
            latest_value, F.max(when(write_seq.isNull(), col(column)))
        ).alias(column)

    change_kind = (
        when(count(write_seq) == 0, "kept")
        .when(F.max(write_seq.isNull()), "updated")
        .otherwise("inserted")
    )
    return (
        stored_df.unionByName(writes_df, allowMissingColumns=True)
        .groupBy(*POINT_KEY)
        .agg(*map(merge_field, POINT_FIELDS.values()), change_kind.alias("change_kind"))
    )


def with_field_versions(writes_df: DataFrame) -> DataFrame:
    """Add a version for every field that a write sets. Other fields get a null value and version."""
    version_exprs = [
        when(finite_field_value(column).isNotNull(), col("write_seq")).alias(
            version_col
        )
        for column, version_col in FIELD_VERSION_COLUMNS.items()
    ]
    return writes_df.select(
        *POINT_KEY,
        *[finite_field_value(column).alias(column) for column in FIELD_VERSION_COLUMNS],
        *version_exprs,
    )


def newest_fields(versions: DataFrame) -> DataFrame:
    """Return one row per point with the latest version of each field. Unversioned values count as oldest.

    Unlike ``merge_writes``, this keeps the versions, so its results can be merged again in any order.
    """
    return versions.groupBy(*POINT_KEY).agg(
        *[
            coalesce(max_by(column, version_col), F.max(column)).alias(column)
            for column, version_col in FIELD_VERSION_COLUMNS.items()
        ],
        *[
            F.max(version_col).alias(version_col)
            for version_col in FIELD_VERSION_COLUMNS.values()
        ],
    )
