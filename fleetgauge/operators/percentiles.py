"""Exact percentiles per group, including on heavily skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    percentile_approx,
    size,
    sort_array,
    when,
)

from fleetgauge.functions.clock import floor_div
from fleetgauge.operators.ordered import MergeableAggregate
from fleetgauge.operators.skew import HotGroups, find_hot_groups

# ``percentile_approx`` has a relative rank error of at most 1 / accuracy. Brackets allow twice that.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 2 / _SKETCH_ACCURACY


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggregates: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Compute ``sample_count``, the nearest-rank ``percentiles`` and any ``aggregates`` per key.

    Each percentile is the value at rank ``ceil(percent * sample_count / 100)``. Groups are counted
    first: those known to be small are sorted as arrays, and hot ones are handled by
    ``compute_hot_group_percentiles``. Keys and values must not be null.
    """
    aggregates = aggregates or {}

    def aggregate_small_groups(small_groups_df: DataFrame) -> DataFrame:
        collected_df = small_groups_df.groupBy(*keys).agg(
            sort_array(collect_list(value_col)).alias("_sorted"),
            *_build_agg_exprs(aggregates),
        )
        percentile_exprs = [
            nearest_rank_percentile(col("_sorted"), percent).alias(name)
            for name, percent in percentiles.items()
        ]
        return collected_df.select(
            *keys,
            size("_sorted").cast("long").alias("sample_count"),
            *percentile_exprs,
            *aggregates,
        )

    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return aggregate_small_groups(df)
    hot_df, non_hot_df = hot_groups.split(df)
    return aggregate_small_groups(non_hot_df).unionByName(
        compute_hot_group_percentiles(
            hot_df, hot_groups, value_col, percentiles, aggregates
        )
    )


def nearest_rank_percentile(sorted_values: Column, percent: int) -> Column:
    """Return the element of a sorted array at rank ``ceil(percent * size / 100)``."""
    return sorted_values[floor_div(size(sorted_values) * percent - 1, 100)]


def compute_hot_group_percentiles(
    df: DataFrame,
    hot_groups: HotGroups,
    value_col: str,
    percentiles: Mapping[str, int],
    aggregates: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Compute the same result as ``compute_exact_percentiles`` for the rows of hot groups.

    A quantile sketch gives a narrow bracket around each percentile, and values outside the brackets
    are clamped to a bracket edge. This preserves order and leaves values inside unchanged, so each
    requested rank keeps its exact value. Equal values are then counted before the shuffle, which
    leaves fewer than one row in a thousand to sort for each percentile.
    """
    aggregates = aggregates or {}
    quantiles = [
        percent / 100 + sign * _BRACKET_MARGIN
        for percent in sorted(percentiles.values())
        for sign in (-1, 1)
    ]
    sketch = percentile_approx(
        value_col,
        [min(max(quantile, 0.0), 1.0) for quantile in quantiles],
        _SKETCH_ACCURACY,
    )
    brackets_df = df.groupBy(*hot_groups.keys).agg(sketch.alias("_edges"))
    edges = col("_edges")
    clamp_exprs = [
        when(col(value_col) <= edges[i + 1], greatest(value_col, edges[i]))
        for i in range(0, len(quantiles), 2)
    ]
    histogram_df = (
        hot_groups.look_up(df, brackets_df, "inner")
        .groupBy(
            *hot_groups.keys,
            coalesce(*clamp_exprs, edges[len(quantiles) - 1]).alias("_value"),
        )
        .agg(count("*").alias("_copies"), *_build_agg_exprs(aggregates))
    )

    value_window = Window.partitionBy(*hot_groups.keys).orderBy("_value")
    rank = F.sum("_copies").over(value_window.rowsBetween(Window.unboundedPreceding, 0))
    group_size = F.sum("_copies").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    percentile_exprs = [
        F.min(when(col("_rank") * 100 >= col("_size") * percent, col("_value"))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    merge_exprs = [agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
    grouped = histogram_df.withColumns({"_rank": rank, "_size": group_size}).groupBy(
        *hot_groups.keys
    )
    return grouped.agg(
        F.sum("_copies").alias("sample_count"), *percentile_exprs, *merge_exprs
    )


def _build_agg_exprs(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
