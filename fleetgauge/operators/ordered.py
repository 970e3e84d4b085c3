"""Running totals and lag/lead for keys that are too large to sort in one task.

A plain window function sends all rows of a key to one task. Here each key is range-partitioned into
blocks. Each block is sorted independently, and only per-block aggregates are shuffled by key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_first,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
)

from fleetgauge.functions.clock import MINUTE, bucket_number
from fleetgauge.operators.shaping import compute_once
from fleetgauge.operators.skew import find_hot_groups

# Offsets are unique within a partition, so an offset block holds at most 2**15 records.
OFFSET_BLOCK_BITS = 15
# For keys with very many blocks, per-block aggregates are first combined in spans of 2**16 block IDs.
SPAN_BITS = 16
# Hot time blocks are split further, into one-second blocks.
TIME_BLOCK_SECONDS = 5 * MINUTE
# Spark sizes tasks by compressed bytes, but a narrow row takes 20x that space once it's grouped and sorted.
ROWS_PER_TASK = 500_000


def offset_block_id() -> Column:
    return shiftright("record_offset", OFFSET_BLOCK_BITS)


def block_span_id(block: str) -> Column:
    return shiftright(block, SPAN_BITS)


def aggregate_by_timestamp(
    rows: DataFrame, keys: Sequence[str], time: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per key and timestamp, partitioned by key and time ``block`` (its first epoch second).

    Rows are counted first, so that the number of tasks grows with the input instead of the task size. They are
    shuffled once, by block. Only hot blocks are pre-aggregated, as their rows may all share a timestamp.
    The partition count is stored as ``tasks`` in the metadata of ``block``, for downstream shuffles.
    """
    epoch_second = bucket_number(time, 1)
    block_keys = [*keys, "block"]
    bucketed_df = rows.withColumn(
        "block", epoch_second - pmod(epoch_second, lit(TIME_BLOCK_SECONDS))
    )
    num_partitions = max(
        math.ceil(rows.count() / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = _drop_nulls(
        bucketed_df.withMetadata("block", {"tasks": num_partitions}),
        [*block_keys, time],
    )
    hot_groups = find_hot_groups(bucketed_df, block_keys)
    hot_df, non_hot_df = (
        hot_groups.split(bucketed_df) if hot_groups else (None, bucketed_df)
    )
    aggregated_df = (
        non_hot_df.repartition(num_partitions, *block_keys)
        .groupBy(*block_keys, time)
        .agg(*agg_exprs)
    )
    if hot_groups is None:
        return aggregated_df
    hot_aggregated_df = (
        hot_df.withColumn("block", epoch_second)
        .groupBy(*block_keys, time)
        .agg(*agg_exprs)
    )
    return aggregated_df.unionByName(
        hot_aggregated_df.repartition(num_partitions, *block_keys)
    )


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> MergeableAggregate:
        return cls(
            value, F.sum, lambda left, right: coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, value: Column | str) -> MergeableAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column | str) -> MergeableAggregate:
        return cls(value, F.max, greatest)

    def only(self, condition: Column) -> MergeableAggregate:
        """Return a copy of this aggregate restricted to rows that match ``condition``."""
        return replace(
            self,
            value=when(
                condition,
                col(self.value) if isinstance(self.value, str) else self.value,
            ),
        )


def repartition_by_block(rows: DataFrame, block: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by the non-null ``block`` columns, in one shuffle shared by all downstream plans.

    Spark reuses a shuffle only among consumers that need the same columns, so columns can't be pruned
    afterwards: select the required ones first.
    """
    value_cols = [name for name in rows.columns if name not in block]
    return compute_once(_drop_nulls(rows, block).repartition(*block), block, value_cols)


def _drop_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Otherwise a later join would add this filter for only some consumers of a shuffle, preventing its reuse.
    """
    for name in columns:
        rows = rows.filter(col(name).isNotNull())
    return rows


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, MergeableAggregate],
    start: DataFrame | None = None,
    backwards: bool = False,
    in_spans: bool = False,
) -> DataFrame:
    """Add each of ``totals`` as a running aggregate per key, up to and including the current row.

    Rows are ordered by ``block``, then ``order``. They are read twice, so they should be cached or
    come from ``repartition_by_block`` or ``aggregate_by_timestamp``. ``start`` holds the initial
    totals, one row per key.

    Use ``in_spans`` for keys with too many blocks for one task, such as a log partition with
    sparse offsets. It gives the same result with two extra shuffles of the per-block aggregates.
    """
    direction = desc_nulls_first if backwards else asc_nulls_first
    running_window = (
        Window.partitionBy(*keys, *block)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in totals.items()
        }
    )

    block_totals_df = rows.groupBy(*keys, *block).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in totals.items()]
    )
    if start is not None:
        # The initial totals have a null block, which sorts before all others.
        block_totals_df = block_totals_df.unionByName(
            start.select(*keys, *totals), allowMissingColumns=True
        )
    prefix_totals_fn = (
        _compute_prefix_totals_by_span if in_spans else _compute_prefix_totals
    )
    return local_totals_df.join(
        prefix_totals_fn(block_totals_df, keys, block, totals, direction),
        [*keys, *block],
    ).select(
        *rows.columns,
        *[
            agg.combine(col(f"_{name}"), col(name)).alias(name)
            for name, agg in totals.items()
        ],
    )


def _preceding_blocks_window(
    partition_cols: Sequence[Column | str], block: Sequence[str], direction: Callable
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, block))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_prefix_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    totals: Mapping[str, MergeableAggregate],
    direction: Callable,
) -> DataFrame:
    """For each block, compute every total over the key's preceding blocks, as ``_<name>``."""
    preceding_window = _preceding_blocks_window(keys, block, direction)
    return blocks.select(
        *keys,
        *block,
        *[
            agg.aggregate(name).over(preceding_window).alias(f"_{name}")
            for name, agg in totals.items()
        ],
    )


def _compute_prefix_totals_by_span(
    blocks: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    totals: Mapping[str, MergeableAggregate],
    direction: Callable,
) -> DataFrame:
    """Compute the same result as ``_compute_prefix_totals`` in two levels: within spans, then across them.

    Only the first block of each span enters the cross-span window. It then propagates the totals
    of the preceding spans to the rest of its own span.
    """
    preceding_window = _preceding_blocks_window([*keys, "_span"], block, direction)
    span_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_totals_df = blocks.withColumn(
        "_span", struct(*block[:-1], block_span_id(block[-1]))
    ).select(
        *keys,
        *block,
        "_span",
        when(count("*").over(preceding_window) > 0, col("_span")).alias("_stays_in"),
        *[
            agg.aggregate(name).over(preceding_window).alias(f"_{name}")
            for name, agg in totals.items()
        ],
        *[
            agg.aggregate(name).over(span_window).alias(name)
            for name, agg in totals.items()
        ],
    )
    cross_span_window = _preceding_blocks_window([*keys, "_stays_in"], block, direction)
    span_prefixes_df = span_totals_df.withColumns(
        {
            name: agg.aggregate(name).over(cross_span_window)
            for name, agg in totals.items()
        }
    )
    prefix_exprs = {
        f"_{name}": agg.combine(first(name).over(span_window), col(f"_{name}"))
        for name, agg in totals.items()
    }
    return span_prefixes_df.withColumns(prefix_exprs).select(
        *keys, *block, *prefix_exprs
    )


def with_previous(instants: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add the key's previous row to the output of ``aggregate_by_timestamp``, as ``previous_<column>``."""
    return _with_adjacent_row(
        instants, keys, time, "previous", lag, near=min_by, far=max_by
    )


def with_next(instants: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add the key's next row to the output of ``aggregate_by_timestamp``, as ``next_<column>``."""
    return _with_adjacent_row(
        instants, keys, time, "next", lead, near=max_by, far=min_by
    )


def _with_adjacent_row(
    instants: DataFrame,
    keys: Sequence[str],
    time: str,
    prefix: str,
    offset_fn: Callable,
    near: Callable,
    far: Callable,
) -> DataFrame:
    """Apply lag or lead within each block, then across block boundaries.

    Only a block's ``near`` boundary row has no neighbour in the block, so it uses the ``far``
    boundary row of the adjacent block.
    """
    columns = [name for name in instants.columns if name not in (*keys, "block")]
    block_window = Window.partitionBy(*keys, "block").orderBy(time)
    within_block_df = instants.withColumns(
        {f"{prefix}_{name}": offset_fn(name).over(block_window) for name in columns}
    )

    boundaries_df = instants.groupBy(*keys, "block").agg(
        *[near(name, instants[time]).alias(name) for name in columns],
        *[far(name, instants[time]).alias(f"{prefix}_{name}") for name in columns],
    )
    # Sparse series have nearly as many blocks as rows, so the boundary rows need the same partition count.
    boundaries_df = boundaries_df.repartition(
        instants.schema["block"].metadata["tasks"], *keys
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("block")
    cross_block_df = boundaries_df.withColumns(
        {
            f"{prefix}_{name}": offset_fn(f"{prefix}_{name}").over(cross_block_window)
            for name in columns
        }
    )
    return within_block_df.filter(col(f"{prefix}_{time}").isNotNull()).unionByName(
        cross_block_df
    )
