"""Piecewise-constant segmentation of each host's time series, for archival and change-point detection."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from fleetgauge.functions.clock import MICROS, MINUTE, floor_div
from fleetgauge.operators.folding import mark_group_starts, merge_in_order
from fleetgauge.operators.samples import (
    deduplicate_by_timestamp,
    compute_minute_means,
    minute_start,
)
from fleetgauge.operators.skew import find_hot_groups
from fleetgauge.sources.workspace import staged

# Only blocks with more samples than this justify the fixed overhead of pre-merging.
DENSE_BLOCK_SAMPLES = 1_000
# Dense blocks are split into equal-duration slices of about this many samples, each merged independently.
SLICE_SAMPLES = 10_000
_BLOCK_MICROS = 5 * MINUTE * MICROS
# A slice that needs more segments than this is segmented independently, which costs at most
# one segment more than the optimum: under 2 percent.
_MAX_STANDALONE_SEGMENTS = 64
_MAIN_PART = "main"


def compress_series(samples: DataFrame, max_error: float = 2.5) -> DataFrame:
    """Compress each host's series into the fewest constant segments within ``max_error`` of every sample.

    Greedily extending each segment minimizes their number. The greedy pass operates on *pieces*,
    which are single samples or runs of them. Dense five-minute blocks are pre-merged in parallel.
    Density depends only on a block's own samples, so no host's segments depend on another host.
    """
    if not 0 <= 2 * max_error < np.inf:
        raise ValueError("the error must be finite and not negative")
    # Add a tolerance: decimal readings exactly 2 * max_error apart may differ by slightly more as doubles.
    width = 2 * max_error + 1e-9
    time_micros = unix_micros("sample_time")
    block = floor_div(time_micros, _BLOCK_MICROS).alias("block")
    sample_pieces_df = deduplicate_by_timestamp(samples).select(
        "host",
        block,
        lit(_MAIN_PART).alias("part"),
        lit(False).alias("must_start"),
        time_micros.alias("first"),
        time_micros.alias("last"),
        lit(1).cast("long").alias("samples"),
        col("metric_value").alias("low"),
        col("metric_value").alias("high"),
    )

    def merge_slice(part: pd.DataFrame) -> pd.DataFrame:
        return _merge_slice(part, width)

    join_keys = ["host", "block"]
    pieces_df = sample_pieces_df.drop("block")
    dense_blocks_df = staged(
        samples.groupBy("host", block)
        .count()
        .where(col("count") > DENSE_BLOCK_SAMPLES),
        "dense-blocks",
    )
    if not dense_blocks_df.isEmpty():
        hot_groups = find_hot_groups(dense_blocks_df, join_keys, weight="count")
        joined_df = (
            hot_groups.join(sample_pieces_df, dense_blocks_df, "left")
            if hot_groups
            else sample_pieces_df.join(dense_blocks_df, join_keys, "left")
        )
        slice_index = floor_div(
            pmod("first", lit(_BLOCK_MICROS)) * ceil(col("count") / SLICE_SAMPLES),
            _BLOCK_MICROS,
        )
        slices_df = joined_df.dropna(subset="count").select(
            *pieces_df.columns, concat_ws("/", "block", slice_index).alias("slice")
        )
        sparse_df = joined_df.where(col("count").isNull()).select(*pieces_df.columns)
        pieces_df = sparse_df.unionByName(
            slices_df.groupBy("host", "slice").applyInPandas(
                merge_slice, pieces_df.schema
            )
        )
    return merge_in_order(
        pieces_df, ["host", "part"], ["first"], partial(_merge_greedily, width=width)
    ).select(
        "host",
        timestamp_micros("first").alias("first_time"),
        timestamp_micros("last").alias("last_time"),
        col("samples").alias("sample_count"),
        (col("low") + (col("high") - col("low")) / 2).alias("level_value"),
    )


def _find_segment_starts(pieces: pd.DataFrame, width: float) -> np.ndarray:
    """Return a mask of segment starts, greedily extending each segment while its value range fits ``width``."""
    forced_starts = (
        mark_group_starts(pieces, ["host", "part"]) | pieces["must_start"].to_numpy()
    )
    jump_table = np.r_[
        _find_segment_ends(
            pieces["low"].to_numpy(), pieces["high"].to_numpy(), forced_starts, width
        ),
        len(pieces),
    ]
    # Pointer doubling: each iteration doubles both the known starts and the number of segments per jump.
    start_indices = np.zeros(1, np.int64)
    while start_indices[-1] < len(pieces):
        start_indices = np.r_[start_indices, jump_table[start_indices]]
        jump_table = jump_table[jump_table]
    return np.bincount(start_indices)[:-1] > 0


def _find_segment_ends(
    low: np.ndarray, high: np.ndarray, forced_starts: np.ndarray, width: float
) -> np.ndarray:
    """Return the exclusive end index of the longest segment starting at each piece."""
    # Sparse table: level k holds the min and max of the 2**k pieces starting at each index.
    # Forced starts and the end sentinel have an infinite range, so no segment extends into them.
    sparse_table = []
    lows = np.r_[np.where(forced_starts, -np.inf, low), -np.inf]
    highs = np.r_[high, np.inf]
    with np.errstate(over="ignore"):
        while (highs - lows <= width).any():
            next_indices = np.minimum(
                np.arange(len(lows)) + 2 ** len(sparse_table), len(low)
            )
            sparse_table.append((lows, highs))
            lows, highs = np.minimum(lows, lows[next_indices]), np.maximum(
                highs, highs[next_indices]
            )
        end_indices = np.arange(1, len(low) + 1)
        for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
            new_low, new_high = np.minimum(low, lows[end_indices]), np.maximum(
                high, highs[end_indices]
            )
            fits = new_high - new_low <= width
            low, high, end_indices = (
                np.where(fits, new_low, low),
                np.where(fits, new_high, high),
                end_indices + fits * 2**level,
            )
    return end_indices


def _aggregate_pieces(pieces: pd.DataFrame, start_mask: np.ndarray) -> pd.DataFrame:
    start_indices = np.flatnonzero(start_mask)
    reducers = {
        "last": np.maximum,
        "samples": np.add,
        "low": np.minimum,
        "high": np.maximum,
    }
    return pieces.iloc[start_indices].assign(
        **{
            name: reducer.reduceat(pieces[name].to_numpy(), start_indices)
            for name, reducer in reducers.items()
        }
    )


def _merge_greedily(pieces: pd.DataFrame, width: float) -> pd.DataFrame:
    return _aggregate_pieces(pieces, _find_segment_starts(pieces, width))


def _merge_slice(part: pd.DataFrame, width: float) -> pd.DataFrame:
    """Reduce one slice of a dense block to the few pieces needed by the per-host greedy pass."""
    slice_id = part["slice"].iloc[0]
    samples_pdf = part.drop(columns="slice").sort_values("first", ignore_index=True)
    start_mask = _find_segment_starts(samples_pdf, width)
    if start_mask.sum() > _MAX_STANDALONE_SEGMENTS:
        # Only the first and last segments can still grow. The others are final and get their own ``part``.
        segments_pdf = _aggregate_pieces(samples_pdf, start_mask)
        indices = np.arange(len(segments_pdf))
        return segments_pdf.assign(
            must_start=indices > 0,
            part=np.where(
                (indices > 0) & (indices < indices[-1]), slice_id, _MAIN_PART
            ),
        )
    # Wherever the greedy pass starts, it splits a run that fits ``width`` at most once: at a new running min or max.
    values_by_segment = samples_pdf["low"].groupby(start_mask.cumsum())
    is_new_extreme = values_by_segment.cummin().diff().ne(
        0
    ) | values_by_segment.cummax().diff().ne(0)
    return _aggregate_pieces(samples_pdf, start_mask | is_new_extreme.to_numpy())


def segment_by_change_points(
    samples: DataFrame, min_minutes: int = 10, min_gain: float = 2000.0
) -> DataFrame:
    """Run binary segmentation on each host's minute means, splitting where the squared error drops most.

    A split must leave at least ``min_minutes`` means on each side and reduce the error by more than
    ``min_gain``. Each host's means are collected into one array, which is bounded at 8 MB per year.
    """

    def compute_segments(minutes: np.ndarray, means: np.ndarray) -> list[tuple]:
        bounds = _run_binary_segmentation(means, min_minutes, min_gain)
        return [
            (minutes[start], minutes[stop - 1], stop - start, means[start:stop].mean())
            for start, stop in bounds
        ]

    @pandas_udf(
        "array<struct<first: bigint, last: bigint, minutes: bigint, level: double>>"
    )
    def compute_segments_udf(minutes: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(map(compute_segments, minutes, means))

    history = sort_array(collect_list(struct("minute", "avg_value"))).alias("history")
    host_history_df = compute_minute_means(samples).groupBy("host").agg(history)
    return host_history_df.select(
        "host", inline(compute_segments_udf("history.minute", "history.avg_value"))
    ).select(
        "host",
        minute_start("first").alias("first_minute"),
        minute_start("last").alias("last_minute"),
        col("minutes").alias("minute_count"),
        col("level").alias("level_value"),
    )


def _run_binary_segmentation(
    values: np.ndarray, min_size: int, min_gain: float
) -> list[tuple[int, int]]:
    segments, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        size = stop - start
        left_sizes = np.arange(min_size, size - min_size + 1)
        prefix_sums = np.cumsum(values[start:stop] - values[start])
        gains = (
            size * prefix_sums[left_sizes - 1] - left_sizes * prefix_sums[-1]
        ) ** 2 / (float(size) * left_sizes * (size - left_sizes))
        if gains.max(initial=0.0) > min_gain:
            # Treat gains that differ only by rounding error as ties, and pick the earliest split.
            split_index = (
                start + left_sizes[np.argmax(gains >= gains.max() * (1 - 1e-12))]
            )
            pending += [(split_index, stop), (start, split_index)]
        else:
            segments.append((start, stop))
    return segments
