"""Generalized suffix array and longest common prefix (LCP) construction using DataFrame operations.

A suffix's *rank* is the number of suffixes known to sort before it, so tied suffixes share a rank,
and a rank stays valid when its ties are broken later. Each prefix-doubling iteration breaks ties by
the rank of the suffix that starts where the sorted prefix ends. Suffixes that are no longer tied
are dropped from later iterations as soon as no other suffix can need their rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fleetgauge.llm.joins import join_salted, salted, aggregate_salted
from fleetgauge.operators import skew
from fleetgauge.sources.workspace import staged

# Skewed tie groups are split into 2**BLOCK_BITS ordered blocks, and the array into ranges of STRETCH slots.
BLOCK_BITS = 16
STRETCH = 2**10


def sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("position")


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Build the suffix and LCP arrays from a materialized table of ``sequence``, ``position`` and ``symbol``.

    A suffix ends at the first gap in its sequence's positions. Symbols are ordered by their hash,
    and equal suffixes by the hash of their sequence. Each sequence and position gets its zero-based
    array index ``slot``, and ``lcp``, the length of the prefix it shares with the previous slot.
    """
    ranked = _rank_by_doubling(symbols.select("sequence", "position", "symbol"))
    sequence_hash = xxhash64("sequence")
    tiebreakers = [sequence_hash, "sequence", "position"]
    with_offsets = _with_preceding_weight(
        ranked, lit(1), tiebreakers, _block_of_hash(sequence_hash)
    )
    suffixes = staged(
        with_offsets.withColumn("slot", col("rank") + col("before")), "suffix-array"
    )
    return _with_lcp(suffixes).select("sequence", "position", "slot", "lcp")


def lcp_intervals(suffixes: DataFrame, min_lcp: int) -> DataFrame:
    """Add ``interval``, the first slot of each suffix's LCP interval, to a materialized suffix array.

    An interval is a maximal run of slots in which adjacent suffixes share at least ``min_lcp`` symbols.
    """
    rows = suffixes.withColumn("stretch", floor(col("slot") / STRETCH))
    last_boundary = F.max(when(col("lcp") < min_lcp, col("slot")))
    boundaries = rows.groupBy("stretch").agg(last_boundary.alias("latest"))
    carry = _running_max(boundaries, "stretch", "latest").select(
        (col("stretch") + 1).alias("stretch"), "latest"
    )
    rows = rows.join(carry, "stretch", "left")
    interval_start = coalesce(
        last_boundary.over(Window.partitionBy("stretch").orderBy("slot")), "latest"
    )
    return rows.withColumn("interval", interval_start).drop("stretch", "latest")


def _running_max(rows: DataFrame, order: str, value: str) -> DataFrame:
    """Compute a global running maximum. The single-partition step sees only one row per 2**BLOCK_BITS."""
    rows = rows.withColumn("block", shiftright(order, BLOCK_BITS))
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = rows.groupBy("block").agg(
        F.max(F.max(value)).over(preceding_blocks).alias("carry")
    )
    max_in_block = F.max(value).over(Window.partitionBy("block").orderBy(order))
    return rows.join(carry, "block").withColumn(value, greatest(max_in_block, "carry"))


def _rank_by_doubling(symbols: DataFrame) -> DataFrame:
    """Return the suffixes with their ``length`` and final ``rank``, computed by prefix doubling.

    ``split_at`` is the sorted prefix length at which a rank was split from the previous rank, so
    the two share at least that many symbols, and fewer than twice as many. After the first
    iteration, ``symbol`` and ``preceding`` hold symbol ranks, which reduces the shuffled row size.
    """
    num_symbols = symbols.count()
    position = col("position")
    is_last = ~lead(position).over(sequence_window()).eqNullSafe(position + 1)
    end = F.min(when(col("is_last"), position + 1)).over(
        Window.partitionBy("sequence").orderBy(position.desc())
    )
    rows = (
        symbols.withColumn("is_last", is_last)
        .withColumn("length", end - position)
        .drop("is_last")
    )
    initial_cols = {"rank": lit(0).cast("long"), "split_at": lit(0), "tied": lit(True)}
    block = _block_of_hash(xxhash64("key")) if num_symbols > skew.HOT_ROWS else None
    rows = _refine_ranks(
        rows.withColumnRenamed("symbol", "key").withColumns(initial_cols),
        0,
        [xxhash64("key"), "key"],
        block,
    )
    rows = rows.withColumns(
        {"symbol": col("rank"), "preceding": lit(None).cast("long")}
    )

    finalized_dfs, prefix_len = [], 1
    while True:
        rows = staged(rows, "suffix-ranks")
        finalized_dfs.append(
            rows.filter("ties IS NOT NULL AND NOT tied").drop("ties", "tied")
        )
        max_ties = rows.filter("tied").agg(F.max("ties")).first()[0]
        if max_ties is None:
            return reduce(DataFrame.unionByName, finalized_dfs)

        if prefix_len == 1:
            is_adjacent = lag(position).over(sequence_window()) == position - 1
            rows = rows.withColumn(
                "preceding", when(is_adjacent, lag("symbol").over(sequence_window()))
            )
        next_rank = when(
            col("length") > prefix_len, lead("rank", prefix_len).over(sequence_window())
        ).otherwise(-1)
        rows = rows.withColumns(
            {"key": next_rank, "needed": F.max("tied").over(sequence_window())}
        )
        block = (
            shiftright("key", max(num_symbols.bit_length() - BLOCK_BITS, 0))
            if max_ties > skew.HOT_ROWS
            else None
        )
        rows = _refine_ranks(
            rows.filter("needed").drop("needed", "ties"), prefix_len, ["key"], block
        )
        prefix_len *= 2


def _refine_ranks(
    rows: DataFrame,
    prefix_len: int,
    order: Sequence[Column | str],
    block: Column | None,
) -> DataFrame:
    """Break ties within each rank by ``key``. Only distinct keys are sorted, never the rows themselves."""
    rows = salted(rows, "sequence", "position")
    agg_exprs = count("*").alias("ties"), F.max("length").alias("longest")
    groups = _with_preceding_weight(
        aggregate_salted(rows.filter("tied"), ["rank", "key"], *agg_exprs),
        col("ties"),
        order,
        block,
    )
    rank_offset = coalesce("before", lit(0))
    updated_cols = {
        "rank": col("rank") + rank_offset,
        "split_at": when(rank_offset > 0, prefix_len).otherwise(col("split_at")),
        "tied": col("tied")
        & (col("ties") > 1)
        & (col("longest") > max(2 * prefix_len, 1)),
    }
    joined = join_salted(rows, groups, ["rank", "key"], "left")
    return joined.withColumns(updated_cols).drop("key", "_salt", "before", "longest")


def _with_preceding_weight(
    rows: DataFrame, weight: Column, order: Sequence[Column | str], block: Column | None
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per rank. ``block`` range-partitions skewed ranks."""

    def cumulative_window(*keys: str, order_by: Sequence[Column | str]) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if block is None:
        return rows.withColumn(
            "before",
            F.sum(weight).over(cumulative_window("rank", order_by=order)) - weight,
        )
    rows = rows.withColumn("block", block)
    carry = F.sum(F.sum(weight)).over(
        cumulative_window("rank", order_by=["block"])
    ) - F.sum(weight)
    with_carry = rows.join(
        rows.groupBy("rank", "block").agg(carry.alias("carry")), ["rank", "block"]
    )
    sum_in_block = (
        F.sum(weight).over(cumulative_window("rank", "block", order_by=order)) - weight
    )
    return with_carry.withColumn("before", col("carry") + sum_in_block).drop(
        "block", "carry"
    )


def _block_of_hash(hash_col: Column) -> Column:
    return shiftright(hash_col, 64 - BLOCK_BITS)


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing symbols only for irreducible pairs: adjacent suffixes that can't be extended left.

    Any other pair's LCP is one less than that of the pair starting one position earlier. This bounds
    the total comparisons at O(n log n) (Karkkainen, Manzini and Puglisi, 2009).
    """
    neighbour = struct("sequence", "position", "length", "preceding").alias("neighbour")
    pairs = suffixes.join(
        suffixes.select((col("slot") + 1).alias("slot"), neighbour), "slot"
    )
    extends_left = coalesce(col("preceding") == col("neighbour.preceding"), lit(False))
    irreducible_pairs = pairs.filter(
        (col("before") == 0) & (col("split_at") > 1) & ~extends_left
    )
    measured_lcps = _measure_common_prefix(
        irreducible_pairs, suffixes.select("sequence", "position", "symbol")
    )

    known_lcp = when(col("before") > 0, col("length")).when(
        col("split_at") <= 1, col("split_at")
    )
    match_end = last(
        col("position") + coalesce(known_lcp, "measured"), ignorenulls=True
    ).over(sequence_window())
    return suffixes.join(measured_lcps, ["sequence", "position"], "left").withColumn(
        "lcp", match_end - col("position")
    )


def _measure_common_prefix(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute ``measured``, the LCP of each suffix and its neighbour, within the bounds given by ``split_at``."""
    start = struct("sequence", "position")
    neighbour_start = struct("neighbour.sequence", "neighbour.position")
    max_lcp = least(2 * col("split_at") - 1, "length", "neighbour.length")
    steps = pairs.withColumn("step", explode(sequence("split_at", max_lcp)))
    lookups = steps.select(
        start.alias("start"),
        max_lcp.alias("most"),
        "step",
        inline(array(start, neighbour_start)),
    )
    with_symbols = lookups.withColumn(
        "position", col("position") + col("step") - 1
    ).join(symbols, ["sequence", "position"])
    by_step = with_symbols.repartition("start").groupBy("start", "most", "step")
    comparisons = by_step.agg((count_distinct("symbol") > 1).alias("differs"))
    lcp = F.min(when(col("differs"), col("step") - 1).otherwise(col("most")))
    return (
        comparisons.groupBy("start")
        .agg(lcp.alias("measured"))
        .select("start.*", "measured")
    )
