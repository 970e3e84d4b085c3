"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Maximum row count for broadcasting a table of narrow, fixed-width rows. Larger tables are shuffled.
BROADCAST_ROWS = 500_000
# Number of salts, limited so that a group's salt bitmask fits in one positive long.
SALTS = 63


def salted(rows: DataFrame, *salt_cols: str) -> DataFrame:
    """Add the ``_salt`` column for ``aggregate_salted`` and ``join_salted``. It is stable across task retries."""
    return rows.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(SALTS)).cast("int"))


def aggregate_salted(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate salted rows by key, recording each group's salts in the ``_salts`` bitmask."""
    return rows.groupBy(*keys).agg(
        *aggregates, bit_or(expr("shiftleft(1L, _salt)")).alias("_salts")
    )


def join_salted(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group's aggregates from ``aggregate_salted``.

    Each aggregate row is replicated once per salt its group uses. This spreads hot keys across many
    tasks, never replicates a small group beyond its row count, and needs no skew detection pass.
    """
    salt_mask = col("_salts")
    decoded_salts = F.filter(
        sequence(lit(0), lit(SALTS - 1)), lambda salt: bit_get(salt_mask, salt) == 1
    )
    used_salts = when(
        bit_count(salt_mask) == 1, array(bit_count(salt_mask - 1))
    ).otherwise(decoded_salts)
    return rows.join(
        aggregated_df.withColumn("_salt", explode(used_salts)).drop("_salts"),
        [*keys, "_salt"],
        how,
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table of fixed-width rows is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (matched, unmatched) rows from a null-safe join on ``doc_id`` with the materialized ``ids`` table."""
    lookup_df = ids.select(col("doc_id").alias("listed_id"))
    lookup_df = broadcast(lookup_df) if is_broadcastable(ids) else lookup_df
    join_condition = docs["doc_id"].eqNullSafe(lookup_df["listed_id"])
    return docs.join(lookup_df, join_condition, "left_semi"), docs.join(
        lookup_df, join_condition, "left_anti"
    )
