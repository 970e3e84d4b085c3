"""Data skew handling: detect groups too large for one task and join on their keys without stragglers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from fleetgauge.sources.workspace import checkpoint_reliably

# A group with more rows than this is hot. All others fit comfortably in a task's memory.
HOT_ROWS = 100_000
# Broadcast limits (row count and key bytes) for tables with one row per hot group.
BROADCAST_GROUPS = 20_000
BROADCAST_BYTES = 8 * 2**20
SALTS = 1024


@dataclass(frozen=True)
class HotGroups:
    """The keys of a table's hot groups."""

    keys: Sequence[str]
    groups: DataFrame
    are_few: bool

    def look_up(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``rows`` to a lookup table that contains only hot keys, with at most one row each."""
        if self.are_few:
            return rows.join(broadcast(lookup_df), list(self.keys), how)
        return _salted_join(_with_salt(rows), lookup_df, self.keys, how, lit(SALTS))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup table of any size with one row per key. Only hot keys are salted."""
        # Compute the salt first, because flagging may shuffle rows to other partitions.
        flagged = self.flag(
            _with_salt(rows).withColumnRenamed("_salt", "_drawn")
        ).withColumnRenamed("_drawn", "_salt")
        num_salts = when(col("_is_hot"), SALTS).otherwise(1)
        return _salted_join(
            flagged, self.flag(lookup_df), [*self.keys, "_is_hot"], how, num_salts
        ).drop("_is_hot")

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add ``_is_hot`` to ``rows``."""
        return self.look_up(rows, self.groups.withColumn("_is_hot", lit(True))).fillna(
            {"_is_hot": False}
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those in hot groups and all others."""
        non_hot_rows = self.flag(rows).filter(~col("_is_hot")).drop("_is_hot")
        return self.look_up(rows, self.groups, "inner"), non_hot_rows


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotGroups | None:
    """Eagerly count rows per non-null key and return the hot groups, or ``None`` if there are none.

    ``weight`` names a column holding the number of rows each row represents. Composite keys that start
    with ``host`` can have nearly one group per row, so they are counted only for hosts that are hot.
    """
    if keys[0] == "host" and len(keys) > 1:
        if (hot_hosts := find_hot_groups(rows, ["host"], weight)) is None:
            return None
        rows, _ = hot_hosts.split(rows)
    group_size = F.sum(weight) if weight else count("*")
    hot_keys = (
        rows.groupBy(*keys)
        .agg(group_size.alias("_size"))
        .filter(col("_size") > HOT_ROWS)
        .select(*keys)
    )
    collected_keys = hot_keys.limit(BROADCAST_GROUPS + 1).toArrow()
    if collected_keys.num_rows == 0:
        return None
    if (
        collected_keys.num_rows <= BROADCAST_GROUPS
        and collected_keys.nbytes <= BROADCAST_BYTES
    ):
        return HotGroups(
            keys,
            rows.sparkSession.createDataFrame(collected_keys, hot_keys.schema),
            are_few=True,
        )
    return HotGroups(keys, checkpoint_reliably(hot_keys), are_few=False)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, salting hot keys across tasks."""
    hot_groups = find_hot_groups(rows, join_keys)
    return (
        hot_groups.join(rows, lookup_df, how)
        if hot_groups
        else rows.join(lookup_df, list(join_keys), how)
    )


def _with_salt(rows: DataFrame) -> DataFrame:
    """Add a deterministic ``_salt`` that is stable across task retries.

    Double columns are excluded from the hash because floating-point sums can differ on a retry.
    """
    stable_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("int", "bigint", "string", "timestamp")
    ]
    return rows.withColumn("_salt", F.hash(spark_partition_id(), *stable_cols))


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    salted_rows = rows.withColumn("_salt", pmod("_salt", num_salts))
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
