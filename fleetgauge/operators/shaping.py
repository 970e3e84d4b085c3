"""Query plan optimisations for expensive per-row work, such as JSON parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    computed_cols: Sequence[Column | str],
) -> DataFrame:
    """Select ``passthrough_cols`` and ``computed_cols``, evaluating the latter exactly once per row.

    Catalyst would inline an expression into every filter that uses it, but it does not inline
    generator output. Filters on ``passthrough_cols`` are still pushed down to the scan.
    """
    packed = df.select(*passthrough_cols, struct(*computed_cols).alias("_computed"))
    return packed.select(*passthrough_cols, inline(array("_computed")))


def repartition_if_few_splits(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that has far fewer splits than cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 4 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
