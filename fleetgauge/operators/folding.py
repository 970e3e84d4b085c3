"""Constant-memory sequential folds over sorted rows, where each step depends on the previous one."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def merge_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    merge_fn: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Sort the rows of each key and combine adjacent rows with ``merge_fn``, preserving the schema.

    ``merge_fn`` receives one Arrow batch at a time, which may contain many keys. Its last output row
    may be incomplete, so that row is carried over and prepended to the next batch.
    """

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover: list[pd.DataFrame] = []
        for pdf in batches:
            merged_pdf = merge_fn(pd.concat([*carryover, pdf], ignore_index=True))
            carryover = [merged_pdf.iloc[-1:]]
            yield merged_pdf.iloc[:-1]
        yield from carryover

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_cols)
        .mapInPandas(merge_partition, df.schema)
    )


def mark_group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each key in a sorted pandas DataFrame."""
    keys_pdf = pdf[list(keys)]
    return keys_pdf.ne(keys_pdf.shift()).any(axis=1).to_numpy()
