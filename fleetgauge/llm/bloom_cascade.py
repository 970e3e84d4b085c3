"""A Bloom filter cascade for exact membership tests over a known universe of keys.

Level 0 stores the member keys. Level 1 stores the non-members that are false positives at level 0,
level 2 the members that are false positives at level 1, and so on until a level has none. A key
is a member if the first level that rejects it has an odd index (Larisch et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from fleetgauge.llm.arrays import combine_hashes, mix64
from fleetgauge.sources.workspace import staged

# The cascade is broadcast, so the build fails if it would exceed this size.
MAX_BYTES = 128 * 2**20
# Number of member keys that fit in MAX_BYTES regardless of universe size. Larger sets need multiple cascades.
KEYS_PER_CASCADE = 8_000_000
# A level with k probes has a false positive rate of 1 in 2**k.
MIN_PROBES = 3
MAX_LEVELS = 64


def hashed(key: Column) -> Column:
    """Hash a key to 128 bits, as a struct of ``high`` and ``low`` halves."""
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


@dataclass(frozen=True)
class BloomLevel:
    """Parameters of one Bloom filter of ``size`` 64-bit words. ``depth`` is used as the hash seed."""

    depth: int
    probes: int
    size: int

    def bits(self, high: np.ndarray, low: np.ndarray, probe: int) -> np.ndarray:
        return mix64(combine_hashes(mix64(high + self.depth), low) + probe) % (
            64 * self.size
        )


class BloomCascade:
    """A sequence of Bloom filter levels, each paired with its bit array stored as 64-bit words."""

    def __init__(
        self, spark: SparkSession, levels: Sequence[tuple[BloomLevel, np.ndarray]]
    ):
        self.levels = list(levels)
        self.nbytes = sum(words.nbytes for _, words in levels)
        self._shared = spark.sparkContext.broadcast([words for _, words in levels])

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with hashed keys in a ``key`` column.

        ``universe`` is scanned once and may contain duplicates. Only its keys that pass the first
        level are shuffled, to identify the false positives. That level is sized from ``universe_size``
        so that the expected false positives don't outnumber the members.
        """
        spark = members.sparkSession
        included = staged(members.distinct(), "listed-keys")
        cascade = cls(spark, [])
        excluded = universe
        excluded_count = universe_size
        while included_count := included.count():
            depth = len(cascade.levels)
            probes = max((excluded_count // included_count).bit_length(), MIN_PROBES)
            level = BloomLevel(
                depth,
                probes,
                size=math.ceil(included_count * probes / math.log(2) / 64),
            )
            if depth == MAX_LEVELS or cascade.nbytes + 8 * level.size > MAX_BYTES:
                raise ValueError(
                    f"the cascade would exceed {MAX_LEVELS} levels or {MAX_BYTES} bytes"
                )
            cascade = cls(
                spark, [*cascade.levels, (level, _build_filter_words(included, level))]
            )
            false_positives = excluded.filter(
                cascade._levels_passed(array("key"))[0] > depth
            ).distinct()
            false_positives = (
                false_positives
                if depth
                else false_positives.join(included, "key", "left_anti")
            )
            included, excluded, excluded_count = (
                staged(false_positives, "false-positives"),
                included,
                included_count,
            )
        return cascade

    def contains(self, keys: Column) -> Column:
        """Test each hashed key in an array for membership. The keys must belong to the universe."""
        return transform(
            self._levels_passed(keys), lambda levels_passed: levels_passed % 2 == 1
        )

    def _levels_passed(self, keys: Column) -> Column:
        levels = [level for level, _ in self.levels]
        broadcast_words = self._shared

        @arrow_udf("array<int>")
        def count_levels(key_lists: pa.Array) -> pa.Array:
            high, low = _split_key_halves(key_lists.flatten())
            levels_passed = np.zeros(len(high), np.int32)
            active_idx = np.arange(len(high))
            for level, words in zip(levels, broadcast_words.value):
                for probe in range(level.probes):
                    bits = level.bits(high[active_idx], low[active_idx], probe)
                    active_idx = active_idx[words[bits // 64] >> bits % 64 & 1 == 1]
                levels_passed[active_idx] += 1
            return pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(key_lists.value_lengths())], levels_passed
            )

        return count_levels.asNondeterministic()(keys)


def _build_filter_words(keys: DataFrame, level: BloomLevel) -> np.ndarray:
    """Build a level's bit array. Bits are aggregated in Spark, so only the final words are collected to the driver."""

    @arrow_udf("array<long>")
    def hash_to_bits(batch: pa.Array) -> pa.Array:
        bits = np.column_stack(
            [
                level.bits(*_split_key_halves(batch), probe)
                for probe in range(level.probes)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(bits) + 1) * level.probes, bits.ravel().view(np.int64)
        )

    bits = keys.select(explode(hash_to_bits("key")).alias("bit"))
    bitmask = bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("ones")
    nonzero_words = (
        bits.groupBy(shiftright("bit", 6).alias("word")).agg(bitmask).toArrow()
    )
    words = np.zeros(level.size, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["ones"].to_numpy().view(np.uint64)
    )
    return words


def _split_key_halves(keys: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in keys.flatten()]
