"""NumPy helpers shared by the operators' executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def window_hashes(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Hash every sliding window of ``length`` items, given the hashes of all windows of ``current_length`` items."""
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length += step
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within its group, for contiguous groups of the given sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - (np.cumsum(sizes) - sizes)[group_idx]


def lists_by_row(
    row_idx: np.ndarray, row_count: int, **fields: pa.Array
) -> pa.ListArray:
    """Group items into one list of structs per row, preserving their order within each row."""
    order = np.argsort(row_idx, kind="stable")
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(order)
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[order], np.arange(row_count + 1)), items
    )


class HashSet:
    """A sorted set of hashes with a bitmap prefilter that rejects most non-members without a binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        prefix_bits = max(16, len(self.hashes).bit_length() + 3)
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the indices of the matches in ``hashes`` and in ``self.hashes``."""
        candidate_idx = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidate_idx]), len(self) - 1
        )
        is_member = self.hashes[positions] == hashes[candidate_idx]
        return candidate_idx[is_member], positions[is_member]
