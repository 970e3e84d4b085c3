"""A counting quotient filter: a compact multiset of fingerprints that supports lossless merging."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.arrays import expand_group_indices, run_starts

SCHEMA = "quotient_bits long, remainder_bits long, occupieds binary, runends binary, counters binary, slots binary"
_MAX_LOAD = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A filter that uses a fingerprint's high bits (the quotient) as its home slot and stores only the remainder.

    Remainders with the same quotient form a sorted run, which starts at the home slot or immediately
    after the previous run. The n-th set bit of ``occupieds`` is the home slot of the run that ends at the
    n-th set bit of ``runends``. A repeated fingerprint is followed by the digits of ``count - 1``, in
    slots flagged by ``counters``, so a count of a billion needs only one or two extra slots.
    """

    quotient_bits: int
    remainder_bits: int
    occupieds: bytes
    runends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> QuotientFilter:
        """Build a filter from one or more sorted, distinct fingerprints (1 to 62 bits wide) and their counts."""
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD).bit_length(), fingerprint_bits - 1
        )
        remainder_bits = fingerprint_bits - quotient_bits
        _, count_bits = np.frexp(counts - 1)
        entry_idx, digit_idx = expand_group_indices(1 - (-count_bits // remainder_bits))
        shifted_counts = (counts[entry_idx] - 1) >> (
            remainder_bits * np.maximum(digit_idx - 1, 0)
        )
        values = np.where(digit_idx == 0, fingerprints[entry_idx], shifted_counts) & (
            2**remainder_bits - 1
        )

        quotients = fingerprints[entry_idx] >> remainder_bits
        offsets = np.arange(len(entry_idx))
        slot_idx = np.maximum.accumulate(quotients - offsets) + offsets
        slots = np.zeros(slot_idx[-1] + 1, "<i8")
        slots[slot_idx] = values
        packed = slots.view("8u1")[:, : _slot_bytes(remainder_bits)].tobytes()
        run_ends = slot_idx[np.roll(run_starts(quotients), -1)]
        return cls(
            quotient_bits,
            remainder_bits,
            _pack_bitmap(quotients),
            _pack_bitmap(run_ends),
            _pack_bitmap(slot_idx[digit_idx > 0]),
            packed,
        )

    @classmethod
    def merged(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge the filters' sorted runs and sum their counts. The filters may have different table sizes."""
        fingerprints, counts = np.concatenate([qf.entries() for qf in filters], axis=1)
        order = np.argsort(fingerprints, kind="mergesort")
        group_starts = np.flatnonzero(run_starts(fingerprints[order]))
        fingerprint_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order][group_starts],
            np.add.reduceat(counts[order], group_starts),
            fingerprint_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = _set_bit_positions(self.occupieds)
        ends = _set_bit_positions(self.runends)
        starts = np.maximum(quotients, np.r_[0, ends[:-1] + 1])
        run_idx, offsets = expand_group_indices(ends - starts + 1)
        slot_idx = starts[run_idx] + offsets
        width = _slot_bytes(self.remainder_bits)
        values = np.zeros(len(slot_idx), "<i8")
        values.view("8u1")[:, :width] = np.frombuffer(self.slots, np.uint8).reshape(
            -1, width
        )[slot_idx]

        entry_starts = np.flatnonzero(
            ~np.isin(slot_idx, _set_bit_positions(self.counters))
        )
        _, digit_idx = expand_group_indices(np.diff(entry_starts, append=len(slot_idx)))
        count_terms = np.where(
            digit_idx > 0,
            values << (self.remainder_bits * np.maximum(digit_idx - 1, 0)),
            0,
        )
        return quotients[run_idx[entry_starts]] << self.remainder_bits | values[
            entry_starts
        ], 1 + np.add.reduceat(count_terms, entry_starts)


def _slot_bytes(remainder_bits: int) -> int:
    return (remainder_bits + 7) // 8


def _pack_bitmap(positions: np.ndarray) -> bytes:
    return np.packbits(np.bincount(positions) > 0).tobytes()


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
