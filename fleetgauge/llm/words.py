"""Vectorized word tokenization of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.compute import binary_join_element_wise, utf8_lower
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from fleetgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_group_indices,
    run_starts,
    mix64,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tasks process text in chunks of this size so that their arrays fit in the CPU cache.
PIECE_BYTES = 2**20
CHUNK_ROWS = 2**12

_SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Tokenization modes, defined as byte translation tables that map every separator to a space.
VERBATIM = _build_separator_table(string.whitespace.encode())
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = _build_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()


class Words:
    """The words of a batch of texts, stored in one contiguous buffer. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]``, is followed
    by one added space, and has ``counts[t]`` words starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded = binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space, null_handling="replace"
        )
        _, offsets, content = padded.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.original = content[: self.offsets[-1]].to_pybytes()
        self.data = self.original.translate(translation_table) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != _SPACE, prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenize with Unicode lowercasing, also splitting on ASCII punctuation. Invalid UTF-8 is replaced."""
        try:
            lowered = utf8_lower(texts)
        except pa.ArrowInvalid:
            raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            lowered = utf8_lower(
                pa.array([text.decode(errors="replace") for text in raw])
            )
        return cls(lowered, ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self._load(self.starts, sizes) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(sizes > 8)
        word_indices, block_indices = expand_group_indices((sizes[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        byte_offsets = 8 * (block_indices + 1)
        blocks = self._load(
            self.starts[word_indices] + byte_offsets, sizes[word_indices] - byte_offsets
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks - byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def stem_hashes(self, sizes: Iterable[int]) -> list[np.ndarray]:
        """Return the hash of every word's prefix for each length in ``sizes`` (at most seven bytes)."""
        prefixes = self._load(self.starts, self.ends - self.starts)
        return [
            mix64(prefixes & _PREFIX_BYTE_MASKS[size] | size << 56) for size in sizes
        ]

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into chunks of about ``PIECE_BYTES``. Individual texts are never split, however long."""
    binary_texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary_texts.buffers()[1], np.int64, len(binary_texts), 8 * binary_texts.offset
    )
    chunk_starts = np.flatnonzero(
        run_starts(offsets // PIECE_BYTES, np.arange(len(texts)) // CHUNK_ROWS)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate the call in each filter on its result.
    return apply_in_chunks.asNondeterministic()(text_or_empty())
