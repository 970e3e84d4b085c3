"""Edit-distance search over word sequences, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step
outputs the current word, and a random bit that depends only on the step and that word decides
whether to advance. Two walks misaligned by an edit tend to resynchronize, so sequences with a small
edit distance agree on many coordinates. Each repetition has its own hash functions and samples a
few coordinates as its LSH key.
"""

from __future__ import annotations

import numpy as np

from fleetgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    combine_hashes,
    distinct,
    expand_group_indices,
    mix64,
)

# Padding token, used past the end of a passage or window and between documents.
PADDING = np.uint64(0)
MAX_PASSAGE_WORDS = 64
SAMPLED_COORDINATES = 3
REPETITION_CHOICES = (8, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 1024)
RECALL_TRIALS = 500
# Number of walks and of alignments computed per batch.
_WALK_BATCH_SIZE = 2**15
_ALIGNMENT_BATCH_SIZE = 2**10


class Embedding:
    """A CGK embedding with independent hash functions and sampled coordinates for each repetition."""

    def __init__(self, repetitions: int, seed: int):
        rng = np.random.default_rng(seed)
        self.repetitions = repetitions
        self._coins = (
            rng.integers(0, 2**32, (2 * MAX_PASSAGE_WORDS, repetitions, 1), np.uint32)
            | 1
        )
        self._samples = rng.random((SAMPLED_COORDINATES, repetitions))

    def walk(
        self, words: np.ndarray, starts: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return each walk's word offset, indexed by (step, repetition, start). A word takes two steps on average."""
        window_words = (
            words[starts[:, None] + np.arange(max_length + 1)].astype(np.uint32).ravel()
        )
        window_starts = np.arange(len(starts)) * (max_length + 1)
        walk_offsets = np.zeros(
            (2 * max_length, self.repetitions, len(starts)), np.uint8
        )
        for step in range(1, len(walk_offsets)):
            should_advance = (
                window_words[window_starts + walk_offsets[step - 1]] * self._coins[step]
                >= 2**31
            )
            np.minimum(
                walk_offsets[step - 1] + should_advance,
                max_length,
                out=walk_offsets[step],
            )
        return walk_offsets

    def keys(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        walk_offsets: np.ndarray,
        selected: np.ndarray,
        length: int,
    ) -> np.ndarray:
        """Return LSH keys for the ``length``-word windows at ``starts[selected]``, indexed by (repetition, window)."""
        repetition_idx = np.arange(self.repetitions)
        keys = (repetition_idx * (MAX_PASSAGE_WORDS + 1) + length).view(np.uint64)[
            :, None
        ]
        for steps in (self._samples * 2 * length).astype(int):
            offsets = walk_offsets[steps, repetition_idx][:, selected]
            keys = keys * GOLDEN_RATIO_64 + np.where(
                offsets < length, words[starts[selected] + offsets], PADDING
            )
        return mix64(keys)

    def keys_of_rows(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return LSH keys for the first ``lengths`` words of each row, indexed by (repetition, row)."""
        words = np.r_[rows.ravel(), PADDING]
        keys = np.zeros((self.repetitions, len(rows)), np.uint64)
        for batch in _chunks(
            np.arange(len(rows)), _WALK_BATCH_SIZE // self.repetitions
        ):
            starts = batch * rows.shape[1]
            walk_offsets = self.walk(words, starts, int(lengths[batch].max()))
            for length in distinct(lengths[batch]).tolist():
                selected = np.flatnonzero(lengths[batch] == length)
                keys[:, batch[selected]] = self.keys(
                    words, starts, walk_offsets, selected, length
                )
        return keys


class PassageIndex:
    """An inverted index from LSH keys to passages, each stored as a padded row of word hashes.

    A match may have up to ``edit_rate`` of the passage's words inserted, deleted or substituted.
    The index uses the fewest repetitions that reach ``target_recall`` on sampled passages with the
    maximum allowed number of random edits. Exact copies are always found.
    """

    def __init__(
        self,
        passages: np.ndarray,
        lengths: np.ndarray,
        edit_rate: float,
        target_recall: float,
        seed: int,
    ):
        self.passages = passages
        self.lengths = lengths
        self.edit_rate = edit_rate
        self.embedding, self.recall = self._calibrate(target_recall, seed)
        keys = self.embedding.keys_of_rows(passages, lengths).ravel()
        order = np.argsort(keys)
        self._keys = HashSet(keys)
        self._postings = (order % len(passages)).astype(np.int32)
        self._posting_bounds = np.r_[
            np.searchsorted(keys[order], self._keys.hashes), len(keys)
        ]
        self._word_pairs = HashSet(
            combine_hashes(passages[:, :-1], passages[:, 1:])[
                passages[:, 1:] != PADDING
            ]
        )
        self._window_lengths = distinct(lengths).tolist()

    def search(self, words: np.ndarray) -> np.ndarray:
        """Return (start, passage index, edit distance) rows for the windows of ``words`` that match a passage.

        ``words`` needs ``2 * MAX_PASSAGE_WORDS`` padding tokens before, between and after documents.
        Windows that share too few bigrams with the passages to match are pruned before embedding.
        """
        matches = [np.zeros((0, 3), np.int64)]
        bigram_hits = np.zeros(len(words), np.uint8)
        bigram_hits[
            1 + self._word_pairs.find(combine_hashes(words[:-1], words[1:]))[0]
        ] = 1
        # The uint8 prefix sums overflow, but their differences over a window are still correct.
        prefix_sums = np.cumsum(bigram_hits, dtype=np.uint8)
        count = len(words) - MAX_PASSAGE_WORDS
        is_candidate = np.zeros(count, bool)
        for length in self._window_lengths:
            is_candidate |= prefix_sums[length - 1 :][:count] - prefix_sums[
                :count
            ] >= self._pairs_needed(length)
        starts = np.flatnonzero(is_candidate & (words[:count] != PADDING))
        for batch in _chunks(starts, _WALK_BATCH_SIZE // self.embedding.repetitions):
            for candidates in _chunks(
                self._collisions(words, batch, prefix_sums), _ALIGNMENT_BATCH_SIZE
            ):
                start, passage = np.divmod(candidates, len(self.passages))
                distance = self._edit_distances(words, start, passage)
                matches.append(
                    np.c_[start, passage, distance][
                        distance <= self._allowed(self.lengths[passage])
                    ]
                )
        return np.concatenate(matches)

    def _allowed(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)

    def _pairs_needed(self, length: int) -> int:
        """Return the minimum number of shared bigrams for a match, given that an edit changes at most two."""
        return max(length - 1 - 2 * int(self._allowed(length)), 0)

    def _collisions(
        self, words: np.ndarray, starts: np.ndarray, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Return the (start, passage) pairs that share a key in any repetition, each packed into one integer."""
        walk_offsets = self.embedding.walk(words, starts, self._window_lengths[-1])
        pairs = [np.zeros(0, np.int64)]
        for length in self._window_lengths:
            idx = np.flatnonzero(
                prefix_sums[starts + length - 1] - prefix_sums[starts]
                >= self._pairs_needed(length)
            )
            if len(idx):
                hits, buckets = self._keys.find(
                    self.embedding.keys(
                        words, starts, walk_offsets, idx, length
                    ).ravel()
                )
                hit, offset = expand_group_indices(
                    self._posting_bounds[buckets + 1] - self._posting_bounds[buckets]
                )
                passage_idx = self._postings[
                    self._posting_bounds[buckets[hit]] + offset
                ]
                pairs.append(
                    distinct(
                        starts[idx[hits[hit] % len(idx)]] * len(self.passages)
                        + passage_idx
                    )
                )
        return np.concatenate(pairs)

    def _edit_distances(
        self, words: np.ndarray, starts: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        """Return the minimum edit distance from each passage to any span of words in or around its window."""
        lengths = self.lengths[passage_idx]
        margin = int(self._allowed(self._window_lengths[-1]))
        context = words[
            starts[:, None] + np.arange(-margin, self._window_lengths[-1] + 2 * margin)
        ]
        columns = np.arange(context.shape[1] + 1, dtype=np.int16)
        costs = np.zeros((len(starts), len(columns)), np.int16)
        distances = np.zeros(len(starts), np.int64)
        for prefix_length in range(1, lengths.max() + 1):
            substitution_costs = costs[:, :-1] + (
                context != self.passages[passage_idx, prefix_length - 1, None]
            )
            costs += 1
            np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
            costs = np.minimum.accumulate(costs - columns, axis=1) + columns
            distances[lengths == prefix_length] = costs[lengths == prefix_length].min(
                axis=1
            )
        return distances

    def _calibrate(self, target_recall: float, seed: int) -> tuple[Embedding, float]:
        rng = np.random.default_rng(seed)
        sample_idx = rng.integers(0, len(self.passages), RECALL_TRIALS)
        originals = self.passages[sample_idx]
        lengths = self.lengths[sample_idx]
        edited = np.stack(
            [
                _apply_random_edits(row, n, self._allowed(n), rng)
                for row, n in zip(originals, lengths)
            ]
        )
        for repetitions in REPETITION_CHOICES:
            embedding = Embedding(repetitions, seed)
            collisions = embedding.keys_of_rows(
                originals, lengths
            ) == embedding.keys_of_rows(edited, lengths)
            if (recall := float(collisions.any(axis=0).mean())) >= target_recall:
                return embedding, recall
        raise ValueError(
            f"a recall of {target_recall} is out of reach at an edit rate of {self.edit_rate}"
        )


def _apply_random_edits(
    row: np.ndarray, length: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of a padded row with random word substitutions, insertions and deletions."""
    words = row[:length].tolist()
    for num_deleted, num_inserted in rng.choice([(1, 1), (0, 1), (1, 0)], num_edits):
        position = rng.integers(len(words))
        words[position : position + num_deleted] = rng.integers(
            1, 2**64, num_inserted, np.uint64
        ).tolist()
    return np.array([*words, *[PADDING] * len(row)][: len(row)], np.uint64)


def _chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
