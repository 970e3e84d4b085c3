"""Detect license notices in documents using a positional index of each template's rarest words.

The first pass computes the document frequency of every template word. Each template is then indexed by
its words with the highest inverse document frequency (IDF) and their offsets. The second pass intersects
the positions of those words in a document by relative offset. Key phrases and the remaining words are
checked only at candidate positions where a majority of the rare words align.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import HashSet, distinct, lists_by_row
from fleetgauge.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from fleetgauge.llm.words import (
    ALPHANUMERIC,
    Words,
    map_texts,
    chunk_slices,
    text_or_empty,
)

RARE_WORDS = 3
_MATCH_SCHEMA = "struct<template: int, label: string, word: long, score: double>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
    min_score: float = 0.75,
    slop: int = 3,
) -> DataFrame:
    """Find all license template matches in each document. Only word counts are shuffled.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match
    must contain every key phrase verbatim and a majority of the template's three rarest words. Its
    ``score``, the matched fraction of the template's total IDF, must be at least ``min_score``. Words and
    phrases may be up to ``slop`` words from their expected position relative to the first key phrase.

    Returns one row per input row with ``doc_id``, ``n_words`` and ``matches``. Each match holds the
    ``template`` index, the ``label``, the ``word`` offset of its first key phrase, and the ``score``.

    Null text is treated as empty. Null IDs and duplicate rows are scanned and counted like any other row.
    Other columns are ignored, and empty input returns an empty result.
    """
    vocabulary = HashSet(
        np.concatenate([_hash_words(template.text) for template in templates])
    )
    idf = _inverse_document_frequencies(docs, vocabulary)
    template_index = [
        _IndexedTemplate.of(template, vocabulary, idf) for template in templates
    ]
    gap = 2 * (max(len(entry.words) for entry in template_index) + slop)
    labels = pa.array([template.label for template in templates])

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        word_index = _PositionalIndex(words, vocabulary, gap)
        results = [
            entry.matches(word_index, slop, min_score) for entry in template_index
        ]
        template_ids = np.repeat(
            np.arange(len(template_index), dtype=np.int32),
            [len(starts) for starts, _ in results],
        )
        starts, scores = map(np.concatenate, zip(*results))
        row_idx = np.searchsorted(word_index.origins, starts, "right") - 1
        matches = lists_by_row(
            row_idx,
            len(texts),
            template=pa.array(template_ids),
            label=labels.take(template_ids),
            word=pa.array(starts - word_index.origins[row_idx]),
            score=pa.array(scores),
        )
        return pa.StructArray.from_arrays(
            [words.counts, matches], ["n_words", "matches"]
        )

    scan_result = map_texts(
        scan_batch, f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>"
    )
    return docs.select("doc_id", scan_result.alias("scanned")).select(
        "doc_id", "scanned.*"
    )


def _hash_words(text: str) -> np.ndarray:
    return Words(pa.array([text]), ALPHANUMERIC).hashes()


def _inverse_document_frequencies(docs: DataFrame, vocabulary: HashSet) -> np.ndarray:
    """Compute each word's IDF over all documents. Each task emits one count per word, plus its document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in chunk_slices(batch["text"]):
                words = Words(batch["text"][chunk], ALPHANUMERIC)
                positions, word_ids = vocabulary.find(words.hashes())
                np.add.at(
                    counts,
                    distinct(words.rows()[positions] * len(counts) + word_ids)
                    % len(counts),
                    1,
                )
        yield pa.record_batch([np.arange(len(counts)), counts], ["word", "docs"])

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_doc_frequencies, "word long, docs long"
    )
    totals = (
        partial_counts_df.groupBy("word").agg(F.sum("docs").alias("docs")).toArrow()
    )
    counts = np.bincount(
        totals["word"].to_numpy(), totals["docs"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


class _PositionalIndex:
    """Inverted index of vocabulary word positions. Positions are global to the batch, with gaps between texts."""

    def __init__(self, words: Words, vocabulary: HashSet, gap: int):
        self.origins = words.bounds + gap * np.arange(1, len(words.bounds) + 1)
        self._span = self.origins[-1]
        positions, word_ids = vocabulary.find(words.hashes())
        postings = (
            word_ids * self._span
            + positions
            + gap * np.searchsorted(words.bounds, positions, "right")
        )
        self._postings = np.r_[np.sort(postings), np.iinfo(np.int64).max]

    def of(self, word_id: int) -> np.ndarray:
        start, stop = np.searchsorted(
            self._postings, [word_id * self._span, (word_id + 1) * self._span]
        )
        return self._postings[start:stop] - word_id * self._span

    def has(
        self, word_ids: np.ndarray, positions: np.ndarray, slop: int = 0
    ) -> np.ndarray:
        """Return whether each word occurs within ``slop`` words of its expected position."""
        search_keys = word_ids * self._span + positions
        return (
            self._postings[np.searchsorted(self._postings, search_keys - slop)]
            <= search_keys + slop
        )


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's word IDs and IDF weights, with the offsets of its rare words and key phrases."""

    words: np.ndarray
    idf: np.ndarray
    rare: np.ndarray
    phrases: list[np.ndarray]

    @classmethod
    def of(
        cls, template: LicenseTemplate, vocabulary: HashSet, idf: np.ndarray
    ) -> _IndexedTemplate:
        hashes, phrases = _hash_words(template.text), []
        for phrase in map(_hash_words, template.key_phrases or [template.text]):
            starts = [
                i
                for i in range(len(hashes))
                if np.array_equal(hashes[i : i + len(phrase)], phrase)
            ]
            if not (len(phrase) and starts):
                raise ValueError(
                    f"a key phrase of {template.label} is empty, or not in its text"
                )
            phrases.append(starts[0] + np.arange(len(phrase)))
        _, word_ids = vocabulary.find(hashes)
        return cls(
            word_ids,
            idf[word_ids],
            np.argsort(-idf[word_ids], kind="stable")[:RARE_WORDS],
            phrases,
        )

    def matches(
        self, word_index: _PositionalIndex, slop: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of the first key phrase and the score for each match."""
        shifts = np.arange(-slop, slop + 1)
        candidates = np.concatenate(
            [word_index.of(self.words[offset]) - offset for offset in self.rare]
        )
        candidates = distinct((candidates[:, None] + shifts).ravel())[:, None]
        rare_word_hits = word_index.has(
            self.words[self.rare], candidates + self.rare, slop
        ).sum(axis=1)
        candidates = candidates[2 * rare_word_hits > len(self.rare)]

        first_phrase, *other_phrases = self.phrases
        candidates = candidates[
            word_index.has(self.words[first_phrase], candidates + first_phrase).all(
                axis=1
            )
        ]
        for phrase in other_phrases:
            has_phrase = word_index.has(
                self.words[phrase], (candidates + shifts)[..., None] + phrase
            ).all(axis=2)
            candidates = candidates[has_phrase.any(axis=1)]
        is_missing = ~word_index.has(
            self.words, candidates + np.arange(len(self.words)), slop
        )
        scores = 1 - (is_missing * self.idf).sum(axis=1) / self.idf.sum()
        return (
            candidates[scores >= min_score, 0] + first_phrase[0],
            scores[scores >= min_score],
        )
