"""Benchmark decontamination: detect documents that contain exact or near-exact copies of benchmark items."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fleetgauge.llm.arrays import expand_group_indices, lists_by_row, run_starts
from fleetgauge.llm.cgk import MAX_PASSAGE_WORDS, PADDING, PassageIndex
from fleetgauge.llm.words import Words, map_texts, text_or_empty
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.sources.workspace import staged

# The benchmark is indexed and broadcast in blocks of about this much text. Each block requires one corpus scan.
BLOCK_BYTES = 4 * 2**20

_LEAKS_SCHEMA = "array<struct<item_id: long, edit_distance: long, first_word: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for fuzzy matching of document spans against benchmark items.

    Texts are compared word by word, ignoring case and ASCII punctuation. Up to ``edit_rate`` of an
    item's words may be inserted, deleted or substituted. Exact copies are always found, and recall
    at the maximum allowed edit distance is at least ``target_recall``. Every match is verified exactly.

    Items shorter than ``min_words`` words are skipped because they would match by chance. Items over
    64 words are split into equal-length passages, and a match on any passage counts for the item.
    """

    edit_rate: float = 0.15
    target_recall: float = 0.95
    min_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5
            and 0 < self.target_recall < 1
            and self.min_words >= 1
        ):
            raise ValueError(
                "need 0 <= edit_rate < 0.5, 0 < target_recall < 1 and min_words >= 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search the full text of each document for the items in ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row, with ``doc_id``, ``contaminated`` and ``leaks``. Each leak has the
    matched ``item_id``, its minimum ``edit_distance`` and ``first_word``, the offset of a matching window.

    Null and empty texts never match, as documents or as items. Null ids and duplicate rows get no
    special handling on either side. Other columns are ignored. An empty benchmark flags no
    documents, and an empty corpus produces empty output.
    """
    with_leaks = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    leaks = sort_array("leaks").alias("leaks")
    return with_leaks.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), leaks
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    return (
        _with_leaks(docs, benchmark, config).filter(size("leaks") == 0).select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``leaks``.

    A single benchmark block needs no shuffle. Multiple blocks are searched sequentially, and their
    matches are joined back on the text digest.
    """
    rows = docs.select(struct("*").alias("row"), "text")
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    num_blocks = (
        1 + (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) // BLOCK_BYTES
    )
    if num_blocks == 1:
        return rows.select("row", _find_block_leaks(items, config).alias("leaks"))

    rows = rows.withColumn("digest", sha2(text_or_empty(), 256))
    leak_dfs = []
    for block_idx in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        block_leaks = rows.select(
            "digest", _find_block_leaks(block, config).alias("leaks")
        )
        leak_dfs.append(
            staged(block_leaks.filter(size("leaks") > 0).distinct(), "leaks")
        )
    leaks = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("digest")
        .agg(flatten(collect_list("leaks")).alias("leaks"))
    )
    joined = skew_aware_join(rows, leaks, ["digest"], "left")
    return joined.select("row", coalesce("leaks", array()).alias("leaks"))


def _find_block_leaks(items: DataFrame, config: MatchConfig) -> Column:
    """Index one block of benchmark items and return a column of each text's matches against it."""
    table = (
        items.distinct()
        .toArrow()
        .sort_by([("item_id", "ascending"), ("text", "ascending")])
    )
    item_idx, passages, lengths = _split_into_passages(
        Words.folded(table["text"].combine_chunks()), config.min_words
    )
    if not len(item_idx):
        return array().cast(_LEAKS_SCHEMA)
    # The index is captured in the UDF closure, which Spark broadcasts. Unlike an explicit broadcast
    # variable, this doesn't require the package to be installed on the executors.
    index = PassageIndex(
        passages, lengths, config.edit_rate, config.target_recall, config.seed
    )
    item_ids = table["item_id"].combine_chunks()

    def search(texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        pad_length = 2 * MAX_PASSAGE_WORDS
        doc_offsets = words.bounds + pad_length * np.arange(1, len(texts) + 2)
        padded_words = np.full(doc_offsets[-1], PADDING)
        padded_words[np.arange(len(words)) + pad_length * (words.rows() + 1)] = (
            words.hashes()
        )

        start, passage, distance = index.search(padded_words).T
        row = np.searchsorted(doc_offsets, start, "right") - 1
        item = item_idx[passage]
        order = np.lexsort((start, distance, item, row))
        best_idx = order[run_starts(row[order], item[order])]
        return lists_by_row(
            row[best_idx],
            len(texts),
            item_id=item_ids.take(item[best_idx]),
            edit_distance=pa.array(distance[best_idx]),
            first_word=pa.array((start - doc_offsets[row])[best_idx]),
        )

    return map_texts(search, _LEAKS_SCHEMA)


def _split_into_passages(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into passages and return each passage's item index, padded row of word hashes and length."""
    num_parts = np.where(
        words.counts >= min_words, -(-words.counts // MAX_PASSAGE_WORDS), 0
    )
    item, part = expand_group_indices(num_parts)
    start, stop = (
        words.bounds[item] + words.counts[item] * i // num_parts[item]
        for i in (part, part + 1)
    )
    passage, offset = expand_group_indices(stop - start)
    passages = np.full((len(item), MAX_PASSAGE_WORDS), PADDING)
    passages[passage, offset] = words.hashes()[start[passage] + offset]
    return item, passages, stop - start
