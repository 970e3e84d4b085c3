"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from fleetgauge.llm.arrays import expand_group_indices
from fleetgauge.llm.components import component_roots
from fleetgauge.llm.hamming_trie import find_spanning_edges
from fleetgauge.llm.joins import join_salted, salted, split_by_ids, aggregate_salted
from fleetgauge.llm.words import LOWER_CASE, Words, map_texts
from fleetgauge.sources.workspace import staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, and is weighted by its frequency. A shorter text forms a single shingle. A text
    that is null or has no words has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = Words(texts, LOWER_CASE)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        rows, positions = expand_group_indices(shingle_counts)
        starts = words.bounds[rows] + positions
        hashes = _phrase_hashes(
            words, starts, np.minimum(starts + shingle_words, words.bounds[rows + 1])
        )
        byte_histograms = [
            np.bincount(256 * rows + byte, minlength=256 * len(texts))
            for byte in hashes.view("8u1").T
        ]
        bit_counts = np.hstack(
            [
                histogram.reshape(-1, 256) @ _BITS_OF_BYTE
                for histogram in byte_histograms
            ]
        )
        return pa.array(
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        )

    return map_texts(compute_simhash, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the component) and ``component_size``. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint zero, so they share a component. Duplicate rows and rows with
    a null id are regular members; a component with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with all its columns unchanged.

    The row with the smallest id (nulls last) is kept, with ties broken by the smallest text.
    """
    members = staged(
        _assign_components(docs, shingle_words, max_distance), "near-copies"
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = members.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max(is_canonical).alias("leads")
    )
    duplicate_ids = staged(id_stats.filter("rows > 1 OR NOT leads"), "near-copy-ids")
    _, retained_docs = split_by_ids(docs, duplicate_ids)
    if duplicate_ids.filter("leads").isEmpty():
        return retained_docs

    # Rows that share an id can only be distinguished by their text.
    shared_id_docs, _ = split_by_ids(docs, duplicate_ids.filter("leads"))
    join_key = struct("doc_id", "fingerprint").alias("identity")
    rows = shared_id_docs.select(
        struct("*").alias("row"),
        "doc_id",
        fingerprint(shingle_words).alias("fingerprint"),
    )
    candidates = rows.select("row", join_key).join(
        members.filter(is_canonical).select(join_key, "root").distinct(), "identity"
    )
    row_number = F.row_number().over(Window.partitionBy("root").orderBy("row.text"))
    return retained_docs.union(
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = staged(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        "simhashes",
    )
    fingerprints = salted(fingerprints, "doc_id")
    agg_exprs = F.min("doc_id").alias("first_id"), count("*").alias("size")
    nodes = staged(
        aggregate_salted(fingerprints, ["fingerprint"], *agg_exprs), "simhash-classes"
    )
    roots = component_roots(find_spanning_edges(nodes, max_distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    node_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    node_roots = salted(node_roots, "fingerprint")
    components = aggregate_salted(
        node_roots,
        ["root"],
        F.min("first_id").alias("component_id"),
        F.sum("size").alias("component_size"),
    )
    members = join_salted(
        fingerprints, join_salted(node_roots, components, ["root"]), ["fingerprint"]
    )
    return members.select(
        "doc_id", "fingerprint", "component_id", "component_size", "root"
    )


def _phrase_hashes(words: Words, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each word range ``[start, stop)``, with words joined by single spaces."""
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[words.ends] = True
    joined = data[keep_mask].tobytes()
    offsets = np.r_[0, np.cumsum(words.ends - words.starts + 1)]
    phrases = (
        joined[begin:end]
        for begin, end in zip(
            memoryview(offsets[starts]), memoryview(offsets[stops] - 1)
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, phrases, repeat(HASH_SEED)), "<u8", len(starts)
    )
