"""Substring deduplication: remove passages found in an earlier document, using iterative length doubling.

Shuffling every window would cost several times the size of the corpus. Instead, each window is
first represented by a short *seed*: its minimizer, the n-gram with the smallest hash. Identical
windows select identical seeds, and adjacent windows usually share one, so there are few seeds and no
false negatives. Only seeds that occur in multiple documents advance to the next level, which doubles
their length. At the full window length, each remaining candidate is either removed or ruled out.
A longer duplicate is just a run of such windows.

Documents are shuffled once, into small *shards* (the ``home`` column). At each level, a shard sends
its distinct candidate hashes to the *buckets* that own them, and receives the duplicated ones. This
bounds skew: even a passage shared by a third of the corpus costs at most two entries per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from fleetgauge.llm.arrays import (
    HashSet,
    expand_group_indices,
    lists_by_row,
    run_starts,
    mix64,
    window_hashes,
)
from fleetgauge.llm.words import VERBATIM, Words, text_or_empty
from fleetgauge.sources.workspace import staged

# Average bytes of text per shard. A task processes one shard or one bucket at a time.
HOME_BYTES = 4 * 2**20
_BYTES_PER_ROW = 64

_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8")])
_MESSAGE_SCHEMA = "receiver long, sender long, entries binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, seed_words: int = 13
) -> DataFrame:
    """Remove every span of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input. Returns
    one row per input row with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the half-open
    word ranges ``removed``. Words are removed with their trailing whitespace; all other text is unchanged.
    ``seed_words`` is the first level's length, and only affects performance. Windows are treated as equal if
    their 64-bit hash and bucket both match, giving about one false positive per 10**13 windows.

    Null text is treated as empty. Duplicates within a document are kept. Rows that share an id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other columns
    are ignored, and empty input produces empty output.
    """
    if min(window_words, seed_words) < 1:
        raise ValueError("windows and seeds need at least one word")
    lengths = [min(seed_words, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))

    sharded_docs, num_shards = _assign_shards(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    shards = sharded_docs.groupBy("home")

    def build_responses(level: int) -> GroupedData:
        """Return a level's responses, grouped by shard. All levels share one plan, so the shard shuffle is reused."""

        def emit_seeds(shard: pa.Table) -> pa.Table:
            return _emit_candidate_hashes(lengths, 0, num_shards, shard, None)

        def extend_candidates(shard: pa.Table, responses: pa.Table) -> pa.Table:
            return _emit_candidate_hashes(lengths, level, num_shards, shard, responses)

        def find_duplicates(bucket: pa.Table) -> pa.Table:
            return _find_shared_hashes(bucket, is_last=level == len(lengths) - 1)

        if level == 0:
            requests = shards.applyInArrow(emit_seeds, _MESSAGE_SCHEMA)
        else:
            requests = shards.cogroup(build_responses(level - 1)).applyInArrow(
                extend_candidates, _MESSAGE_SCHEMA
            )
        return (
            requests.groupBy("receiver")
            .applyInArrow(find_duplicates, _MESSAGE_SCHEMA)
            .groupBy("receiver")
        )

    def remove_spans(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _remove_duplicate_spans(lengths, shard, responses)

    return shards.cogroup(build_responses(len(lengths) - 1)).applyInArrow(
        remove_spans, _RESULT_SCHEMA
    )


def _assign_shards(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their shard id in ``home``, and the number of shards.

    Duplicate rows hash to the same shard. If they could overflow it, the rows are first staged with
    unique row ids, which spread them across shards and stay stable when a task is retried.
    """
    size = F.sum(octet_length("text") + _BYTES_PER_ROW)
    sizes_by_id = rows.groupBy("doc_id").agg(
        size.alias("size"), when(F.count("*") > 1, size).alias("shared")
    )
    total_bytes, max_shared_id_bytes = (
        value or 0 for value in sizes_by_id.agg(F.sum("size"), F.max("shared")).first()
    )
    if max_shared_id_bytes > HOME_BYTES:
        rows = staged(
            rows.withColumn("serial", monotonically_increasing_id()), "numbered-texts"
        )
    num_shards = 1 + total_bytes // HOME_BYTES
    return (
        rows.select(
            "doc_id",
            "text",
            pmod(xxhash64(*rows.columns), lit(num_shards)).alias("home"),
        ),
        num_shards,
    )


class _Windows:
    """The full-length sliding windows of a shard's documents, identified by their starting word index."""

    def __init__(self, shard: pa.Table, lengths: list[int]):
        self.lengths = lengths
        self.doc_ids = shard["doc_id"].fill_null(0).to_numpy()
        self.words = Words(shard["text"].combine_chunks(), VERBATIM)
        self.seed_hashes = window_hashes(self.words.hashes(), lengths[0])
        has_id = shard["doc_id"].is_valid().to_numpy()
        self.rows, positions = expand_group_indices(
            np.maximum(self.words.counts - lengths[-1] + 1, 0) * has_id
        )
        self.starts = self.words.bounds[self.rows] + positions

    def hashes(self, level: int) -> np.ndarray:
        """Return the hash of the ``lengths[level]`` words starting at each word."""
        return window_hashes(self.seed_hashes, self.lengths[level], self.lengths[0])

    def seeds(self) -> np.ndarray:
        """Return the start index of each window's seed, chosen so that all its extensions fit in the window."""
        num_candidates = self.lengths[-1] - self.lengths[-2:][0] + 1
        minimizers = self.seed_hashes << 32 | np.arange(
            len(self.seed_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, num_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        return minimizers[self.starts].astype(np.uint32)

    def buckets(self, level: int, starts: np.ndarray, count: int) -> np.ndarray:
        """Assign buckets with a second, independent hash, so collisions in the first only matter within a bucket."""
        prefix_sums = np.cumsum(np.r_[np.uint64(0), self.seed_hashes])
        return (
            mix64(
                prefix_sums[starts + (self.lengths[level] - self.lengths[0] + 1)]
                - prefix_sums[starts]
            )
            % count
        )


def _emit_candidate_hashes(
    lengths: list[int],
    level: int,
    count: int,
    shard: pa.Table,
    responses: pa.Table | None,
) -> pa.Table:
    """Extend the candidates duplicated at the previous level, and emit each hash with its min and max doc id."""
    if level and not len(responses):
        return _pack_messages(0, np.zeros(0, np.int64), np.zeros(0, _ENTRY_DTYPE))
    windows = _Windows(shard, lengths)
    seeds = windows.seeds()
    starts = windows.starts
    rows = windows.rows
    if level:
        is_new_seed = run_starts(seeds)
        is_duplicate = np.zeros(is_new_seed.sum(), bool)
        is_duplicate[
            HashSet(_unpack_messages(responses)[1]["hash"]).find(
                windows.hashes(level - 1)[seeds[is_new_seed]]
            )[0]
        ] = True
        is_candidate = is_duplicate[np.cumsum(is_new_seed) - 1]
        seeds = seeds[is_candidate]
        starts = starts[is_candidate]
        rows = rows[is_candidate]
    if level < len(lengths) - 1:
        is_new_seed = run_starts(seeds)
        starts = seeds[is_new_seed]
        rows = rows[is_new_seed]

    hashes = windows.hashes(level)[starts]
    order, group_starts, min_ids, max_ids = _id_ranges(hashes, windows.doc_ids[rows])
    has_multiple_docs = min_ids < max_ids
    emit_indices = np.r_[order[group_starts], order[group_starts][has_multiple_docs]]
    entries = np.rec.fromarrays(
        [hashes[emit_indices], np.r_[min_ids, max_ids[has_multiple_docs]]], _ENTRY_DTYPE
    )
    return _pack_messages(
        shard["home"][0].as_py(),
        windows.buckets(level, starts[emit_indices], count),
        entries,
    )


def _find_shared_hashes(requests: pa.Table, is_last: bool) -> pa.Table:
    """Return hashes shared across documents, with their min doc id. The last level only responds to larger ids."""
    senders, entries = _unpack_messages(requests)
    order, group_starts, min_ids, max_ids = _id_ranges(
        entries["hash"], entries["doc_id"]
    )
    group_ids, _ = expand_group_indices(np.diff(group_starts, append=len(order)))
    needs_response = min_ids[group_ids] < (
        entries["doc_id"][order] if is_last else max_ids[group_ids]
    )
    responses = np.rec.fromarrays(
        [entries["hash"][order[needs_response]], min_ids[group_ids[needs_response]]],
        _ENTRY_DTYPE,
    )
    return _pack_messages(
        requests["receiver"][0].as_py(), senders[order[needs_response]], responses
    )


def _remove_duplicate_spans(
    lengths: list[int], shard: pa.Table, responses: pa.Table
) -> pa.Table:
    windows, (_, entries) = _Windows(shard, lengths), _unpack_messages(responses)
    words = windows.words
    entries = entries[np.argsort(entries["hash"])]
    matches, hash_indices = HashSet(entries["hash"]).find(
        windows.hashes(-1)[windows.starts]
    )
    duplicates = matches[
        entries["doc_id"][run_starts(entries["hash"])][hash_indices]
        < windows.doc_ids[windows.rows[matches]]
    ]

    starts = windows.starts[duplicates]
    rows = windows.rows[duplicates]
    is_span_start = run_starts(rows) | (np.diff(starts, prepend=0) > lengths[-1])
    starts, stops, rows = (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + lengths[-1],
        rows[is_span_start],
    )
    doc_starts = words.bounds[rows]
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": _delete_spans(words, rows, starts, stops),
            "n_words": words.counts,
            "n_removed": np.bincount(rows, stops - starts, len(shard)).astype(np.int64),
            "removed": lists_by_row(
                rows,
                len(shard),
                start=pa.array(starts - doc_starts),
                stop=pa.array(stops - doc_starts),
            ),
        }
    )


def _delete_spans(
    words: Words, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    text_ends = words.offsets[1:] - 1
    span_ends = np.minimum(np.r_[words.starts, len(words.data)][stops], text_ends[rows])
    keep_starts = np.sort(np.r_[words.offsets[:-1], span_ends])
    keep_ends = np.sort(np.r_[words.starts[starts], text_ends])
    segments = [
        words.original[start:end]
        for start, end in zip(keep_starts.tolist(), keep_ends.tolist())
    ]
    bounds = np.searchsorted(keep_starts, words.offsets).tolist()
    return pa.array(
        [b"".join(segments[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    ).view(pa.string())


def _id_ranges(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by hash, returning the sort order and each group's start index, min doc id and max doc id."""
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_starts(hashes[order]))
    return (
        order,
        group_starts,
        np.minimum.reduceat(doc_ids[order], group_starts),
        np.maximum.reduceat(doc_ids[order], group_starts),
    )


def _pack_messages(sender: int, receivers: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Serialize the entries into one row per receiver, keeping equal ids adjacent for better compression."""
    order = np.argsort(
        receivers.astype(np.int64) << 32 | entries["doc_id"] & (2**32 - 1)
    )
    group_starts = np.flatnonzero(run_starts(receivers[order]))
    offsets = (np.r_[group_starts, len(order)] * _ENTRY_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.take(order).tobytes())]
    return pa.table(
        {
            "receiver": receivers[order[group_starts]].astype(np.int64),
            "sender": np.full(len(group_starts), sender),
            "entries": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and entries."""
    payloads = messages["entries"].to_numpy()
    entry_counts = (
        np.fromiter(map(len, payloads), np.int64, len(payloads))
        // _ENTRY_DTYPE.itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), entry_counts), np.frombuffer(
        b"".join(payloads), _ENTRY_DTYPE
    )
