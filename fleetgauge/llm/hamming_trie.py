"""Hamming-distance self-join of 64-bit fingerprints using a dual-trie traversal.

A node pair represents all pairs of fingerprints in the two subtrees. The traversal descends both nodes
together, counts the bits known to differ, and prunes the pair once that count exceeds the maximum
distance (``budget``).

Nothing can be pruned near the root, so the bits are split into more than ``budget`` blocks, which
guarantees that some blocks match exactly. One trie is built per combination of exact-match blocks, with
those blocks as the key prefix. The traversal can then start below the prefix, pairing each node with
itself. Spark expands the node pairs that are too large for one task; the rest are traversed within tasks.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from fleetgauge.llm.arrays import run_starts
from fleetgauge.operators.skew import HotGroups, find_hot_groups
from fleetgauge.sources.workspace import staged

# Tuning parameters that affect the plan but not the result: target mean rows per starting node, maximum
# exact-match blocks, trie levels per Spark pass, and the rows and node pairs a task holds at once.
NODE_ROWS = 512
MAX_CLEAN_BLOCKS = 3
LEVELS_PER_PASS = 4
BUNDLE_ROWS = 50_000
FRONTIER_PAIRS = 2**16

_NODE_PAIR_KEYS = ["trie", "low", "high"]


def find_spanning_edges(fingerprints_df: DataFrame, budget: int) -> DataFrame:
    """Return edges (``node``, ``parent``) between the distinct ``fingerprint`` values of a materialized table.

    The edges form the same connected components as all pairs within Hamming distance ``budget``. Each
    task emits a spanning forest instead of every pair, so a dense cluster yields no more edges than rows.
    """
    if not 0 <= budget < 32:
        raise ValueError("the bit distance must be between 0 and 31")
    count = fingerprints_df.count()
    keys, depth = _trie_keys(count, budget)
    rows = fingerprints_df.select(
        "fingerprint", posexplode(array(*keys)).alias("trie", "key")
    )
    rows = _assign_node_pair(rows, _node_prefix(depth), depth)
    count = count * len(keys)
    edge_dfs = []
    while depth < 64 and (hot := find_hot_groups(rows, _NODE_PAIR_KEYS)):
        hot_df, cold_df = hot.split(rows)
        edge_dfs.append(_traverse_bundles(cold_df, count, budget))
        next_depth = min(depth + LEVELS_PER_PASS, 64)
        rows = staged(
            _expand_node_pairs(hot_df, hot, depth, next_depth, budget), "trie-pairs"
        )
        depth, count = next_depth, rows.count()
    return reduce(
        DataFrame.unionByName, edge_dfs, _traverse_bundles(rows, count, budget)
    )


def _trie_keys(count: int, budget: int) -> tuple[list[Column], int]:
    """Return one permuted fingerprint per combination of prefix blocks, and the prefix length in bits."""
    for num_prefix_blocks in range(1, MAX_CLEAN_BLOCKS + 1):
        num_blocks = budget + num_prefix_blocks
        width = 63 // num_blocks
        if count >> (num_prefix_blocks * width) <= NODE_ROWS:
            break
    extra_bits = 64 - num_blocks * width
    fingerprint = col("fingerprint")

    def build_key(prefix_blocks: tuple[int, ...]) -> Column:
        order = [
            *prefix_blocks,
            *(block for block in range(num_blocks) if block not in prefix_blocks),
        ]
        parts = [
            shiftrightunsigned(fingerprint, extra_bits + block * width).bitwiseAND(
                2**width - 1
            )
            for block in order
        ]
        shifted_parts = [
            shiftleft(part, 64 - (i + 1) * width) for i, part in enumerate(parts)
        ]
        return reduce(
            operator.add, shifted_parts, fingerprint.bitwiseAND(2**extra_bits - 1)
        )

    return [
        build_key(blocks)
        for blocks in combinations(range(num_blocks), num_prefix_blocks)
    ], num_prefix_blocks * width


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth)


def _assign_node_pair(rows: DataFrame, partner: Column, depth: int) -> DataFrame:
    """Assign each row to the pair formed by its node at ``depth`` and the ``partner`` node."""
    low = least(_node_prefix(depth), partner).alias("low")
    high = greatest(_node_prefix(depth), partner).alias("high")
    return rows.select(
        "fingerprint", "key", "trie", low, high, partner.alias("partner")
    )


def _expand_node_pairs(
    rows: DataFrame, hot: HotGroups, depth: int, next_depth: int, budget: int
) -> DataFrame:
    """Replace each node pair with its descendant pairs that are still within distance ``budget``."""
    children_df = rows.groupBy(*_NODE_PAIR_KEYS).agg(
        collect_set(_node_prefix(next_depth)).alias("children")
    )
    candidates_df = hot.look_up(rows, children_df, "inner").withColumn(
        "child", explode("children")
    )
    child = col("child")
    is_partner_child = shiftrightunsigned(child, next_depth - depth) == col("partner")
    is_within_distance = bit_count(child.bitwiseXOR(_node_prefix(next_depth))) <= budget
    return _assign_node_pair(
        candidates_df.filter(is_partner_child & is_within_distance), child, next_depth
    )


def _traverse_bundles(rows: DataFrame, count: int, budget: int) -> DataFrame:
    def traverse_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by(
            [(name, "ascending") for name in (*_NODE_PAIR_KEYS, "partner", "key")]
        )
        trie, low, high, partner, keys = (
            bundle[name].to_numpy() for name in (*_NODE_PAIR_KEYS, "partner", "key")
        )
        starts = np.flatnonzero(run_starts(trie, low, high, partner))
        tries = _Tries(keys.view(np.uint64), starts)
        self_idx = np.flatnonzero((low == high)[starts])
        second_idx = np.flatnonzero(~run_starts(trie, low, high)[starts])
        labels = tries.connect(
            tries.roots[np.r_[self_idx, second_idx - 1]],
            tries.roots[np.r_[self_idx, second_idx]],
            budget,
        )
        linked_idx = np.flatnonzero(labels != np.arange(len(labels)))
        fingerprints = bundle["fingerprint"].to_numpy()
        min_fingerprints = fingerprints.copy()
        np.minimum.at(min_fingerprints, labels, fingerprints)
        members = np.union1d(linked_idx, labels[linked_idx])
        return pa.table(
            {"node": fingerprints[members], "parent": min_fingerprints[labels[members]]}
        )

    num_bundles = max(
        count // BUNDLE_ROWS, 4 * rows.sparkSession.sparkContext.defaultParallelism
    )
    bundled_df = rows.withColumn(
        "bundle", pmod(xxhash64(*_NODE_PAIR_KEYS), lit(num_bundles))
    )
    return bundled_df.groupBy("bundle").applyInArrow(
        traverse_bundle, "node long, parent long"
    )


class _Tries:
    """Path-compressed binary tries, one per sorted range of distinct keys.

    For ``i < len(keys)``, node ``i`` is the leaf for key ``i``. The internal node that splits keys
    ``i`` and ``i + 1`` is ``len(keys) + i``. A node covers the keys from ``first`` to ``last``, and
    ``open_bits`` is a mask of the bits that vary among those keys.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        self.keys = keys
        self.first, self.last = np.tile(np.arange(len(keys)), (2, 2))
        self.children = np.zeros((2, 2 * len(keys)), np.int64)
        self.open_bits = np.zeros(2 * len(keys), np.uint64)
        self.roots = self._grow(starts, np.r_[starts[1:], len(keys)] - 1)

    def _grow(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Build the subtrees for the given key ranges level by level, and return their roots."""
        nodes, is_internal = first.copy(), first < last
        if is_internal.any():
            first = first[is_internal]
            last = last[is_internal]
            split = self._last_of_left_child(first, last)
            nodes[is_internal] = parents = len(self.keys) + split
            left, right = self._grow(
                np.r_[first, split + 1], np.r_[split, last]
            ).reshape(2, -1)
            self.first[parents], self.last[parents], self.children[:, parents] = (
                first,
                last,
                (left, right),
            )
            self.open_bits[parents] = (
                self.open_bits[left]
                | self.open_bits[right]
                | (self.keys[first] ^ self.keys[last])
            )
        return nodes

    def _last_of_left_child(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_left = (self.keys[middle] ^ self.keys[low]) < (
                self.keys[middle] ^ self.keys[high]
            )
            low = np.where(is_left, middle, low)
            high = np.where(is_left, high, middle)
        return low

    def connect(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray, budget: int
    ) -> np.ndarray:
        """Traverse the given node pairs and label each key with the lowest key index in its component."""
        labels = np.arange(len(self.keys))
        node_labels = self._node_labels(labels)
        stack = [np.stack([nodes_a, nodes_b])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > FRONTIER_PAIRS:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            one, other = pairs
            fixed_bits = ~(self.open_bits[one] | self.open_bits[other])
            min_distances = np.bitwise_count(
                (self.keys[self.first[one]] ^ self.keys[self.first[other]]) & fixed_bits
            )
            is_connected = (node_labels[one] == node_labels[other]) & (
                node_labels[one] >= 0
            )
            pairs = pairs[:, (min_distances <= budget) & ~is_connected]
            is_leaf_pair = (pairs < len(self.keys)).all(axis=0)
            if is_leaf_pair.any():
                labels = _union_sets(labels, pairs[:, is_leaf_pair])
                node_labels = self._node_labels(labels)
            if not is_leaf_pair.all():
                stack.append(self._child_pairs(*pairs[:, ~is_leaf_pair]))
        return labels

    def _child_pairs(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Expand the node that branches on the higher bit, or both sides if a node is paired with itself."""
        left, right = self.children[:, one[one == other]]
        one, other = one[one != other], other[one != other]
        is_higher = self.open_bits[one] > self.open_bits[other]
        expanded = self.children[:, np.where(is_higher, one, other)]
        unexpanded = np.where(is_higher, other, one)
        return np.stack(
            [
                np.r_[expanded.ravel(), left, left, right],
                np.r_[unexpanded, unexpanded, right, left, right],
            ]
        )

    def _node_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the label shared by all keys of each node, or -1. Used to skip already connected pairs."""
        run_ids = np.cumsum(run_starts(labels))
        return np.where(
            run_ids[self.first] == run_ids[self.last], labels[self.first], -1
        )


def _union_sets(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the sets joined by each edge (union-find). Each set is labelled with its smallest member."""
    while (edges := labels[edges][:, labels[edges[0]] != labels[edges[1]]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
    return labels
