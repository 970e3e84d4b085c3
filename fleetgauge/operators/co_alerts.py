"""Find groups of hosts that repeatedly start alerting together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    lpad,
    split,
    struct,
    xxhash64,
)

from fleetgauge.functions.clock import bucket_number
from fleetgauge.operators.alerts import group_into_incidents
from fleetgauge.operators.skew import find_hot_groups, skew_aware_join
from fleetgauge.sources.workspace import checkpoint_reliably, staged


def co_alert_groups(alerts_df: DataFrame, slot_seconds: int = 5) -> DataFrame:
    """Assign each alerting host to a group, identified by the group's smallest host name.

    Two hosts are linked if they start incidents in at least two of the same time slots. Groups are
    the connected components of the resulting graph.
    """
    incident_starts_df = checkpoint_reliably(
        group_into_incidents(alerts_df).select(
            "host", bucket_number("first_time", slot_seconds).alias("slot")
        )
    )
    labels_df = connected_components(
        _build_host_edges(incident_starts_df)
    ).withColumnRenamed("node", "host")
    labelled_df = (
        incident_starts_df.select("host").distinct().join(labels_df, "host", "left")
    )
    members_df = checkpoint_reliably(
        labelled_df.withColumn("label", coalesce("label", "host"))
    )
    groups_df = members_df.groupBy("label").agg(
        F.min("host").alias("group_host"), F.count("*").alias("group_size")
    )
    return skew_aware_join(members_df, groups_df, ["label"]).select(
        "host", "group_host", "group_size"
    )


def _build_host_edges(incident_starts_df: DataFrame) -> DataFrame:
    """Build a reduced host edge list (``a``, ``b``) with the same components as the full graph.

    Hosts and slots form a bipartite graph, in which linked hosts share a 4-cycle. Each cycle is found
    only from its highest-degree node, via two-hop paths through lower-ranked nodes (Chiba and
    Nishizeki, 1985). This avoids generating all host pairs in a fleet-wide alert storm, or all slot
    pairs for a frequently alerting host.
    """

    def with_degree(df: DataFrame, node_type: str) -> DataFrame:
        degrees_df = incident_starts_df.groupBy(node_type).agg(
            F.count("*").alias(f"{node_type}_degree")
        )
        return skew_aware_join(
            df, degrees_df.where(col(f"{node_type}_degree") > 1), [node_type]
        )

    host_node, slot_node = (
        _encode_node(node_type, col(f"{node_type}_degree"))
        for node_type in ("host", "slot")
    )
    with_degrees_df = with_degree(with_degree(incident_starts_df, "slot"), "host")
    first_hops_df = checkpoint_reliably(
        with_degrees_df.select(
            greatest(host_node, slot_node).alias("top"),
            least(host_node, slot_node).alias("middle"),
        )
    )
    second_hops_df = _symmetrize_edges(first_hops_df, "top", "middle").toDF(
        "middle", "opposite"
    )
    # A hot ``middle`` join key has few first hops, since each comes from an even higher-ranked node.
    paths_df = skew_aware_join(second_hops_df, first_hops_df, ["middle"]).where(
        col("opposite") < col("top")
    )

    endpoint_cols = ["top", "opposite"]
    path_counts_df = paths_df.groupBy(*endpoint_cols).agg(
        F.count("*").alias("middles"), F.min("middle").alias("first_middle")
    )
    cycles_df = checkpoint_reliably(path_counts_df.where(col("middles") > 1))
    # Link host endpoints directly. For slot endpoints, connect their shared hosts as a star graph.
    has_host_endpoints = _node_part("top", 1) == "host"
    slot_cycles_df = cycles_df.where(~has_host_endpoints)
    hot_groups = find_hot_groups(slot_cycles_df, endpoint_cols, weight="middles")
    star_edges_df = (
        hot_groups.join(paths_df, slot_cycles_df)
        if hot_groups
        else paths_df.join(slot_cycles_df, endpoint_cols)
    )
    edges_df = (
        cycles_df.where(has_host_endpoints)
        .select(*endpoint_cols)
        .union(star_edges_df.select("middle", "first_middle"))
    )
    return edges_df.select(
        _node_part("top", 2).alias("a"), _node_part("opposite", 2).alias("b")
    ).distinct()


def _encode_node(node_type: str, degree: Column) -> Column:
    """Encode a host or slot as ``degree:type:name`` so that nodes sort by ascending degree."""
    return concat_ws(
        ":",
        lpad(degree.cast("string"), 13, "0"),
        lit(node_type),
        col(node_type).cast("string"),
    )


def _node_part(node_col: str, index: int) -> Column:
    return split(node_col, ":", 3)[index]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list (``a``, ``b``) a ``label`` unique to its component.

    Each iteration rehashes the nodes and contracts each into the lowest-hash node in its
    neighbourhood. This shrinks any graph by a constant fraction on average, so even long chains
    converge in a few iterations (Bögeholz, Brand and Todor, 2020). Before each shuffle, the
    components within each batch of edges are reduced to star graphs locally.
    """
    label_mappings = []
    for seed in count():
        prioritized_df = edges_df.where(col("a") != col("b")).withColumns(
            {f"{endpoint}_place": _node_priority(seed, endpoint) for endpoint in "ab"}
        )
        # Unlike a checkpoint, a staging table also resets Spark's size estimate, which each join multiplies.
        edges_df = staged(
            _symmetrize_edges(
                prioritized_df.mapInPandas(_contract_local_components, edges_df.schema),
                "a",
                "b",
            ).distinct(),
            "edges",
        )
        if edges_df.isEmpty():
            break
        endpoint_keys = [
            struct(
                _node_priority(seed, endpoint).alias("place"),
                col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        ]
        mapping_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min(least(*endpoint_keys))["node"].alias("label")
        )
        label_mappings.append(mapping_df)
        edges_df = _relabel_edges(edges_df, mapping_df)

    labels_df = (
        label_mappings.pop() if label_mappings else edges_df.toDF("node", "label")
    )
    for mapping_df in reversed(label_mappings):
        joined_df = skew_aware_join(
            mapping_df, labels_df.toDF("label", "final"), ["label"], "left"
        )
        labels_df = joined_df.select("node", coalesce("final", "label").alias("label"))
    return labels_df


def _relabel_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace both endpoints with their labels. Edges are symmetric, so both joins have the same hot keys."""
    hot_groups = find_hot_groups(edges_df.withColumnRenamed("a", "node"), ["node"])
    for endpoint in "ab":
        keyed_df = edges_df.withColumnRenamed(endpoint, "node")
        labelled_df = (
            hot_groups.join(keyed_df, mapping_df)
            if hot_groups
            else keyed_df.join(mapping_df, "node")
        )
        edges_df = labelled_df.withColumnRenamed("label", endpoint).select("a", "b")
    return edges_df


def _node_priority(seed: int, node_col: str) -> Column:
    return xxhash64(lit(seed), node_col)


def _contract_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Within each batch, link every node directly to the lowest-hash node of its component."""
    for edges_pdf in batches:
        nodes, priorities = (
            np.concatenate([edges_pdf[f"{endpoint}{suffix}"] for endpoint in "ab"])
            for suffix in ("", "_place")
        )
        sort_order = np.argsort(priorities)
        node_ids = np.empty(len(nodes), np.int64)
        node_ids[sort_order], unique_nodes = pd.factorize(nodes[sort_order])
        roots = _min_reachable_nodes(node_ids.reshape(2, -1), len(unique_nodes))
        non_root_ids = np.flatnonzero(roots != np.arange(len(unique_nodes)))
        yield pd.DataFrame(
            {"a": unique_nodes[non_root_ids], "b": unique_nodes[roots[non_root_ids]]}
        )


def _min_reachable_nodes(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node ID reachable from each node, using union-find with path compression."""
    roots = np.arange(node_count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    return roots


def _symmetrize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    reversed_edge = struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col))
    return edges_df.select(inline(array(struct(src_col, dst_col), reversed_edge)))
