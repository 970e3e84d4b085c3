"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, lit, when

from fleetgauge.llm.joins import join_salted, salted, aggregate_salted
from fleetgauge.sources.workspace import staged


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``parent``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each iteration keeps only a node's edge to its smallest neighbour,
    reattaches its other edges to that neighbour, and applies pointer jumping. This halves path
    lengths and never increases the number of edges.
    """
    node, parent = col("node"), col("parent")
    oriented = input_edges.select(
        greatest(node, parent).alias("node"), least(node, parent).alias("parent")
    )
    edges = staged(
        oriented.filter(node != parent).distinct().withColumn("moved", lit(True)),
        "links",
    )
    while not edges.filter("moved").isEmpty():
        edges = staged(
            _contract_edges(salted(edges.drop("moved"), "node", "parent")), "links"
        )
    return edges.select("node", parent.alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    node, parent = col("node"), col("parent")
    endpoints = edges.select(
        explode(array(node, parent)).alias("end"), "parent", "_salt"
    )
    min_ids = aggregate_salted(endpoints, ["end"], F.min(parent).alias("lowest"))
    with_node_min = join_salted(
        edges, min_ids.withColumnsRenamed({"end": "node", "lowest": "near"}), ["node"]
    )
    with_mins = join_salted(
        with_node_min,
        min_ids.withColumnsRenamed({"end": "parent", "lowest": "far"}),
        ["parent"],
    )
    node_min, parent_min = col("near"), col("far")
    source = when(parent == node_min, node).otherwise(node_min)
    contracted = with_mins.filter(source != parent_min).select(
        greatest(source, parent_min).alias("node"),
        least(source, parent_min).alias("parent"),
        ((parent != node_min) | (parent != parent_min)).alias("moved"),
    )
    return contracted.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
