"""Approximate nearest neighbour search over host load vectors, by cosine similarity.

Vectors are bucketed with random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) and
compared only within a bucket. The probability that a hyperplane separates two vectors depends only
on their angle, so the number of hash tables needed for a target recall can be computed for any fleet.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetgauge.functions.clock import MINUTE, TimeRange
from fleetgauge.operators.samples import compute_minute_means
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.sources.workspace import checkpoint_reliably, staged

# Each hash table uses enough hyperplanes to average at most this many vectors per bucket.
CURVES_PER_BUCKET = 256
# Probability of finding a pair at the similarity threshold. Recall is higher for more similar pairs.
TARGET_RECALL = 0.98
# Each task compares up to roughly this many queries with as many targets, regardless of bucket size.
TILE_CURVES = 2_048


def build_load_vectors(
    samples: DataFrame, time_range: TimeRange, min_minutes: int = 30
) -> DataFrame:
    """Build a mean-centred unit vector, ``curve``, from each host's per-minute means over the range.

    Missing minutes are 0. Hosts with too few minutes or constant means are excluded.
    """
    minutes = time_range.buckets(MINUTE)

    @pandas_udf("binary")
    def to_unit_vector(minute_offsets: pd.Series, means: pd.Series) -> pd.Series:
        vectors = np.zeros((len(minute_offsets), len(minutes)))
        for vector, offsets, values in zip(vectors, minute_offsets, means):
            centred = values - values.mean()
            vector[offsets] = centred / np.abs(centred).max()
        return pd.Series(
            [(vector / np.linalg.norm(vector)).tobytes() for vector in vectors]
        )

    indexed_mean = struct((col("minute") - minutes.start).alias("place"), "avg_value")
    host_series = (
        compute_minute_means(samples.where(time_range.holds("sample_time")))
        .groupBy("host")
        .agg(
            sort_array(collect_list(indexed_mean)).alias("filled"),
            (
                (F.count("*") >= min_minutes)
                & (F.min("avg_value") < F.max("avg_value"))
            ).alias("takes_part"),
        )
    )
    return host_series.where("takes_part").select(
        "host", to_unit_vector("filled.place", "filled.avg_value").alias("curve")
    )


def find_similar_hosts(
    vectors: DataFrame, num_neighbours: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Find each host's nearest neighbours. A few may be missed, but the cosine similarities are exact."""
    vectors = checkpoint_reliably(vectors)
    # Among hosts with identical vectors, only the first few by name can be selected as neighbours.
    duplicate_rank = row_number().over(Window.partitionBy("curve").orderBy("host"))
    targets = checkpoint_reliably(
        vectors.withColumn("copy", duplicate_rank)
        .where(col("copy") <= num_neighbours + 1)
        .drop("copy")
    )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_top_k_pairs(
            tile[~tile["is_target"]],
            tile[tile["is_target"]],
            num_neighbours,
            min_similarity,
        )

    targets_and_queries = targets.withColumn("is_target", lit(True)).union(
        vectors.withColumn("is_target", lit(False))
    )
    bucketed = checkpoint_reliably(
        targets_and_queries.withColumn(
            "buckets", buckets(*choose_lsh_params(targets.count(), min_similarity))
        )
    )
    tiles = _tile_buckets(bucketed).groupBy("bucket", "target_part", "query_part")
    candidate_pairs = tiles.applyInPandas(
        search_tile, "host string, neighbour string, similarity double"
    )
    return _keep_top_neighbours(
        candidate_pairs.groupBy("host", "neighbour").agg(
            F.max("similarity").alias("similarity")
        ),
        num_neighbours,
    )


def choose_lsh_params(num_vectors: int, min_similarity: float) -> tuple[int, int]:
    """Return the number of hash tables and of hyperplanes per table.

    At a similarity of 0.8, the table count grows as the cube root of ``num_vectors``.
    """
    num_planes = (num_vectors // CURVES_PER_BUCKET).bit_length()
    miss_probability = 1 - (1 - math.acos(min_similarity) / math.pi) ** num_planes
    return (
        math.ceil(math.log(1 - TARGET_RECALL, miss_probability))
        if miss_probability
        else 1
    ), num_planes


def _keep_top_neighbours(pairs: DataFrame, num_neighbours: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("host").orderBy(desc("similarity"), "neighbour")
    )
    return (
        pairs.withColumn("place", rank)
        .where(col("place") <= num_neighbours)
        .drop("place")
    )


def buckets(tables: int, num_planes: int) -> Column:
    """Return the vector's bucket ID in each hash table. A fixed seed gives every task the same hyperplanes."""

    @pandas_udf("array<bigint>")
    def hash_vectors(batch: pd.Series) -> pd.Series:
        vectors = _vectors_to_matrix(batch)
        rng = np.random.default_rng(0)
        signatures = [
            vectors @ rng.normal(size=(vectors.shape[1], num_planes)) > 0
            for _ in range(tables)
        ]
        bucket_ids = [
            table_index << num_planes | bits @ (1 << np.arange(num_planes))
            for table_index, bits in enumerate(signatures)
        ]
        return pd.Series(list(np.column_stack(bucket_ids)))

    return hash_vectors("curve")


def _tile_buckets(bucketed: DataFrame) -> DataFrame:
    """Hash-partition each bucket's targets and queries, replicating rows to cover every pair of partitions."""
    is_target = col("is_target")
    entries = bucketed.withColumn("bucket", explode("buckets"))

    def count_partitions(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / TILE_CURVES), lit(1))

    def assign_partitions(side_filter: Column, count: str) -> Column:
        hash_partition = array(pmod(xxhash64("host"), col(count)))
        return explode(
            when(side_filter, hash_partition).otherwise(
                sequence(lit(0), col(count) - 1)
            )
        )

    partition_counts = entries.groupBy("bucket").agg(
        count_partitions(is_target).alias("target_parts"),
        count_partitions(~is_target).alias("query_parts"),
    )
    oversized_buckets = staged(
        partition_counts.where("target_parts > 1 OR query_parts > 1"), "crowded-buckets"
    )
    return (
        skew_aware_join(entries, oversized_buckets, ["bucket"], "left")
        .fillna({"target_parts": 1, "query_parts": 1})
        .withColumn("target_part", assign_partitions(is_target, "target_parts"))
        .withColumn("query_part", assign_partitions(~is_target, "query_parts"))
        .select("bucket", "target_part", "query_part", "is_target", "host", "curve")
    )


def _vectors_to_matrix(vectors: Iterable[bytes]) -> np.ndarray:
    return np.array([np.frombuffer(vector) for vector in vectors])


def _find_top_k_pairs(
    queries: pd.DataFrame, targets: pd.DataFrame, count: int, least: float
) -> pd.DataFrame:
    """Return each query's ``count`` most similar targets, excluding self-matches and breaking ties by host name."""
    targets = targets.sort_values("host")
    query_indices, target_indices, scores = [], [], []
    if len(queries) and len(targets):
        # Round so that identical vectors tie regardless of their position in the matrix.
        similarities = (
            _vectors_to_matrix(queries["curve"])
            @ _vectors_to_matrix(targets["curve"]).T
        ).round(12)
        query_rows = np.arange(len(queries))
        self_cols = pd.Index(targets["host"]).get_indexer(queries["host"])
        similarities[query_rows[self_cols >= 0], self_cols[self_cols >= 0]] = -np.inf
        for _ in range(count):
            best_cols = similarities.argmax(axis=1)
            matched_rows = query_rows[similarities[query_rows, best_cols] >= least]
            query_indices.extend(matched_rows)
            target_indices.extend(best_cols[matched_rows])
            scores.extend(similarities[matched_rows, best_cols[matched_rows]])
            similarities[query_rows, best_cols] = -np.inf
    host_pairs = {
        "host": queries["host"].to_numpy()[query_indices],
        "neighbour": targets["host"].to_numpy()[target_indices],
    }
    return pd.DataFrame({**host_pairs, "similarity": np.array(scores, float)})
