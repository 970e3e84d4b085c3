"""K-means clustering of hosts by daily load profile: daytime, nightly, idle and saturated."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from fleetgauge.functions.clock import utc_hour_of_day
from fleetgauge.functions.numbers import clamp
from fleetgauge.sources.workspace import checkpoint_reliably

HOURS = 24
CLUSTERS = 4
# Clustering converges once at most this fraction of hosts would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

Centroids = dict[int, list[float]]


@dataclass(frozen=True)
class _Clustering:
    """A cluster assignment expression (``rule``) with its centroids and fit metrics."""

    rule: Column
    means: Centroids
    # Inertia: the sum of squared distances to the centroids.
    scatter: float
    # IDs of clusters that contain more than one distinct profile.
    mixed: list[int]
    moved_share: float


def hourly_totals(loads: DataFrame) -> DataFrame:
    """Aggregate each host's load ``sum`` and ``points`` count, overall and for each of the 24 UTC ``hours``."""
    totals = struct(F.sum("avg_value").alias("sum"), count("*").alias("points")).alias(
        "totals"
    )
    host_totals = (
        loads.groupBy("host", utc_hour_of_day("point_time").alias("hour"))
        .agg(totals)
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("hour", "totals"))).alias("hours"),
            F.sum("totals.sum").alias("sum"),
            F.sum("totals.points").alias("points"),
        )
    )
    zero_totals = struct(lit(0.0).alias("sum"), lit(0).alias("points"))
    hours_of_day = sequence(lit(0), lit(HOURS - 1))
    return host_totals.withColumn(
        "hours",
        transform(hours_of_day, lambda hour: coalesce(col("hours")[hour], zero_totals)),
    )


def daily_profiles(loads: DataFrame) -> DataFrame:
    """Compute each host's mean load per UTC hour of day, imputing missing hours with its overall mean."""
    host_totals = hourly_totals(loads)
    overall_mean = col("sum") / col("points")
    hourly_means = transform(
        "hours",
        lambda hour: coalesce(try_divide(hour["sum"], hour["points"]), overall_mean),
    )
    return host_totals.select("host", hourly_means.alias("profile"))


def cluster_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return each host's ``cluster_id`` and ``distance``, plus the centroids.

    Initialisation uses the better of two assignments: quartiles by overall load, or the same with
    the middle two quartiles split by time of day. Since k-means never increases inertia, the result
    is at least as good as the load quartiles, which random initialisation can't guarantee.
    """
    hosts = _with_load_quartile(profiles)
    quartile = col("quarter")
    profile = col("profile")
    daytime_loads = F.slice(profile, 9, 12)
    is_daytime = 2 * _array_sum(daytime_loads) > _array_sum(profile)
    by_time_of_day = when(quartile.between(1, 2), 1 + is_daytime.cast("int")).otherwise(
        quartile
    )
    current = min(
        (
            _evaluate_clustering(hosts, assignment)
            for assignment in (quartile, by_time_of_day)
        ),
        key=lambda clustering: clustering.scatter,
    )

    while current.means:
        centroids = dict(current.means)
        empty_clusters = set(range(CLUSTERS)) - set(centroids)
        if empty_clusters and current.mixed:
            candidates = hosts.filter(current.rule.isin(current.mixed))
            centroids[min(empty_clusters)] = candidates.agg(
                max_by(profile, _distance_to_centroid(current.rule, centroids))
            ).first()[0]
        updated = _evaluate_clustering(
            hosts, _nearest_cluster(centroids), earlier=current.rule
        )
        if centroids == current.means and updated.moved_share <= CONVERGENCE_TOLERANCE:
            break
        current = updated

    centroid_table = pa.table(
        {"cluster_id": list(current.means), "mean": list(current.means.values())}
    )
    return (
        _assign_clusters(hosts, current.rule, current.means),
        profiles.sparkSession.createDataFrame(
            centroid_table, "cluster_id int, mean array<double>"
        ),
    )


def assign_profiles(profiles: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign new hosts to the nearest centroid returned by ``cluster_profiles``."""
    centroids = dict(centroids_df.select("cluster_id", "mean").take(CLUSTERS))
    return _assign_clusters(profiles, _nearest_cluster(centroids), centroids)


def _assign_clusters(
    hosts: DataFrame, assignment: Column, centroids: Centroids
) -> DataFrame:
    assigned = hosts.withColumn("cluster_id", assignment)
    return assigned.select(
        "host",
        "cluster_id",
        _distance_to_centroid(col("cluster_id"), centroids).alias("distance"),
    )


def _with_load_quartile(profiles: DataFrame) -> DataFrame:
    """Add each host's overall load quartile as ``quarter``, with lower quartiles taking the remainder.

    Ranks are derived from a distributed sort and its partition sizes, to avoid ranking in a single task.
    """
    sorted_profiles = checkpoint_reliably(profiles).orderBy(
        _array_sum(col("profile")), "host"
    )
    indexed = checkpoint_reliably(
        sorted_profiles.withColumns(
            {"slice": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("slice").agg(F.min("id"), count("*")).collect()
    )
    first_ranks = [0, *accumulate(size for _, _, size in partition_stats)]
    base_size, remainder = divmod(first_ranks[-1], CLUSTERS)
    boundary_ranks = [
        quartile * base_size + min(quartile, remainder)
        for quartile in range(1, CLUSTERS)
    ]
    boundary_ids = [
        first_id + boundary_rank - first_rank
        for boundary_rank in boundary_ranks
        for (_, first_id, size), first_rank in zip(partition_stats, first_ranks)
        if first_rank <= boundary_rank < first_rank + size
    ]
    quartile = sum(
        ((col("id") >= boundary_id).cast("int") for boundary_id in boundary_ids), lit(0)
    )
    return indexed.select("host", "profile", quartile.alias("quarter"))


def _evaluate_clustering(
    hosts: DataFrame, assignment: Column, earlier: Column | None = None
) -> _Clustering:
    """Compute centroids and fit metrics in a single pass, collecting one row per cluster and hour."""
    is_reassigned = lit(False) if earlier is None else assignment != earlier
    hourly_stats = (
        hosts.select(
            assignment.alias("cluster"), is_reassigned.alias("moved"), "profile"
        )
        .select("cluster", "moved", posexplode("profile").alias("hour", "load"))
        .groupBy("cluster", "hour")
        .agg(
            count("*").alias("hosts"),
            count_if("moved").alias("moved"),
            clamp(avg("load"), F.min("load"), F.max("load")).alias("mean"),
            var_pop("load").alias("variance"),
            (F.min("load") < F.max("load")).alias("varies"),
        )
        .collect()
    )
    centroids: Centroids = {}
    for row in sorted(hourly_stats):
        centroids.setdefault(row.cluster, []).append(row.mean)
    return _Clustering(
        assignment,
        centroids,
        scatter=sum(row.variance * row.hosts for row in hourly_stats),
        mixed=sorted({row.cluster for row in hourly_stats if row.varies}),
        moved_share=sum(row.moved for row in hourly_stats)
        / max(sum(row.hosts for row in hourly_stats), 1),
    )


def _nearest_cluster(centroids: Centroids) -> Column:
    distances = [
        struct(_squared_distance(lit(centroid)), lit(cluster_id).alias("id"))
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*distances))["id"] if distances else lit(0)


def _distance_to_centroid(assignment: Column, centroids: Centroids) -> Column:
    centroid_array = array(
        *[
            lit(centroids.get(cluster_id, [0.0] * HOURS))
            for cluster_id in range(CLUSTERS)
        ]
    )
    return sqrt(_squared_distance(centroid_array[assignment]))


def _squared_distance(centroid: Column) -> Column:
    return _array_sum(
        zip_with("profile", centroid, lambda load, mean: (load - mean) * (load - mean))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
