"""Fleet-wide statistics from compact, mergeable sketches built before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    row_number,
    when,
    xxhash64,
)

from fleetgauge.functions.clock import HOUR, MINUTE, bucket_start, utc_date
from fleetgauge.operators.points import finite_field_value
from fleetgauge.schemas import POINT_FIELDS

SKETCH_SECONDS = 10 * MINUTE
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Gives a rank error of about 0.1 percent, using at most 100 KB per sketch.
_KLL_SIZE = 4096
# Gives a standard error of about 0.8 percent, using 8 KB per sketch.
_HLL_BITS = 14


def build_quantile_sketches(samples: DataFrame) -> DataFrame:
    """Build a KLL ``sketch`` of the values per metric and ten-minute period."""
    by_period = samples.groupBy(
        "metric_name", bucket_start("sample_time", SKETCH_SECONDS).alias("period_start")
    )
    return by_period.agg(
        kll_sketch_agg_double("metric_value", _KLL_SIZE).alias("sketch")
    )


def estimate_quantiles(
    sketches: DataFrame,
    spans: Sequence[int] = (SKETCH_SECONDS, HOUR),
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles for each period length in ``spans`` by merging stored sketches."""
    if any(span % SKETCH_SECONDS for span in spans):
        raise ValueError(f"spans must be multiples of {SKETCH_SECONDS} seconds")
    merged = (
        sketches.withColumn("span_seconds", explode(lit(list(spans))))
        .groupBy(
            "metric_name",
            "span_seconds",
            bucket_start("period_start", col("span_seconds")).alias("period_start"),
        )
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(probability))
        for name, probability in quantiles.items()
    }
    return merged.withColumns(
        {"sample_count": kll_sketch_get_n_double("sketch"), **estimates}
    ).drop("sketch")


def estimate_series_cardinality(points: DataFrame) -> DataFrame:
    """Estimate each measurement's daily host and series cardinality, and its cumulative series cardinality."""
    tags_hash = xxhash64("host", "status")
    daily_sketches = points.groupBy(
        "measurement", utc_date("point_time").alias("report_date")
    ).agg(
        count("*").alias("point_count"),
        hll_sketch_agg(xxhash64("host"), _HLL_BITS).alias("hosts"),
        *[
            hll_sketch_agg(
                when(finite_field_value(column).isNotNull(), tags_hash), _HLL_BITS
            ).alias(name)
            for name, column in POINT_FIELDS.items()
        ],
    )

    def estimate_series_count(sketches: list[Column]) -> Column:
        # Each series belongs to exactly one field, so per-field cardinalities are additive.
        return sum(map(hll_sketch_estimate, sketches))

    cumulative_window = (
        Window.partitionBy("measurement")
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        "measurement",
        "report_date",
        "point_count",
        hll_sketch_estimate("hosts").alias("day_hosts"),
        estimate_series_count([col(name) for name in POINT_FIELDS]).alias("day_series"),
        estimate_series_count(
            [hll_union_agg(name).over(cumulative_window) for name in POINT_FIELDS]
        ).alias("series_so_far"),
    )


def find_heavy_hitters(records: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` of their partition's keyed records.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a sketch.
    At most ``100 // min_percent`` keys can qualify, so only the top keys are joined to the partition totals.
    """
    keyed_records = records.filter(col("record_key").isNotNull())
    key_counts = keyed_records.groupBy("record_partition", "record_key").agg(
        count("*").alias("estimated_count")
    )
    rank = row_number().over(
        Window.partitionBy("record_partition").orderBy(desc("estimated_count"))
    )
    top_keys = (
        key_counts.withColumn("place", rank)
        .filter(col("place") <= 100 // min_percent)
        .drop("place")
    )
    partition_totals = keyed_records.groupBy("record_partition").agg(
        count("*").alias("partition_records")
    )
    return top_keys.join(partition_totals, "record_partition").filter(
        col("estimated_count") * 100 >= col("partition_records") * min_percent
    )
