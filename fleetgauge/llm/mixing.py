"""Upsample and downsample corpus sources so that their word counts match target weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from fleetgauge.llm.joins import is_broadcastable
from fleetgauge.llm.words import WORD_PATTERN, text_or_empty
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.sources.workspace import staged

Weights = Mapping[str | None, float] | Sequence[float]

# Number of candidate seeds per source. The best one has about a tenth of the sampling error of a single seed.
SEED_CHOICES = 16
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def compute_source_targets(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 4,
    seeds: Sequence[int] = range(SEED_CHOICES),
) -> DataFrame:
    """Allocate ``budget`` times the corpus word count across sources by weight. The text is read once.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence assigned
    round-robin to the sources in code point order. Null is its own source and sorts last. Targets are
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other sources.

    Returns one row per source with ``source``, ``source_size``, ``weight``, ``target``, ``rate`` (target
    divided by size, or zero for a source with no words) and ``seed``. Sources are never collected to the driver.

    A single sample can be far off target for a source with few documents or very uneven document sizes.
    Each source's ``seed`` is therefore the one in ``seeds`` that brings ``sample_copy_counts`` closest to
    the target, with ties going to the first. This biases the sampling probability of documents that make
    up a large part of their source; pass a single seed to avoid the bias.
    """
    if not seeds:
        raise ValueError("give at least one seed")
    columns = (
        col("source").cast("string").alias("source"),
        _word_count().alias("size"),
        _identity().alias("identity"),
    )
    doc_sizes_df = staged(docs.select(*columns), "document-sizes")
    source_sizes_df = staged(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )
    sources_df = staged(_with_weights(source_sizes_df, weights), "source-weights")
    max_target = col("source_size").cast("double") * max_repeats
    target = least(
        max_target, col("weight") * _words_per_weight(sources_df, budget, max_target)
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    targets_df = sources_df.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )
    return staged(_with_best_seed(targets_df, doc_sizes_df, seeds), "source-targets")


def sample_copy_counts(docs: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute each row's copy count by stochastically rounding its source's sampling rate.

    A row gets ``floor(rate)`` copies, plus one with probability equal to the fractional part. Sampling uses
    a hash of the source's seed and the ID (or the text if the ID is null), so reruns and duplicate rows agree.

    Returns each input row as the struct ``row``, along with ``size`` (word count, zero for null text),
    ``copies`` and its source's statistics. Sources missing from ``targets_df`` get zero copies.
    """
    df = docs.select(
        struct("*").alias("row"),
        "source",
        _word_count().alias("size"),
        _identity().alias("identity"),
    )
    copies = coalesce(_copy_count(col("seed")), lit(0))
    return _with_targets(df, targets_df).select(
        "row", "size", copies.alias("copies"), "source_size", "target", "rate"
    )


def mix(docs: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Replicate rows per ``sample_copy_counts``, preserving all columns. Empty input returns an empty result."""
    counts_df = sample_copy_counts(docs, targets_df)
    return counts_df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _identity() -> Column:
    return xxhash64("doc_id", when(col("doc_id").isNull(), text_or_empty()))


def _copy_count(seed: Column) -> Column:
    uniform_sample = (
        shiftrightunsigned(xxhash64(seed.cast("long"), "identity"), 11) / 2**53
    )
    base_copies = floor("rate")
    return base_copies + (uniform_sample < col("rate") - base_copies).cast("long")


def _with_targets(df: DataFrame, targets_df: DataFrame) -> DataFrame:
    # Use a fixed-width hash of the source as the join key, so the row count bounds the rates table's size.
    join_key = coalesce(unhex(sha2(col("source").cast("string"), 256)), lit(b""))
    df = df.withColumn("source_key", join_key)
    rates_df = targets_df.withColumn("source_key", join_key).drop("source")
    if is_broadcastable(rates_df):
        return df.join(broadcast(rates_df), "source_key", "left")
    return skew_aware_join(df, rates_df, ["source_key"], "left")


def _with_best_seed(
    targets_df: DataFrame, doc_sizes_df: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Select each source's best seed in one pass over the document sizes. Exact sums make this deterministic."""
    sampled_words = array(
        *[F.sum(col("size") * _copy_count(lit(seed))) for seed in seeds]
    )
    totals_df = (
        _with_targets(doc_sizes_df, targets_df)
        .groupBy(*targets_df.columns)
        .agg(sampled_words.alias("taken"))
    )
    abs_errors = transform(
        "taken", lambda word_count: F.abs(word_count - col("target"))
    )
    best_seed = lit(list(seeds))[array_position(abs_errors, array_min(abs_errors)) - 1]
    return totals_df.select(*targets_df.columns, best_seed.cast("long").alias("seed"))


def _with_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative ones")
    if not isinstance(weights, Mapping):
        return _with_source_index(sizes_df).withColumn(
            "weight", lit(values)[col("number") % len(values)]
        )
    weight_cases = [
        when(col("source").eqNullSafe(source), weight)
        for source, weight in zip(weights, values)
    ]
    return sizes_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))


def _with_source_index(sizes_df: DataFrame) -> DataFrame:
    """Add a zero-based index in source order. The single-task window sees only one row per sorted partition."""
    sorted_df = sizes_df.orderBy(asc_nulls_last("source")).withColumn(
        "serial", monotonically_increasing_id()
    )
    partitioned_df = staged(sorted_df, "source-order").withColumn(
        "part", shiftright("serial", _ROW_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    return partitioned_df.join(offsets_df, "part").withColumn(
        "number", col("before") + col("serial") % 2**_ROW_BITS
    )


def _words_per_weight(
    sources_df: DataFrame, budget: float, max_target: Column
) -> float:
    """Compute the words per unit of weight, increasing it until uncapped sources absorb the remaining budget."""
    allocation = 0.0
    while True:
        is_capped = max_target <= col("weight") * allocation
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_allocation := (budget * total_words - capped_words)
                / uncapped_weight
            )
            <= allocation
        ):
            return allocation
        allocation = next_allocation
