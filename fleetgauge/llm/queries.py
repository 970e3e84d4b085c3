"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads full tables from that directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from fleetgauge.llm import (
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from fleetgauge.llm.license_templates import BASE_PHRASES, NOTICES
from fleetgauge.llm.words import SPACE_PATTERN
from fleetgauge.sources.tables import table_path

# Standard mix settings: round-robin source weights, output size relative to the corpus, and maximum epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2

# Standard URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def sql_of(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has no SQL equivalent."""
    sql_file = files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_on_flags(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def standard_mix_targets(docs: DataFrame) -> DataFrame:
    return mixing.compute_source_targets(docs, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_REPEATS)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and verdict from a model trained on the labels."""
    return toxicity.grade_documents(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    groups_df = groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-blank lines that occur earlier in the corpus, individually or in runs, from each document."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir), min_lines=1
    ).drop("removed_lines")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and the document to keep."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removed word count and a hash of the remaining words."""
    deduplicated_df = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    normalized_text = trim(regexp_replace("text", SPACE_PATTERN, " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's target."""
    docs = read_corpus_table(spark, data_dir)
    counts_df = mixing.sample_copy_counts(docs, standard_mix_targets(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return counts_df.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and best-matching standard rule, and whether it is allowed."""
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and top score, with the count and positions of base phrase matches."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned_df = licenses.scan_licenses(
        read_corpus_table(spark, data_dir), BASE_PHRASES + NOTICES
    )
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and closest match."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    leaks_df = decontamination.find_leaks(
        read_corpus_table(spark, data_dir), benchmark_df
    )
    sort_keys = transform(
        "leaks", lambda leak: struct(leak["edit_distance"], leak["item_id"])
    )
    closest_df = leaks_df.withColumns(
        {"n_items": size("leaks").cast("long"), "closest": array_min(sort_keys)}
    )
    return closest_df.select(
        "doc_id", "contaminated", "n_items", "closest.item_id", "closest.edit_distance"
    )
