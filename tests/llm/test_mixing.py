import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetgauge.llm import joins, mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

DOC_SCHEMA = "doc_id long, text string, source string"


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    word_counts = {None: 500, "𝒳": 350, "\uffff": 0, "a": 140, "B": 10}
    docs_df = make_df(
        spark,
        [(0, "word\n" * count, source) for source, count in word_counts.items()],
        DOC_SCHEMA,
    )
    # With a 1,500-word budget, B hits its repeat cap first. Redistributing the excess caps
    # 𝒳 and a, and the null source gets the remainder.
    assert_same_rows(
        collect_rows(
            mixing.compute_source_targets(
                docs_df, (5, 2, 1), budget=1.5, max_repeats=2
            ).drop("seed")
        ),
        [
            ("B", 10, 5.0, 20.0, 2.0),
            ("a", 140, 2.0, 280.0, 2.0),
            ("\uffff", 0, 1.0, 0.0, 0.0),
            ("𝒳", 350, 5.0, 700.0, 2.0),
            (None, 500, 2.0, 500.0, 1.0),
        ],
    )


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(
    spark, small_limits, monkeypatch
):
    source = lit(["hot", "hot", "small", "unlisted"])[col("id") % 4]
    docs_df = spark.range(8_000).select(
        col("id").alias("doc_id"), lit("a b").alias("text"), source.alias("source")
    )
    targets_df = mixing.compute_source_targets(
        docs_df, {"hot": 3, "small": 7}, budget=0.5
    )
    mixed_rows = collect_rows(mixing.mix(docs_df, targets_df), "source", "doc_id")
    assert Counter(source for source, _ in mixed_rows) == pytest.approx(
        {"hot": 1_200, "small": 2_800}, rel=0.05
    )
    copy_counts = {
        (source, copies) for (source, _), copies in Counter(mixed_rows).items()
    }
    assert copy_counts == {("hot", 1), ("small", 1), ("small", 2)}
    reseeded_df = mixing.compute_source_targets(
        docs_df, {"hot": 3, "small": 7}, budget=0.5, seeds=[2**40]
    )
    assert (
        collect_rows(mixing.mix(docs_df, reseeded_df), "source", "doc_id") != mixed_rows
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert collect_rows(
        mixing.compute_source_targets(
            docs_df.repartition(3), {"hot": 3, "small": 7}, budget=0.5
        )
    ) == collect_rows(targets_df)
    assert (
        collect_rows(mixing.mix(docs_df.repartition(3), targets_df), "source", "doc_id")
        == mixed_rows
    )


def test_selects_seed_with_lowest_sampling_error_per_source(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(5, 1)), "abcdef"[doc_id % 6])
        for doc_id in range(300)
    ]
    docs_df = make_df(spark, rows, DOC_SCHEMA)
    targets_df = mixing.compute_source_targets(docs_df, [1], budget=0.7)

    def compute_errors(seed):
        sampled_df = mixing.sample_copy_counts(
            docs_df, targets_df.withColumn("seed", seed)
        )
        relative_error = F.abs(F.sum(col("size") * col("copies")) / col("target") - 1)
        return [
            row[-1]
            for row in collect_rows(
                sampled_df.groupBy("row.source", "target").agg(relative_error)
            )
        ]

    errors = compute_errors(col("seed"))
    errors_by_seed = [compute_errors(lit(seed)) for seed in range(mixing.SEED_CHOICES)]
    assert errors == list(map(min, zip(*errors_by_seed)))
    assert max(errors) < 0.05 < max(errors_by_seed[0])


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        (None, "x", None),
        (1, "x", ""),
        (1, "x", ""),
        *((2, text, "odd") for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (3, None, "wordless")], DOC_SCHEMA)
    )
    mixed_df = mixing.mix(
        docs_df, mixing.compute_source_targets(docs_df, [1], budget=9, max_repeats=2)
    )
    assert assert_columns_preserved(mixed_df, docs_df) == sorted(rows * 2, key=repr)


def test_empty_input(spark):
    docs_df = make_df(spark, [], DOC_SCHEMA)
    assert mixing.mix(docs_df, mixing.compute_source_targets(docs_df, [1])).count() == 0
