import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetgauge.llm import ordinal, toxicity
from fleetgauge.llm.queries import read_corpus_table
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

GRADE_SCHEMA = "doc_id long, grade int"
# Synthetic insults indexed by grade, from non-toxic to most severe.
INSULTS = ["", "blorfy", "snarkle snarkle", "grumvex grumvex snarkle"]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(
        spark,
        [
            f"{generate_text(doc_id, 40, vocabulary=60)} {INSULTS[doc_id % 4]}"
            for doc_id in range(400)
        ],
    )
    grades = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (None, 3),
        (0, None),
        (4, 9),
        (9_999, 1),
        (3, 0),
    ]
    return toxicity.train(
        with_conflicting_columns(docs),
        make_df(spark, grades, GRADE_SCHEMA),
        toxicity.TrainingConfig(max_labelled=300),
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(6_000, 3))
    weights = np.array([1.5, 0.7, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = ordinal.SparseRows(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    fitted = ordinal.fit(features, grades, width=3, grade_count=4, l1=0.1)
    assert fitted.weights == pytest.approx(weights, abs=0.1)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.1)


def test_feature_initially_masked_by_correlated_feature_gets_nonzero_weight():
    rng = np.random.default_rng(2)
    strong, weak, noise = rng.random((3, 1_000))
    values = np.c_[strong, strong + 0.5 * weak + 0.1 * noise, weak]
    grades = (4 * strong + 0.3 * weak + rng.logistic(size=len(values)) > 2).astype(int)
    features = ordinal.SparseRows(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    assert (
        ordinal.fit(features, grades, width=3, grade_count=2, l1=0.25).weights[2] > 0.05
    )


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    texts = [
        f"{INSULTS[grade].upper()}! {generate_text(1_000 + grade, 40, vocabulary=60)}"
        for grade in range(4)
    ]
    rows = sorted(toxicity.grade_documents(make_corpus(spark, texts), model).collect())
    assert [(row.grade, row.toxic) for row in rows] == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]
    assert [row.severity for row in rows] == pytest.approx([0, 1, 2, 3], abs=0.25)


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (8, generate_text(1, 20_000, vocabulary=60)),
    ]
    toxic_suffix = " ".join(random.Random(1).choices(INSULTS, k=30))
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *clean_rows,
                (None, INSULTS[2]),
                (9, f"{generate_text(2, 20_000)} {toxic_suffix}"),
            ],
            DOC_SCHEMA,
        )
    )
    assert assert_columns_preserved(toxicity.drop_toxic(docs, model), docs) == sorted(
        clean_rows, key=repr
    )


def test_recall_and_precision_on_held_out_documents(spark, large_data_dir):
    docs, labels = (
        read_corpus_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 5 == 0
    predictions = toxicity.grade_documents(
        docs.filter(is_held_out),
        toxicity.train_on_flags(docs, labels.filter(~is_held_out)),
    )
    ground_truth = labels.select("doc_id", (col("toxic") == 1).alias("truth"))
    pairs = collect_rows(predictions.join(ground_truth, "doc_id"), "toxic", "truth")
    true_positives = pairs.count((True, True))
    assert true_positives / sum(actual for _, actual in pairs) > 0.9
    assert true_positives / sum(predicted for predicted, _ in pairs) > 0.95


def test_empty_labels_and_empty_input(spark):
    docs = make_corpus(spark, INSULTS)
    untrained = toxicity.train_on_flags(
        docs, make_df(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.drop_toxic(docs, untrained).count() == len(INSULTS)
    assert toxicity.grade_documents(make_corpus(spark, []), untrained).count() == 0
