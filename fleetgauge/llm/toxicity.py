"""Document toxicity grading using ordinal regression on word and stem features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from fleetgauge.llm import ordinal
from fleetgauge.llm.arrays import HashSet, distinct, lists_by_row, window_hashes
from fleetgauge.llm.words import (
    CHUNK_ROWS,
    Words,
    map_texts,
    chunk_slices,
    text_or_empty,
)
from fleetgauge.sources.workspace import staged

# Word prefixes are also features, so the model recognizes inflected insults missing from the training data.
STEM_BYTES = (4, 6)
# These low bits of each feature hash are reserved for the row's index within its chunk, or for its grade.
_ROW_MASK = np.uint64(CHUNK_ROWS - 1)
_SKETCH_WORDS = 5
_GRADING_SCHEMA = (
    "struct<severity: double, toxic_probability: double, grade: int, toxic: boolean>"
)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: HashSet
    regression: ordinal.OrdinalModel


@dataclass(frozen=True)
class TrainingConfig:
    """The grade scale (starting at 0 for non-toxic) and training limits.

    At most ``max_labelled`` labels are used, sampled by a hash of their id. Spark selects the
    ``max_features`` features most strongly associated with higher grades, and only their values
    are collected for training. Exact and near-duplicate texts count once.
    """

    grade_count: int = 4
    max_labelled: int = 30_000
    max_features: int = 2_048
    l1: float = 0.25

    def __post_init__(self):
        if not 2 <= self.grade_count <= CHUNK_ROWS:
            raise ValueError(f"the scale needs between 2 and {CHUNK_ROWS} grades")


def train(
    docs: DataFrame, grades: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``grades`` (``doc_id``, ``grade``).

    Labels with a null id, no matching document, or a null or out-of-range grade are ignored. If an
    id has several grades, the highest is used. Without labels, the model always predicts non-toxic.
    """
    vocabulary, features, labels = _build_training_data(docs, grades, config)
    return ToxicityModel(
        vocabulary,
        ordinal.fit(features, labels, len(vocabulary), config.grade_count, config.l1),
    )


def train_on_flags(
    docs: DataFrame, flags: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Like ``train``, but for binary labels, where ``toxic`` is 1 or 0.

    A binary model is fitted first to score the examples. The toxic examples are then binned by
    score quantile into the grades above 0.
    """
    grades = flags.select("doc_id", col("toxic").cast("int").alias("grade"))
    vocabulary, features, labels = _build_training_data(
        docs, grades, replace(config, grade_count=2)
    )
    scores = features.times(
        ordinal.fit(features, labels, len(vocabulary), 2, config.l1).weights
    )
    ranks = np.searchsorted(np.sort(scores[labels == 1]), scores)
    pseudo_labels = labels * (
        1 + ranks * (config.grade_count - 1) // max(labels.sum(), 1)
    )
    return ToxicityModel(
        vocabulary,
        ordinal.fit(
            features, pseudo_labels, len(vocabulary), config.grade_count, config.l1
        ),
    )


def grade_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Grade the full text of each document without a shuffle, returning one row per input row.

    The output has ``doc_id``, ``severity`` (the expected grade), ``toxic_probability`` (of a grade
    above 0), ``grade`` (the median) and ``toxic`` (whether the probability exceeds ``threshold``).

    Null text is treated as empty, and scores like a text with no known features. Null ids and duplicate
    rows are graded normally. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _grading_column(model, threshold).alias("grading")
    ).select("doc_id", "grading.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``grade_documents`` classifies as toxic, leaving all columns unchanged."""
    return docs.filter(~_grading_column(model, threshold)["toxic"])


def _grading_column(model: ToxicityModel, threshold: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        exceedance = model.regression.exceedance(
            _build_feature_matrix(texts, model.vocabulary)
        )
        fields = (
            exceedance.sum(axis=1),
            exceedance[:, 0],
            (exceedance > 0.5).sum(axis=1, dtype=np.int32),
            exceedance[:, 0] > threshold,
        )
        return pa.StructArray.from_arrays(
            fields, ["severity", "toxic_probability", "grade", "toxic"]
        )

    return map_texts(predict, _GRADING_SCHEMA)


def _build_training_data(
    docs: DataFrame, grades: DataFrame, config: TrainingConfig
) -> tuple[HashSet, ordinal.SparseRows, np.ndarray]:
    sample = _labelled_sample(docs, grades, config.grade_count, config.max_labelled)
    vocabulary = _select_features(sample, config.grade_count, config.max_features)

    def vectorize(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts, vocabulary)
        columns = pa.array(matrix.columns, pa.int32())
        values = pa.array(matrix.values.astype(np.float32))
        return lists_by_row(matrix.rows, matrix.height, column=columns, value=values)

    features_col = map_texts(vectorize, "array<struct<column: int, value: float>>")
    rows = sample.select("sketch", "grade", features_col.alias("cells"))
    # Reapply the limit, since duplicate doc ids can give the sample more rows than there are labels.
    table = rows.orderBy("sketch", "grade").limit(config.max_labelled).toArrow()
    vectors = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    features = ordinal.SparseRows(
        len(table),
        vectors.value_parent_indices().to_numpy(),
        columns.astype(int),
        values,
    )
    return vocabulary, features, table["grade"].to_numpy()


def _labelled_sample(
    docs: DataFrame, grades: DataFrame, grade_count: int, sample_size: int
) -> DataFrame:
    valid_grades = grades.filter(
        col("doc_id").isNotNull() & col("grade").between(0, grade_count - 1)
    )
    max_grades = valid_grades.groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade")
    )
    sampled_grades = max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_grades), "doc_id"
    )
    with_sketches = labelled.withColumn("sketch", map_texts(_minhash_sketches, "long"))
    row_number = F.row_number().over(
        Window.partitionBy("sketch", "grade").orderBy("doc_id", "text")
    )
    return staged(
        with_sketches.withColumn("place", row_number).filter("place = 1").drop("place"),
        "toxicity-sample",
    )


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates are likely to share."""
    words = Words.folded(texts)
    rows, padding = words.rows(), _SKETCH_WORDS - 1
    positions = np.arange(len(words)) + padding * rows
    padded_hashes = np.zeros(len(words) + padding * len(texts), np.uint64)
    padded_hashes[positions] = words.hashes()
    is_start = (
        np.arange(len(words))
        <= np.maximum(words.bounds[1:] - _SKETCH_WORDS, words.bounds[:-1])[rows]
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        rows[is_start],
        window_hashes(padded_hashes, _SKETCH_WORDS)[positions[is_start]].view(np.int64),
    )
    return pa.array(min_hashes)


def _select_features(sample: DataFrame, grade_count: int, max_features: int) -> HashSet:
    """Select the features that are most significantly overrepresented above some grade threshold."""
    thresholds = range(grade_count - 1)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                rows, features = _extract_features(Words.folded(batch["text"][chunk]))
                feature_row_keys = distinct(features | rows.view(np.uint64))
                grades = (
                    batch["grade"][chunk]
                    .to_numpy()
                    .astype(np.uint64)[feature_row_keys & _ROW_MASK]
                )
                feature_grade_keys, doc_counts = np.unique(
                    feature_row_keys & ~_ROW_MASK | grades, return_counts=True
                )
                columns = [
                    (feature_grade_keys & mask).view(np.int64)
                    for mask in (~_ROW_MASK, _ROW_MASK)
                ]
                yield pa.record_batch(
                    [*columns, doc_counts], ["feature", "grade", "docs"]
                )

    counts_by_grade = dict(sample.groupBy("grade").count().collect())
    sample_size = sum(counts_by_grade.values())
    doc_freq = F.sum("docs")

    def compute_z_score(threshold: int) -> Column:
        """Return the z-score of a feature's document count above ``threshold``, relative to chance."""
        prior = sum(
            count for grade, count in counts_by_grade.items() if grade > threshold
        ) / max(sample_size, 1)
        excess = (
            F.sum(when(col("grade") > threshold, col("docs")).otherwise(0))
            - doc_freq * prior
        )
        return try_divide(
            excess,
            sqrt(doc_freq * (1 - doc_freq / (sample_size + 1)) * prior * (1 - prior)),
        )

    partial_counts = sample.select("text", "grade").mapInArrow(
        count_features, "feature long, grade long, docs long"
    )
    max_z_score = greatest(lit(0.0), *map(compute_z_score, thresholds))
    stats = partial_counts.groupBy("feature").agg(
        doc_freq.alias("seen"), max_z_score.alias("evidence")
    )
    selected = (
        stats.filter("seen > 1 AND evidence > 0")
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return HashSet(selected["feature"].to_numpy().view(np.uint64))


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and stem."""
    hash_arrays = [words.hashes(), *words.stem_hashes(STEM_BYTES)]
    return (
        np.tile(words.rows(), len(hash_arrays)),
        np.concatenate(hash_arrays) & ~_ROW_MASK,
    )


def _build_feature_matrix(texts: pa.Array, vocabulary: HashSet) -> ordinal.SparseRows:
    """Return log term counts, mildly length-normalized to offset chance matches without masking abuse in long texts."""
    words = Words.folded(texts)
    rows, features = _extract_features(words)
    matches, columns = vocabulary.find(features)
    flat_indices, counts = np.unique(
        columns * len(texts) + rows[matches], return_counts=True
    )
    columns, rows = np.divmod(flat_indices, len(texts))
    return ordinal.SparseRows(
        len(texts),
        rows,
        columns,
        np.log1p(counts) / (1 + words.counts[rows] / 100) ** 0.25,
    )
