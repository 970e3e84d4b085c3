"""Logistic regression model for the probability that a host breaches within the next few minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    tanh,
    var_pop,
)

from fleetgauge.config import DEFAULT_RULES, Rules
from fleetgauge.functions.clock import MINUTE, add_seconds
from fleetgauge.functions.numbers import clamp
from fleetgauge.operators.samples import compute_minute_means, minute_start

HORIZON_MINUTES = 5


def build_examples(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the ``features`` and ``will_breach`` label for each host and minute with samples.

    Features use only the current and earlier minutes. Distances from the threshold are
    bounded with tanh so that an outlier can't dominate the fit.
    """
    load = col("avg_value")
    host_window = Window.partitionBy("host").orderBy("minute")
    rolling_window = host_window.rangeBetween(-4, 0)
    cumulative_window = host_window.rowsBetween(Window.unboundedPreceding, 0)
    is_breach = load > rules.threshold
    minute_stats = compute_minute_means(samples).withColumns(
        {
            "recent_peak": F.max(load).over(rolling_window),
            "recent_mean": avg(load).over(rolling_window),
            "usual_load": avg(load).over(cumulative_window),
            "breach_share": avg(is_breach.cast("double")).over(cumulative_window),
            "will_breach": count_if(is_breach).over(
                host_window.rangeBetween(1, HORIZON_MINUTES)
            )
            > 0,
        }
    )
    load_cols = ("avg_value", "recent_peak", "usual_load")
    threshold_distances = [
        tanh((col(col_name) - rules.threshold) / scale)
        for col_name in load_cols
        for scale in (4, 20)
    ]
    features = array(
        *threshold_distances,
        tanh((load - col("recent_mean")) / 10),
        sqrt("breach_share"),
    )
    return minute_stats.select(
        "host", minute_start(), "will_breach", features.alias("features")
    )


def train(examples: DataFrame, cutoff: datetime, model_path: str) -> bool:
    """Fit and save a model on the examples whose label was known by ``cutoff``.

    Returns False without saving a model if there are no such examples.
    """
    eligible = examples.filter(
        add_seconds("minute_start", (HORIZON_MINUTES + 1) * MINUTE) <= lit(cutoff)
    )
    if eligible.isEmpty():
        return False
    training_data = eligible.withColumns(
        {
            "label": col("will_breach").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    LogisticRegression(maxIter=15, regParam=1e-3, tol=1e-3).fit(training_data).save(
        model_path
    )
    return True


def score(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Add the breach ``probability`` predicted by the saved model.

    Without a model, fall back to a heuristic based on the current load's distance from the threshold.
    """
    if model_path is None:
        return examples.withColumn("probability", (1 + col("features")[0]) / 2).drop(
            "features"
        )
    predictions = LogisticRegressionModel.load(model_path).transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    probability = clamp(vector_to_array("probability")[1], 0.0, 1.0)
    return predictions.select(
        *examples.drop("features").columns, probability.alias("probability")
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared error (Brier score) of the model and of a base-rate baseline."""
    label = col("will_breach").cast("double")
    return predictions.agg(
        count("*").alias("tested_rows"),
        avg((col("probability") - label) ** 2).alias("model_error"),
        var_pop(label).alias("baseline_error"),
    )
