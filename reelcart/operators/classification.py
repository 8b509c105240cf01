"""Logistic regression models, trained with MLlib and scored with native column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, floor, lit, when

from reelcart import storage
from reelcart.operators.joins import join_dimension

# Number of observations at which a key's own mean has the same weight as the shared prior.
TARGET_ENCODING_SMOOTHING = 4.0
TARGET_ENCODING_FEATURES = ("record_mean", "record_weight")

_PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """One weight per feature column, an intercept, and the positive rate in the training data."""

    weights: Mapping[str, float]
    intercept: float
    base_rate: float

    def probability(self) -> Column:
        """Return the probability of the positive class for rows that have the feature columns."""
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        storage.write_bytes(
            spark, path, json.dumps(asdict(self)).encode(), replace=True
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Read a model written by :meth:`save`."""
        return cls(**json.loads(storage.read_bytes(spark, path)))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, weight: str | None = None
) -> LogisticModel:
    """Fit a lightly regularized logistic regression to non-null features and a boolean label.

    Return an intercept-only model if the training data does not contain both classes.
    """
    training_df = df.select(
        array_to_vector(array(*(col(name).cast("double") for name in features))),
        col(label).cast("double"),
        col(weight).cast("double") if weight else lit(1.0),
    ).toDF("features", "label", "weight")
    training_df.persist()
    try:
        class_weights = dict(training_df.groupBy("label").sum("weight").collect())
        negative = class_weights.get(0.0, 0.0)
        positive = class_weights.get(1.0, 0.0)
        base_rate = positive / (positive + negative) if class_weights else 0.5
        if len(class_weights) < 2:
            return LogisticModel(
                {}, math.log((positive + 1) / (negative + 1)), base_rate
            )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-4, tol=1e-4, maxIter=50
        )
        model = estimator.fit(training_df)
    finally:
        training_df.unpersist()
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(weights, model.intercept, base_rate)


def forecast_quality(
    predictions: DataFrame, label: str, probability: str, base_rate: float
) -> dict[str, float | None]:
    """Compute ROC AUC and MSE on labelled rows, plus the MSE of always predicting ``base_rate``.

    The rows are aggregated into narrow probability bins in one pass, which avoids a global sort.
    """
    outcome = col(label).cast("double")
    bins = (
        predictions.filter(outcome.isNotNull())
        .groupBy(floor(col(probability) * _PROBABILITY_BINS))
        .agg(
            F.sum(outcome), F.sum(1 - outcome), F.sum((col(probability) - outcome) ** 2)
        )
        .collect()
    )
    _, positives, negatives, squared_errors = np.array(sorted(bins)).reshape(-1, 4).T
    n_positive = positives.sum()
    n_negative = negatives.sum()
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    baseline_errors = n_positive * (1 - base_rate) ** 2 + n_negative * base_rate**2
    n_rows = int(n_positive + n_negative)
    return {
        "n_labelled": n_rows,
        "area_under_roc": _safe_divide(concordant_pairs, n_positive * n_negative),
        "mean_squared_error": _safe_divide(squared_errors.sum(), n_rows),
        "baseline_mean_squared_error": _safe_divide(baseline_errors, n_rows),
    }


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return float(numerator / denominator) if denominator else None


def track_record(training_df: DataFrame, key: str, outcome: str) -> DataFrame:
    """Return the sum and count of a historical ``outcome`` per key, for target encoding.

    An example is the handling time per seller.
    """
    return (
        training_df.select(key, outcome)
        .dropna()
        .groupBy(key)
        .agg(F.sum(outcome).alias("record_sum"), F.count("*").alias("record_count"))
    )


def with_target_encoding(
    df: DataFrame, target_stats: DataFrame, key: str, own_outcome: str | None = None
) -> DataFrame:
    """Add :data:`TARGET_ENCODING_FEATURES`: the key's smoothed mean outcome and confidence weight.

    Both are 0 for an unseen key. For training rows, pass the outcome column as ``own_outcome`` to
    use leave-one-out encoding; otherwise the target would leak into the feature.
    """
    total = coalesce("record_sum", lit(0.0))
    count = coalesce("record_count", lit(0))
    if own_outcome is not None:
        is_counted = col(own_outcome).isNotNull() & col(key).isNotNull()
        total = total - when(is_counted, col(own_outcome)).otherwise(0.0)
        count = count - is_counted.cast("int")
    features = (
        total / (count + TARGET_ENCODING_SMOOTHING),
        count / (count + TARGET_ENCODING_SMOOTHING),
    )
    joined = join_dimension(df, target_stats, key, "left").withColumns(
        dict(zip(TARGET_ENCODING_FEATURES, features))
    )
    return joined.drop("record_sum", "record_count")
