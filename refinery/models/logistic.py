"""Logistic regression, fitted with Spark ML and applied as a column expression."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: the intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (
            weight * F.col(name).cast("double") for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 1.0,
    max_passes: int = 500,
) -> LogisticModel:
    """Fit a logistic regression that predicts a boolean ``label`` from non-null features.

    ``penalty`` is the L2 regularisation strength, roughly equivalent to that many counterexamples,
    so it only matters for small samples. With fewer than two classes, the model predicts the
    smoothed base rate.

    Duplicate examples are collapsed into one weighted row, which speeds up each optimiser iteration.
    Logs a warning if the fit has not converged after ``max_passes`` iterations.
    """
    values = F.array(*(F.col(name).cast("double") for name in features))
    target = F.col(label).cast("int")
    weighted_examples = materialize(
        examples.groupBy(values.alias("values"), target.alias("label")).count()
    ).rows
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    positives = class_counts.get(1, 0)
    negatives = class_counts.get(0, 0)
    if not (positives and negatives):
        return LogisticModel(math.log((positives + 1) / (negatives + 1)), {})

    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty / (positives + negatives),
        tol=1e-4,
        maxIter=max_passes,
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector(F.col("values")))
    )
    if model.summary.totalIterations >= max_passes:
        log.warning(
            "The model of %s has not converged after %d passes", label, max_passes
        )
    weights = dict(zip(features, map(float, model.coefficients), strict=True))
    return LogisticModel(model.intercept, weights)
