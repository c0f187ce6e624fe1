"""Logistic regression click model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from bidloom.models.encoding import TrainingSet
from bidloom.session import create_literal_df

COEFFICIENT_SCHEMA = (
    "feature string, coefficient double, objective double, train_rows bigint"
)


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression that minimises the weighted sum of losses plus an L2 penalty of ``0.5 * ||w||^2``."""

    max_iterations: int = 1_000
    tolerance: float = 1e-6

    def fit(self, training_set: TrainingSet) -> LogisticRegressionModel:
        """Fit the model. Spark regularises the mean loss, not the sum, so ``regParam`` is divided by total weight."""
        training_df = training_set.require_rows()
        return LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1 / training_set.size,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(training_df)


def build_coefficient_table(
    model: LogisticRegressionModel, features: Sequence[str], training_set: TrainingSet
) -> DataFrame:
    """Return the coefficients, intercept and final objective value of a model just fitted on ``training_set``."""
    coefficients = zip(
        [*features, "intercept"],
        [*model.coefficients.toArray().tolist(), model.intercept],
    )
    objective = model.summary.objectiveHistory[-1] * training_set.size
    rows = [(name, value, objective, training_set.size) for name, value in coefficients]
    return create_literal_df(training_set.rows.sparkSession, rows, COEFFICIENT_SCHEMA)
