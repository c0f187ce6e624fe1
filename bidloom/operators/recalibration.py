"""Recalibrate a class-balanced model's probabilities to the observed CTR by scaling the odds by a constant."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from bidloom.session import materialize

_TOLERANCE = 1e-9
# The search runs over log(odds factor), within [-_LOG_RANGE, _LOG_RANGE].
_LOG_RANGE = 600.0
_MAX_ITERATIONS = 100


def apply_odds_factor(probability: Column, odds_factor: float) -> Column:
    """Multiply the odds of ``probability`` by ``odds_factor`` and return the resulting probability."""
    return odds_factor * probability / (odds_factor * probability + (1 - probability))


def fit_odds_factor(scored_df: DataFrame) -> float:
    """Find the odds factor that makes the mean ``predicted_ctr`` of labelled requests match their observed CTR.

    Returns 1 if a class is missing or no solution exists. The mean increases monotonically with the factor, so
    Newton's method with a bisection fallback converges in a few aggregations over the label and prediction columns.
    """
    predictions_df = materialize(scored_df.select("actual_click", "predicted_ctr"))
    raw_ctr = col("predicted_ctr")
    low, high, log_factor = -_LOG_RANGE, _LOG_RANGE, 0.0
    means_at_bounds = (
        avg(apply_odds_factor(raw_ctr, math.exp(bound))) for bound in (low, high)
    )
    observed_ctr, min_mean, max_mean = predictions_df.agg(
        avg("actual_click"), *means_at_bounds
    ).first()
    if (
        observed_ctr in (None, 0, 1)
        or not min_mean - _TOLERANCE <= observed_ctr <= max_mean + _TOLERANCE
    ):
        return 1.0
    for _ in range(_MAX_ITERATIONS):
        calibrated_ctr = apply_odds_factor(raw_ctr, math.exp(log_factor))
        mean_ctr, slope = predictions_df.agg(
            avg(calibrated_ctr), avg(calibrated_ctr * (1 - calibrated_ctr))
        ).first()
        if abs(mean_ctr - observed_ctr) <= _TOLERANCE:
            break
        low, high = (log_factor, high) if mean_ctr < observed_ctr else (low, log_factor)
        newton_estimate = (
            log_factor + (observed_ctr - mean_ctr) / slope if slope else math.inf
        )
        log_factor = (
            newton_estimate if low < newton_estimate < high else (low + high) / 2
        )
    return math.exp(log_factor)
