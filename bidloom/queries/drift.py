"""Drift detection queries for the processed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import drift
from bidloom.operators.daily_drift import compute_daily_drift
from bidloom.operators.splits import split_periods
from bidloom.plans import monitoring
from bidloom.queries import inputs


def _load_periods(spark: SparkSession, folder: str) -> DataFrame:
    return split_periods(inputs.processed_log(spark, folder)).rows


def drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report column-level and dataset-level drift in the latest 30% of the log."""
    return monitoring.report_drift(
        inputs.ensure_processed_log(inputs.create_empty_store(spark), folder)
    )


def numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic, Wasserstein distance and PSI for each numeric column."""
    return drift.compute_numeric_distances(_load_periods(spark, folder)).drop(
        "reference_deviation"
    )


def categorical_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jensen-Shannon distance, PSI and counts of new and vanished values for each string column."""
    return drift.compute_categorical_distances(_load_periods(spark, folder))


def daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's drift score for every day after the log's first week."""
    return compute_daily_drift(inputs.processed_log(spark, folder))


def approx_numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Kolmogorov-Smirnov statistics for each exchange's prices as a low-cost drift check."""
    return drift.estimate_ks_statistics(
        _load_periods(spark, folder),
        "exchange_id",
        ["floor_price", "bid_price", "cost"],
    )
