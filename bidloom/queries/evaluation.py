"""Queries that evaluate the click models served in past auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import evaluation
from bidloom.queries import inputs


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ROC AUC, log loss and average precision for each model."""
    return evaluation.compute_model_metrics(inputs.served(spark, folder)).drop(
        "mean_predicted"
    )


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision-recall curve, using every distinct predicted probability as a threshold."""
    return evaluation.compute_precision_recall_curve(
        evaluation.compute_threshold_counts(inputs.served(spark, folder))
    )


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's mean prediction with the observed CTR in ten bins."""
    return evaluation.compute_calibration_curve(inputs.served(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each model as a binary classifier."""
    return evaluation.build_classification_report(inputs.served(spark, folder))


def auc_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ROC AUC by model and publisher."""
    group_cols = ["model", "publisher_id"]
    metrics_df = evaluation.compute_model_metrics(
        inputs.served(spark, folder).where("publisher_id is not null"), group_cols
    )
    return metrics_df.select(*group_cols, "cases", "clicks", "auc_roc")


def daily_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics for each model to track performance degradation."""
    return evaluation.compute_daily_metrics(inputs.served(spark, folder))


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.001, cheaply enough for routine monitoring."""
    return evaluation.estimate_auc(inputs.served(spark, folder))
