"""Evaluation metrics for click predictions, computed for any number of models or segments at once.

Inputs must have ``predicted_ctr`` and ``actual_click`` columns; rows where either is null or invalid are
excluded. Ranking metrics are exact: rows are aggregated by distinct probability rather than binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from bidloom.distributed.ordering import with_running_sums
from bidloom.distributed.sketches import sketch_distributions
from bidloom.functions.calendar import event_date
from bidloom.functions.numeric import (
    clip,
    count_edges_below,
    ratio_or_zero,
    round_half_even,
)

BY_MODEL = ("model",)

_PROBABILITY_EPSILON = 2.0**-52
# With this many sketch points per class, the estimated AUC is within 0.001 of the exact value.
_AUC_SKETCH_POINTS = 2_000


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(
        col("actual_click").isin(0, 1) & col("predicted_ctr").between(0.0, 1.0)
    )


def compute_threshold_counts(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the counts used by ranking metrics, with one row per group and distinct probability (``threshold``).

    Each row has the positive and negative counts at that threshold, the cumulative counts at or above it
    (``true_positives``, ``false_positives``) and the group's total clicks.
    """
    is_click = col("actual_click") == 1
    label_counts = (
        _filter_valid_predictions(predictions)
        .groupBy(*by, col("predicted_ctr").alias("threshold"))
        .agg(
            count_if(is_click).alias("clicks_at"),
            count_if(~is_click).alias("misses_at"),
        )
    )
    return with_running_sums(
        label_counts,
        by=by,
        order=[-col("threshold")],
        sums={"true_positives": "clicks_at", "false_positives": "misses_at"},
        totals={"all_clicks": "clicks_at"},
    )


def _precision() -> Column:
    return col("true_positives") / (col("true_positives") + col("false_positives"))


def compute_ranking_metrics(
    threshold_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute ROC AUC, log loss and average precision per group from :func:`compute_threshold_counts` output.

    Tied pairs count as 0.5 in the AUC, and precision is not interpolated. A metric is null if a class it
    requires is absent.
    """
    positives = col("clicks_at")
    negatives = col("misses_at")
    threshold = col("threshold")
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    concordant_pairs = F.sum(negatives * (col("true_positives") - positives / 2))
    clipped_prob = clip(threshold, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return threshold_counts.groupBy(*by).agg(
        (total_positives + total_negatives).alias("cases"),
        total_positives.alias("clicks"),
        (
            F.sum(threshold * (positives + negatives))
            / (total_positives + total_negatives)
        ).alias("mean_predicted"),
        try_divide(
            concordant_pairs, total_positives.cast("double") * total_negatives
        ).alias("auc_roc"),
        (
            -F.sum(positives * log(clipped_prob) + negatives * log1p(-clipped_prob))
            / (total_positives + total_negatives)
        ).alias("log_loss"),
        try_divide(F.sum(positives * _precision()), total_positives).alias(
            "avg_precision"
        ),
    )


def compute_model_metrics(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute ranking metrics directly from predictions; see :func:`compute_ranking_metrics`."""
    return compute_ranking_metrics(compute_threshold_counts(predictions, by), by)


def compute_daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics per model and date, including the day-over-day change in AUC."""
    daily_metrics = compute_model_metrics(
        predictions.withColumn("event_date", event_date()), ["model", "event_date"]
    )
    model_window = Window.partitionBy("model").orderBy("event_date")
    is_consecutive_day = (
        datediff("event_date", lag("event_date").over(model_window)) == 1
    )
    auc_change = round_half_even(col("auc_roc") - lag("auc_roc").over(model_window), 9)
    return daily_metrics.withColumn("auc_change", when(is_consecutive_day, auc_change))


def compute_precision_recall_curve(
    threshold_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the full precision-recall curve per group from :func:`compute_threshold_counts` output."""
    recall = try_divide("true_positives", "all_clicks")
    return threshold_counts.select(
        *by,
        "threshold",
        "true_positives",
        "false_positives",
        _precision().alias("precision"),
        recall.alias("recall"),
    )


def compute_calibration_curve(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compute mean predicted and observed CTR in equal-width, right-inclusive probability bins."""
    bin_index = count_edges_below(
        "predicted_ctr", [index / num_bins for index in range(1, num_bins)]
    )
    return (
        _filter_valid_predictions(predictions)
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            count("*").alias("cases"),
            avg("predicted_ctr").alias("mean_predicted"),
            avg("actual_click").alias("fraction_positive"),
        )
    )


def build_classification_report(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, threshold: float = 0.5
) -> DataFrame:
    """Report per-class, macro and weighted precision, recall and F1, predicting a click at or above ``threshold``."""
    actual = col("actual_click")
    predicted = (col("predicted_ctr") >= threshold).cast("int")
    metric_names = ("precision", "recall", "f1")

    def build_class_metrics(label: int) -> Column:
        support = count_if(actual == label)
        predicted_count = count_if(predicted == label)
        tp = count_if((actual == label) & (predicted == label))
        ratios = [
            ratio_or_zero(tp, predicted_count),
            ratio_or_zero(tp, support),
            ratio_or_zero(2 * tp, predicted_count + support),
        ]
        metric_columns = (
            ratio.alias(name) for name, ratio in zip(metric_names, ratios)
        )
        return struct(
            lit(str(label)).alias("label"), *metric_columns, support.alias("support")
        )

    negative, positive = col("miss"), col("click")

    def build_average_metrics(
        label: str, negative_weight: Column | int, positive_weight: Column | int
    ) -> Column:
        means = [
            (negative[name] * negative_weight + positive[name] * positive_weight)
            / (negative_weight + positive_weight)
            for name in metric_names
        ]
        metric_columns = (mean.alias(name) for name, mean in zip(metric_names, means))
        return struct(
            lit(label).alias("label"),
            *metric_columns,
            (negative["support"] + positive["support"]).alias("support"),
        )

    accuracy = avg((actual == predicted).cast("int")).alias("accuracy")
    class_metrics = (
        _filter_valid_predictions(predictions)
        .groupBy(*by)
        .agg(
            build_class_metrics(0).alias("miss"),
            build_class_metrics(1).alias("click"),
            accuracy,
        )
    )
    report_rows = array(
        negative,
        positive,
        build_average_metrics("macro avg", 1, 1),
        build_average_metrics("weighted avg", negative["support"], positive["support"]),
    )
    return class_metrics.select(*by, inline(report_rows), "accuracy")


def estimate_auc(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Estimate ROC AUC to within 0.001 from one quantile sketch per class, in a single scan without sorting the input."""
    sketch_points = sketch_distributions(
        _filter_valid_predictions(predictions),
        by=by,
        value="predicted_ctr",
        is_first=col("actual_click") == 1,
        points=_AUC_SKETCH_POINTS,
    )
    negative_fraction_below = col("second_upto") - col("second_at") / 2
    return sketch_points.groupBy(*by).agg(
        F.max(col("first_n") + col("second_n")).alias("cases"),
        F.max("first_n").alias("clicks"),
        clip(F.sum(col("first_at") * negative_fraction_below), 0.0, 1.0).alias(
            "auc_roc"
        ),
    )
