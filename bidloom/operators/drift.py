"""Data drift metrics between a reference period and the current period.

Inputs must have the ``period_name`` column added by :func:`bidloom.operators.splits.split_periods`.
Nulls and NaNs are excluded per column, and a distance is null if either period has no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from bidloom.distributed.ordering import with_running_sums
from bidloom.distributed.sketches import sketch_distributions
from bidloom.functions.numeric import present
from bidloom.operators.distributions import unpivot_numeric
from bidloom.operators.splits import REFERENCE
from bidloom.session import materialize, run_concurrently, create_literal_df

NUMERIC_COLUMNS = (
    "hour_of_day",
    "day_of_week",
    "floor_price",
    "bid_price",
    "cost",
    "revenue",
    "roi",
)
TEXT_COLUMNS = (
    "publisher_id",
    "exchange_id",
    "device_type",
    "os",
    "country",
    "campaign_id",
    "ad_id",
)
CATEGORICAL_COLUMNS = (*TEXT_COLUMNS, "is_weekend", "actual_click", "conversion")

# Minimum score to flag column drift, and minimum fraction of drifted columns to flag dataset drift.
COLUMN_THRESHOLD = 0.1
DATASET_THRESHOLD = 0.5

_PSI_BINS = 10
_MIN_PSI_SHARE = 1e-4
_MIN_STDDEV = 1e-3
# With this many sketch points per period, the estimated KS statistic is within 0.004 of the exact value.
_KS_SKETCH_POINTS = 500

_COUNT_COLUMNS = ("reference_n", "current_n")


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Cast ``columns`` to string and unpivot them into (``column_name``, ``value``) rows, dropping nulls."""
    string_df = df.select(*keep, *(col(name).cast("string") for name in columns))
    return string_df.unpivot(list(keep), list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )


def js_divergence_term(p: Column, q: Column) -> Column:
    """Return one value's contribution to the Jensen-Shannon divergence, given its probabilities ``p`` and ``q``."""
    mean = (p + q) / 2
    return (
        sum(when(prob == 0, 0.0).otherwise(prob * log(prob / mean)) for prob in (p, q))
        / 2
    )


def js_distance(divergence: Column) -> Column:
    """Return the Jensen-Shannon distance, clipping the divergence at 0 because rounding can make it slightly negative."""
    return sqrt(when(divergence < 0, 0.0).otherwise(divergence))


def normalize_by_stddev(distance: Column, reference_stddev: Column) -> Column:
    """Divide a Wasserstein distance by the reference standard deviation to make it comparable across columns."""
    return distance / greatest(reference_stddev, lit(_MIN_STDDEV))


def has_drifted(threshold: float) -> Column:
    """Return whether ``drift_score`` is at least ``threshold``; a null score yields false."""
    return (col("drift_score") >= threshold).eqNullSafe(True)


def _count_values_by_period(unpivoted_df: DataFrame) -> DataFrame:
    is_reference = col("period_name") == REFERENCE
    count_aggs = count_if(is_reference).alias("reference"), count_if(
        ~is_reference
    ).alias("current")
    return unpivoted_df.groupBy("column_name", "value").agg(*count_aggs)


def _period_proportions(
    reference_count: Column, current_count: Column
) -> tuple[Column, Column]:
    return try_divide(reference_count, "reference_n"), try_divide(
        current_count, "current_n"
    )


def _psi_term() -> Column:
    proportions = _period_proportions(col("reference"), col("current"))
    reference, current = (
        when(p < _MIN_PSI_SHARE, _MIN_PSI_SHARE).otherwise(p) for p in proportions
    )
    return (current - reference) * log(current / reference)


def _fill_missing_column_metrics(
    metrics: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from ``metrics``, with ``count_columns`` set to 0."""
    column_names_df = create_literal_df(
        metrics.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(metrics, "column_name", "left").fillna(
        0, list(count_columns)
    )


def compute_numeric_distances(
    periods_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute exact ``ks_stat``, ``wasserstein``, ``psi`` and ``reference_deviation`` per column.

    All three distances use a single cumulative count over the distinct values. Summation by parts gives the
    area between the CDFs without a lag or lead, and each value's decile is derived from the number of
    reference rows below it.
    """
    counts = _count_values_by_period(
        unpivot_numeric(periods_df, columns, keep=["period_name"])
    )
    cumulative_counts = with_running_sums(
        counts.withColumn("mass", col("value") * col("reference")),
        by=["column_name"],
        order=["value"],
        sums={"reference_upto": "reference", "current_upto": "current"},
        totals={
            "reference_n": "reference",
            "current_n": "current",
            "reference_mass": "mass",
        },
    )

    def compute_cdf_diff(reference_count: Column, current_count: Column) -> Column:
        reference_cdf, current_cdf = _period_proportions(reference_count, current_count)
        return F.abs(reference_cdf - current_cdf)

    cdf_diff = compute_cdf_diff(col("reference_upto"), col("current_upto"))
    previous_cdf_diff = compute_cdf_diff(
        expr("reference_upto - reference"), expr("current_upto - current")
    )
    decile = expr(
        f"least({_PSI_BINS} * (reference_upto - reference) div greatest(reference_n, 1), {_PSI_BINS - 1})"
    )
    centered_value = col("value") - try_divide("reference_mass", "reference_n")
    decile_stats = cumulative_counts.groupBy(
        "column_name", *_COUNT_COLUMNS, decile
    ).agg(
        F.sum("reference").alias("reference"),
        F.sum("current").alias("current"),
        F.max(cdf_diff).alias("gap"),
        F.sum(centered_value * (previous_cdf_diff - cdf_diff)).alias("area"),
        F.sum(col("reference") * centered_value * centered_value).alias("scatter"),
    )
    metrics = decile_stats.groupBy("column_name", *_COUNT_COLUMNS).agg(
        F.max("gap").alias("ks_stat"),
        F.sum("area").alias("wasserstein"),
        F.sum(_psi_term()).alias("psi"),
        sqrt(try_divide(F.sum("scatter"), "reference_n")).alias("reference_deviation"),
    )
    return _fill_missing_column_metrics(metrics, columns, _COUNT_COLUMNS)


def compute_categorical_distances(
    periods_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Compute the Jensen-Shannon distance, PSI and counts of new and missing categories per column."""
    counts = materialize(
        _count_values_by_period(
            unpivot_categorical(periods_df, columns, keep=["period_name"])
        )
    )
    # Small enough to broadcast: one row per column.
    totals = (
        counts.groupBy("column_name")
        .sum("reference", "current")
        .toDF("column_name", *_COUNT_COLUMNS)
    )
    counts_with_totals = counts.join(broadcast(totals), "column_name")
    metrics = counts_with_totals.groupBy("column_name", *_COUNT_COLUMNS).agg(
        js_distance(
            F.sum(
                js_divergence_term(
                    *_period_proportions(col("reference"), col("current"))
                )
            )
        ).alias("js_distance"),
        F.sum(_psi_term()).alias("psi"),
        count_if(col("reference") == 0).alias("new_values"),
        count_if(col("current") == 0).alias("vanished_values"),
    )
    return _fill_missing_column_metrics(
        metrics, columns, [*_COUNT_COLUMNS, "new_values", "vanished_values"]
    )


def build_drift_report(
    periods_df: DataFrame,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
    column_threshold: float = COLUMN_THRESHOLD,
    dataset_threshold: float = DATASET_THRESHOLD,
) -> DataFrame:
    """Return a drift score and flag per column, with the dataset-level drift flag repeated on every row."""
    numeric_distances, categorical_distances = run_concurrently(
        periods_df.sparkSession,
        lambda: compute_numeric_distances(periods_df, numeric_columns),
        lambda: compute_categorical_distances(periods_df, categorical_columns),
    )
    scores = numeric_distances.select(
        "column_name",
        lit("wasserstein").alias("drift_method"),
        normalize_by_stddev(col("wasserstein"), col("reference_deviation")).alias(
            "drift_score"
        ),
    ).union(
        categorical_distances.select(
            "column_name", lit("jensen_shannon"), "js_distance"
        )
    )
    return (
        scores.withColumn("drifted", has_drifted(column_threshold))
        .agg(
            collect_list(struct("*")).alias("columns"),
            avg(col("drifted").cast("int")).alias("drift_share"),
        )
        .select(inline(sort_array("columns")), "drift_share")
        .withColumn("dataset_drift", col("drift_share") >= dataset_threshold)
    )


def estimate_ks_statistics(
    periods_df: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic per ``group_key`` and column from sketches, to within 0.004."""
    numeric_df = periods_df.where(col(group_key).isNotNull()).withColumns(
        {name: present(name) for name in columns}
    )
    sketch_points = sketch_distributions(
        numeric_df.unpivot(
            [group_key, "period_name"], list(columns), "column_name", "value"
        ),
        by=[group_key, "column_name"],
        value="value",
        is_first=col("period_name") == REFERENCE,
        points=_KS_SKETCH_POINTS,
    )
    return sketch_points.groupBy(group_key, "column_name").agg(
        F.max("first_n").alias("reference_n"),
        F.max("second_n").alias("current_n"),
        F.max(F.abs(col("first_upto") - col("second_upto"))).alias("ks_stat"),
    )
