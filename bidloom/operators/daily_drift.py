"""Daily drift scores against a reference period made up of the first days of the log.

Cross joining the reference period with the later days would replicate its values once per day. Instead, the
reference distribution is kept once and evaluated only at each day's own values, so the cost depends only on
the size of the log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from bidloom.distributed.ordering import with_running_sums
from bidloom.functions.calendar import event_date
from bidloom.functions.numeric import count_or_zero
from bidloom.operators import drift
from bidloom.operators.distributions import unpivot_numeric
from bidloom.operators.splits import collect_distinct_dates
from bidloom.session import materialize, run_concurrently, create_literal_df

_KEY_COLUMNS = ["event_date", "column_name"]


def compute_daily_drift(
    processed_df: DataFrame,
    reference_days: int = 7,
    numeric_columns: Sequence[str] = drift.NUMERIC_COLUMNS,
    categorical_columns: Sequence[str] = drift.CATEGORICAL_COLUMNS,
    threshold: float = drift.COLUMN_THRESHOLD,
) -> DataFrame:
    """Score drift per column for each day after the first ``reference_days``, using the drift report's metrics."""
    dates = collect_distinct_dates(processed_df, event_date())
    cutoff_date = min(dates, default=date.today()) + timedelta(days=reference_days)
    dated_df = processed_df.withColumn(
        "event_date", when(event_date() >= cutoff_date, event_date())
    )

    def count_values(unpivoted_df: DataFrame) -> DataFrame:
        return unpivoted_df.groupBy(*_KEY_COLUMNS, "value").agg(
            count("*").alias("rows")
        )

    numeric_scores, categorical_scores = run_concurrently(
        processed_df.sparkSession,
        lambda: _score_numeric_drift(
            count_values(
                unpivot_numeric(dated_df, numeric_columns, keep=["event_date"])
            )
        ),
        lambda: _score_categorical_drift(
            count_values(
                drift.unpivot_categorical(
                    dated_df, categorical_columns, keep=["event_date"]
                )
            )
        ),
    )
    date_column_pairs = [
        (day, name)
        for day in dates
        if day >= cutoff_date
        for name in [*numeric_columns, *categorical_columns]
    ]
    grid = create_literal_df(
        processed_df.sparkSession,
        date_column_pairs,
        "event_date date, column_name string",
    )
    scores = grid.join(
        numeric_scores.union(categorical_scores), _KEY_COLUMNS, "left"
    ).fillna(0, ["current_n"])
    return scores.withColumn("drifted", drift.has_drifted(threshold))


def _is_reference() -> Column:
    """Match reference rows, whose ``event_date`` is null so that they aggregate as one group."""
    return col("event_date").isNull()


def _score_categorical_drift(counts: DataFrame) -> DataFrame:
    """Compute daily Jensen-Shannon distances. Absent values add ln(2)/2 times their reference proportion to the divergence."""
    counts = materialize(counts)
    # Small enough to broadcast: one row per column and date.
    totals = counts.groupBy(*_KEY_COLUMNS).agg(F.sum("rows").alias("current_n"))
    totals = totals.withColumn("reference_n", _reference_value(col("current_n"))).where(
        ~_is_reference()
    )
    reference_counts = counts.where(_is_reference()).select(
        "column_name", "value", col("rows").alias("reference_rows")
    )
    joined_df = counts.join(broadcast(totals), _KEY_COLUMNS).join(
        reference_counts, ["column_name", "value"], "left"
    )

    matched_count = count_or_zero("reference_rows")
    observed_divergence = F.sum(
        drift.js_divergence_term(
            try_divide(matched_count, "reference_n"), col("rows") / col("current_n")
        )
    )
    unmatched_proportion = try_divide(
        col("reference_n") - F.sum(matched_count), "reference_n"
    )
    score = drift.js_distance(
        observed_divergence + unmatched_proportion * math.log(2) / 2
    )
    return (
        joined_df.groupBy(*_KEY_COLUMNS, "current_n", "reference_n")
        .agg(score.alias("drift_score"))
        .drop("reference_n")
    )


def _reference_value(value: Column) -> Column:
    """Look up ``value`` in the reference row for the same ``column_name``. Assumes one row per column and date."""
    return F.max(when(_is_reference(), value)).over(Window.partitionBy("column_name"))


def _score_numeric_drift(counts: DataFrame) -> DataFrame:
    """Compute daily Wasserstein distances, normalized by the reference standard deviation.

    The distance is the integral of |Q(u) - q(u)| over u in [0, 1], where Q and q are the reference and daily
    quantile functions. Let a day's value x cover the CDF interval [a, b], let c be the reference CDF at x
    clipped to [a, b], and let M(u) be the integral of Q from 0 to u. Then x contributes

        x (2c - a - b) + M(a) + M(b) - 2 M(c).

    The terms come from three running sums: a and b within each day, c and M(c) ordered by value, and M(a) and
    M(b) ordered by cumulative probability.
    """
    cdf_intervals = _spans(counts)
    area = col("own_area") + col("weight") * col("integral")
    daily_stats = (
        _with_reference_integral(_build_evaluation_points(cdf_intervals))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sum("rows").alias("current_n"),
            F.sum(area).alias("area"),
            sqrt(F.sum("scatter")).alias("deviation"),
        )
        .withColumn("deviation", _reference_value(col("deviation")))
    )
    score = when(
        col("deviation").isNotNull(),
        drift.normalize_by_stddev(F.abs("area"), col("deviation")),
    )
    return daily_stats.where(~_is_reference()).select(
        *_KEY_COLUMNS, "current_n", score.alias("drift_score")
    )


def _spans(counts: DataFrame) -> DataFrame:
    """Compute each value's CDF interval [``a``, ``b``] and the unclipped c and M(c)."""
    cumulative_counts = with_running_sums(
        counts.withColumn("sum", col("value") * col("rows")),
        by=_KEY_COLUMNS,
        order=["value"],
        sums={"upto": "rows"},
        totals={"n": "rows", "total": "sum"},
    )
    reference_proportion = when(_is_reference(), col("rows") / col("n")).otherwise(0.0)
    value = col("value")
    cdf_intervals = cumulative_counts.select(
        *_KEY_COLUMNS,
        value,
        "rows",
        expr("(upto - rows) / n").alias("a"),
        expr("upto / n").alias("b"),
        when(_is_reference(), expr("upto / n")).otherwise(0.0).alias("reference_b"),
        (reference_proportion * value).alias("mass"),
        (reference_proportion * (value - col("total") / col("n")) ** 2).alias(
            "scatter"
        ),
    )
    return with_running_sums(
        cdf_intervals,
        by=["column_name"],
        order=["value", "event_date"],
        sums={"mass_upto": "mass"},
        peaks={"share_upto": "reference_b"},
    )


def _build_evaluation_points(cdf_intervals: DataFrame) -> DataFrame:
    """Build the points at which to evaluate M, each with a coefficient ``weight``, and union them with the steps of Q.

    Adjacent intervals share an endpoint, so their weights are summed; they cancel unless the two
    CDFs cross there. Each step row is positioned at its lower bound a and holds the fields needed to compute M.
    """
    a = col("a")
    b = col("b")
    value = col("value")
    reference_cdf = col("share_upto")
    is_below = reference_cdf <= a
    is_above = reference_cdf >= b
    crossing_integral = when(is_below | is_above, 0.0).otherwise(col("mass_upto"))
    partial_area = (
        value * (2 * least(greatest(reference_cdf, a), b) - a - b)
        - 2 * crossing_integral
    )

    def build_endpoint(
        probability: Column, is_clipped: Column, area: Column, row_count: Column
    ) -> Column:
        weight = when(is_clipped, -1).otherwise(1)
        return struct(
            probability.alias("share"),
            weight.alias("weight"),
            area.alias("own_area"),
            row_count.alias("rows"),
        )

    endpoints = array(
        build_endpoint(a, is_below, partial_area, col("rows")),
        build_endpoint(b, is_above, lit(0.0), lit(0)),
    )
    evaluation_points = (
        cdf_intervals.where(~_is_reference())
        .select(*_KEY_COLUMNS, inline(endpoints))
        .groupBy(*_KEY_COLUMNS, "share")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "own_area", "rows")))
    )
    step = struct(value, b, "mass_upto").alias("step")
    reference_steps = cdf_intervals.where(_is_reference()).select(
        *_KEY_COLUMNS, a.alias("share"), step, "scatter"
    )
    return evaluation_points.unionByName(reference_steps, allowMissingColumns=True)


def _with_reference_integral(evaluation_points: DataFrame) -> DataFrame:
    """Add ``integral``, the value of M at each evaluation point, using the step of Q that contains the point."""
    sort_columns = ["share", "event_date"]
    points_with_steps = with_running_sums(
        evaluation_points,
        by=["column_name"],
        order=sort_columns,
        sums={},
        peaks={"within": "step"},
    )
    return points_with_steps.withColumn(
        "integral", expr("within.mass_upto - within.value * (within.b - share)")
    )
