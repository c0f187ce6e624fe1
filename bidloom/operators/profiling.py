"""Data profiling for auction tables: summary metrics, missing values, category shares and CTRs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from bidloom.distributed.ordering import get_top_n
from bidloom.functions.distributions import Z_95
from bidloom.functions.numeric import clip, present, total
from bidloom.operators.cleaning import ROW_RULES, replace_nan_with_null
from bidloom.session import materialize
from bidloom.sources.schemas import DOUBLE

# Maps each mean in the data quality report to its source column.
_QUALITY_MEAN_COLUMNS = {
    "global_ctr": "actual_click",
    "avg_cost": "cost",
    "avg_revenue": "revenue",
}


def get_earliest_auctions(log_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the earliest ``limit`` auctions, numbered chronologically in ``row_position``."""
    return get_top_n(
        replace_nan_with_null(log_df),
        limit,
        ascending=["timestamp", "request_id"],
        name="row_position",
    )


def summarize_data_quality(auctions_df: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Means of missing columns are null; an empty table has status ``error``."""
    row_count = count("*")
    means = [
        (
            avg(present(source))
            if source in auctions_df.columns
            else lit(None).cast("double")
        ).alias(name)
        for name, source in _QUALITY_MEAN_COLUMNS.items()
    ]
    return auctions_df.agg(
        when(row_count > 0, "success").otherwise("error").alias("status"),
        row_count.alias("row_count"),
        *means,
    )


def count_missing_values(log_df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column in the raw log, and how many remain after preprocessing."""

    def build_missing_counts(name: str) -> Column:
        is_missing = isnull(
            present(name) if log_df.schema[name].dataType == DOUBLE else name
        )
        is_retained = (
            lit(False) if name in ("ad_id", "campaign_id") else col("fraud_flag") == 0
        )
        return struct(
            lit(name).alias("column_name"),
            count_if(is_missing).alias("raw_missing"),
            count_if(is_missing & is_retained).alias("processed_missing"),
        )

    return log_df.agg(
        array(*map(build_missing_counts, log_df.columns)).alias("counts")
    ).select(inline("counts"))


def compute_category_shares(auctions_df: DataFrame, column: str) -> DataFrame:
    """Return the row count and share of non-null rows for each value of ``column``."""
    counts_df = (
        auctions_df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("auctions"))
    )
    return counts_df.withColumn(
        "share", col("auctions") / counts_df.agg(F.sum("auctions")).scalar()
    )


def _conversion_rate() -> Column:
    return avg(when(col("actual_click") == 1, col("conversion")))


def summarize_auctions(processed_df: DataFrame) -> DataFrame:
    """Return one row with the auction count, CTR and post-click CVR as percentages, and total spend."""
    return processed_df.agg(
        count("*").alias("auctions"),
        (100 * avg("actual_click")).alias("ctr_pct"),
        (100 * _conversion_rate()).alias("cvr_pct"),
        total("cost").alias("total_spend"),
    )


def count_clicks_by(processed_df: DataFrame, column: str) -> DataFrame:
    """Count clicked and unclicked auctions per value of ``column``, with each outcome's total across all rows."""
    labelled_df = processed_df.where(col("actual_click").isNotNull())
    counts_df = materialize(
        labelled_df.groupBy(column, "actual_click").agg(count("*").alias("auctions"))
    )
    # Safe to broadcast: one row per outcome.
    totals_df = broadcast(
        counts_df.groupBy("actual_click").agg(F.sum("auctions").alias("outcome_total"))
    )
    return (
        counts_df.where(col(column).isNotNull())
        .join(totals_df, "actual_click")
        .select(*counts_df.columns, "outcome_total")
    )


def compute_ctr_confidence_intervals(
    processed_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the CTR per dimension value, with a 95% confidence interval (normal approximation)."""
    ctr = col("ctr")
    margin = Z_95 * sqrt(ctr * (1 - ctr) / col("auctions"))
    return (
        _count_clicks_by_category(processed_df, dimensions)
        .where(col("labelled") > 0)
        .select("dimension", "category", col("labelled").alias("auctions"), "clicks")
        .withColumn("ctr", col("clicks") / col("auctions"))
        .withColumns(
            {
                "ci_low": clip(ctr - margin, 0.0, 1.0),
                "ci_high": clip(ctr + margin, 0.0, 1.0),
            }
        )
    )


def _count_clicks_by_category(
    processed_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    return (
        processed_df.unpivot("actual_click", list(dimensions), "dimension", "category")
        .where(col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(
            count("actual_click").alias("labelled"),
            total("actual_click").alias("clicks"),
        )
    )


def summarize_publishers(processed_df: DataFrame) -> DataFrame:
    """Aggregate impressions, clicks, conversions, mean row-level ROI and CTR per publisher."""
    return (
        processed_df.where(col("publisher_id").isNotNull())
        .groupBy("publisher_id")
        .agg(
            count("*").alias("impressions"),
            total("actual_click").alias("clicks"),
            total("conversion").alias("conversions"),
            avg("roi").alias("avg_roi"),
        )
        .withColumn("ctr", col("clicks") / col("impressions"))
    )


def get_top_publishers_by_ctr(processed_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` publishers by CTR, regardless of impression volume."""
    publishers_df = summarize_publishers(processed_df).select(
        "publisher_id", "impressions", "clicks", "ctr"
    )
    return get_top_n(
        publishers_df, limit, ascending=[-col("ctr"), "publisher_id"], name="ctr_rank"
    )


def build_exploration_report(processed_df: DataFrame) -> DataFrame:
    """Build an exploratory report on the processed log as (section, item, amount) rows.

    Sections cover table shape, missing values, price rule violations, overall rates, top
    publishers, and CTR by device and exchange.
    """
    metrics_by_section = {
        "shape": {"rows": count("*"), "columns": lit(len(processed_df.columns))},
        "missing": {name: count_if(isnull(name)) for name in processed_df.columns},
        "checks": {
            name: count_if(expr(ROW_RULES[name]))
            for name in ("bid_below_floor", "negative_cost")
        },
        "rates": {"ctr": avg("actual_click"), "cvr": _conversion_rate()},
    }
    summary_df = _build_report_rows(processed_df, metrics_by_section).where(
        (col("section") != "missing") | (col("amount") > 0)
    )
    publishers_df = get_top_publishers_by_ctr(processed_df).select(
        lit("top_publishers"), "publisher_id", "ctr"
    )
    category_ctr_df = _count_clicks_by_category(
        processed_df, ["device_type", "exchange_id"]
    ).select(
        when(col("dimension") == "device_type", "device_ctr").otherwise("exchange_ctr"),
        "category",
        try_divide("clicks", "labelled"),
    )
    return summary_df.union(publishers_df).union(category_ctr_df)


def _build_report_rows(
    df: DataFrame, metrics_by_section: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    entries = [
        struct(
            lit(section).alias("section"),
            lit(name).alias("item"),
            metric.cast("double").alias("amount"),
        )
        for section, metrics in metrics_by_section.items()
        for name, metric in metrics.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
