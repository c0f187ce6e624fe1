"""Preprocessing and data quality checks for the auction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from bidloom.functions.calendar import event_date, weekend_flag
from bidloom.functions.numeric import present, total
from bidloom.sources.schemas import AUCTION_COLUMNS, require_columns

UNKNOWN = "unknown"
MONEY_COLUMNS = ("floor_price", "bid_price", "cost", "revenue")
ROI_EPSILON = 1e-5

# Row-level business rules: rule name -> SQL predicate that matches violating rows.
ROW_RULES = {
    "bid_below_floor": "bid_price < floor_price",
    "negative_cost": "cost < 0",
    "conversion_without_click": "conversion = 1 and actual_click = 0",
    "flag_out_of_range": "actual_click not in (0, 1) or conversion not in (0, 1) or fraud_flag not in (0, 1)",
}


def replace_nan_with_null(auctions: DataFrame) -> DataFrame:
    """Replace NaN with null in the monetary columns."""
    return auctions.withColumns(
        {name: present(name) for name in MONEY_COLUMNS if name in auctions.columns}
    )


def fill_unknown_ids(auctions: DataFrame) -> DataFrame:
    """Fill null ad and campaign IDs with ``unknown``."""
    id_columns = [name for name in ("ad_id", "campaign_id") if name in auctions.columns]
    return auctions.withColumns(
        {name: coalesce(name, lit(UNKNOWN)) for name in id_columns}
    )


def preprocess(raw_df: DataFrame) -> DataFrame:
    """Keep rows with ``fraud_flag = 0``, clean up NaNs and missing IDs, and add ``is_weekend`` and ``roi``.

    Requires no shuffle and supports streaming DataFrames.
    """
    require_columns(raw_df, AUCTION_COLUMNS, "Preprocessing")
    cost = col("cost")
    return fill_unknown_ids(
        replace_nan_with_null(raw_df.where(col("fraud_flag") == 0))
    ).select(
        *AUCTION_COLUMNS,
        weekend_flag(col("day_of_week")).alias("is_weekend"),
        try_divide(col("revenue") - cost, cost + ROI_EPSILON).alias("roi"),
    )


def deduplicate_requests(auctions: DataFrame) -> DataFrame:
    """Drop redelivered requests. They are exact duplicates, so a hash aggregate suffices and avoids a sort."""
    return auctions.distinct()


def check_calendar_columns(auctions: DataFrame) -> DataFrame:
    """Derive calendar columns from ``timestamp`` and flag whether the logged hour and weekday match."""
    hour = F.hour("timestamp")
    weekday = F.weekday("timestamp")
    return auctions.select(
        "request_id",
        event_date().alias("event_date"),
        hour.alias("hour_of_day"),
        weekday.alias("day_of_week"),
        weekend_flag(weekday).alias("is_weekend"),
        (
            hour.eqNullSafe(auctions["hour_of_day"])
            & weekday.eqNullSafe(auctions["day_of_week"])
        ).alias("matches_log"),
    )


def count_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Count violations per rule, across all rows and across non-fraud rows only.

    In addition to :data:`ROW_RULES`, each occurrence of a ``request_id`` after the first counts as ``repeated_request``.
    """
    is_clean = col("fraud_flag") == 0
    violation_aggs = [
        struct(
            lit(name).alias("rule_name"),
            count_if(expr(predicate)).alias("raw_violations"),
            count_if(expr(predicate) & is_clean).alias("clean_violations"),
        )
        for name, predicate in ROW_RULES.items()
    ]
    request_counts = raw_df.groupBy("request_id").agg(
        count("*").alias("raw"), count_if(is_clean).alias("clean")
    )
    duplicate_counts = request_counts.agg(
        lit("repeated_request"),
        *(total(greatest(col(name) - 1, lit(0))) for name in ("raw", "clean")),
    )
    return (
        replace_nan_with_null(raw_df)
        .agg(array(*violation_aggs).alias("rules"))
        .select(inline("rules"))
        .union(duplicate_counts)
    )
