"""Publisher click-through rate (CTR) over trailing, tumbling and sliding windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    window,
)

from bidloom.distributed.ordering import with_running_sums, with_tie_breaker


def with_trailing_ctr(
    processed_df: DataFrame, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Return each auction with its publisher's labelled impressions, clicks and CTR over the ``lookback`` window.

    The window is ``[timestamp - lookback, timestamp)``. A range window would sort all rows of a large
    publisher in one task and re-aggregate the whole frame for each row. Instead, counts are added to a
    running sum at their event time and subtracted ``lookback`` later, and each auction is ordered before
    the deltas that share its timestamp.
    """
    publisher = col("publisher_id")
    event_time = col("timestamp")
    counts = (
        processed_df.where(publisher.isNotNull() & col("actual_click").isNotNull())
        .groupBy(publisher, event_time)
        .agg(count("*").alias("impressions"), F.sum("actual_click").alias("clicks"))
    )

    def build_delta(timestamp: Column, sign: int) -> Column:
        return struct(
            timestamp.alias("timestamp"),
            *((sign * col(name)).alias(name) for name in ("impressions", "clicks")),
        )

    deltas = counts.select(
        publisher,
        inline(
            array(
                build_delta(event_time, 1), build_delta(event_time + lit(lookback), -1)
            )
        ),
    )
    auctions = with_tie_breaker(
        processed_df.select(event_time, "request_id", publisher), "auction_number"
    )
    events = auctions.unionByName(deltas, allowMissingColumns=True).fillna(
        0, ["impressions", "clicks"]
    )
    running_sums = with_running_sums(
        events,
        by=["publisher_id"],
        order=[event_time, isnull("auction_number"), "auction_number"],
        sums={"past_impressions": "impressions", "past_clicks": "clicks"},
    )
    return running_sums.where(col("auction_number").isNotNull()).select(
        "request_id",
        publisher,
        event_time,
        "past_impressions",
        "past_clicks",
        try_divide("past_clicks", "past_impressions").alias("rolling_ctr"),
    )


def count_clicks_by_window(
    auctions: DataFrame, window_duration: str, slide_duration: str | None = None
) -> DataFrame:
    """Count labelled, non-fraud impressions and clicks per publisher and time window.

    Uses tumbling windows unless ``slide_duration`` is set. Supports streaming DataFrames.
    """
    is_valid = (
        (col("fraud_flag") == 0)
        & col("publisher_id").isNotNull()
        & col("actual_click").isNotNull()
    )
    return (
        auctions.where(is_valid)
        .groupBy("publisher_id", window("timestamp", window_duration, slide_duration))
        .agg(count("*").alias("impressions"), F.sum("actual_click").alias("clicks"))
        .selectExpr(
            "publisher_id",
            "window.start as window_start",
            "window.end as window_end",
            "impressions",
            "clicks",
        )
    )


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add a ``ctr`` column: clicks divided by impressions."""
    return counts.withColumn("ctr", col("clicks") / col("impressions"))
