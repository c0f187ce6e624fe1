"""Supply quality queries for publishers and exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidloom.operators import supply, supply_views
from bidloom.operators.strategies import quality_multiplier
from bidloom.plans.supply import (
    publish_scores,
    roll_up,
    scores_from_rollup,
    store_scores,
    stored_quality,
)
from bidloom.queries import inputs


def supply_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quality score (0-100) and tier of each publisher and exchange, along with their reports."""
    return publish_scores(
        inputs.read_raw_log(spark, folder), inputs.create_empty_store(spark)
    )


def fraud_free_publisher_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute publisher scores from the processed log, as used for bidding in replays of that log."""
    scores_df = supply.score_entities(
        inputs.processed_log(spark, folder), [supply.PUBLISHER]
    )
    metrics = ["ctr", "cvr", "avg_roi", "revenue_per_imp"]
    return scores_df.select(
        "entity_id",
        "impressions",
        *metrics,
        "low_volume_flag",
        "quality_score",
        "quality_tier",
    )


def entity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank publishers and exchanges by quality score within each entity type."""
    return supply_views.ranking(
        supply.score_entities(inputs.read_raw_log(spark, folder))
    )


def top_bottom_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 publishers and the bottom 10 (blocklist candidates)."""
    return supply_views.top_and_bottom(inputs.publisher_scores(spark, folder))


def quality_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored publisher score for each served auction and derive its bid multiplier."""
    store = inputs.create_empty_store(spark)
    store_scores(inputs.read_raw_log(spark, folder), store)
    multiplier = quality_multiplier(col("quality_score")).alias("quality_multiplier")
    auctions_df = supply.with_quality(
        inputs.served(spark, folder), stored_quality(store)
    )
    return auctions_df.select(
        "request_id", "publisher_id", "quality_score", "is_scored", multiplier
    )


def ranking_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 publishers and their tiers for the ranking bar chart."""
    return supply_views.ranking_bars(inputs.publisher_scores(spark, folder))


def metrics_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five quality metrics of the top 15 publishers, scaled for a heatmap."""
    return supply_views.heatmap(inputs.publisher_scores(spark, folder))


def ctr_fraud_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one point per publisher for a scatter plot of CTR against fraud rate."""
    return supply_views.ctr_against_fraud(inputs.publisher_scores(spark, folder))


def score_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five-number summary of publisher scores for each tier."""
    return supply_views.spread_by_tier(inputs.publisher_scores(spark, folder))


def daily_entity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log into the daily rollup and return the stored totals per publisher and exchange."""
    return roll_up(
        inputs.read_raw_log(spark, folder),
        inputs.create_empty_store(spark),
        load_name="auction_log",
    )


def rollup_supply_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute supply scores from the stored daily rollup, so daily runs can avoid rescanning the log."""
    store = inputs.create_empty_store(spark)
    roll_up(inputs.read_raw_log(spark, folder), store, load_name="auction_log")
    return scores_from_rollup(store)


def daily_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's end-of-day scores with the previous day's tier."""
    return supply.compute_score_history(inputs.read_raw_log(spark, folder))
