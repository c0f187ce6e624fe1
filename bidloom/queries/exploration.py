"""Queries that clean, validate and profile the auction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import cleaning, distributions, profiling
from bidloom.plans import monitoring
from bidloom.plans.monitoring import PRICE_BINS, PRICE_COLUMNS
from bidloom.plans.preprocess import preprocess_log
from bidloom.queries import inputs
from bidloom.sources.tables import read_table


def preprocess_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop fraud rows, fill missing IDs, add the weekend flag and ROI, and return the stored processed log."""
    return preprocess_log(
        inputs.read_raw_log(spark, folder), inputs.create_empty_store(spark)
    )


def exploration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploration report and price chart data for the processed log, and return the report."""
    return monitoring.explore(
        inputs.ensure_processed_log(inputs.create_empty_store(spark), folder)
    )


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each auction's date, hour and weekday from its timestamp and flag whether the logged values match."""
    return cleaning.check_calendar_columns(inputs.read_raw_log(spark, folder))


def integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each business rule, with and without fraud rows."""
    return cleaning.count_rule_violations(inputs.read_raw_log(spark, folder))


def log_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 earliest auctions in the raw log."""
    return profiling.get_earliest_auctions(inputs.read_raw_log(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count, CTR, mean cost and mean revenue of the raw log."""
    return profiling.summarize_data_quality(
        read_table(spark, folder, "auction_log", required=())
    )


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column, before and after preprocessing."""
    return profiling.count_missing_values(inputs.read_raw_log(spark, folder))


def device_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device type's share of raw traffic."""
    return profiling.compute_category_shares(
        inputs.read_raw_log(spark, folder), "device_type"
    )


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the auction count, CTR, conversion rate and total spend of the processed log."""
    return profiling.summarize_auctions(inputs.processed_log(spark, folder))


def clicks_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicked and unclicked auctions per device type."""
    return profiling.count_clicks_by(inputs.processed_log(spark, folder), "device_type")


def ctr_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CTR with a 95% confidence interval for each device type and each exchange."""
    return profiling.compute_ctr_confidence_intervals(
        inputs.processed_log(spark, folder), ["device_type", "exchange_id"]
    )


def bid_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the raw log's clearing bids with 20 equal-width bins."""
    bins_df = distributions.compute_histograms(
        inputs.read_raw_log(spark, folder), ["bid_price"], 20, upper_edge_included=True
    )
    return bins_df.drop("column_name")


def price_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the processed log's clearing bids and costs with 50 equal-width bins each."""
    return distributions.compute_histograms(
        inputs.processed_log(spark, folder), PRICE_COLUMNS, PRICE_BINS
    )


def price_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate smoothed densities of clearing bids and costs at 200 price points each."""
    return distributions.estimate_densities(
        inputs.processed_log(spark, folder), PRICE_COLUMNS
    )


def publisher_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impressions, clicks, conversions and mean ROI by publisher."""
    return profiling.summarize_publishers(inputs.processed_log(spark, folder))


def top_publishers_by_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five publishers with the highest CTR."""
    return profiling.get_top_publishers_by_ctr(inputs.processed_log(spark, folder))


def approx_entity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct user count for each publisher, exchange and campaign."""
    return distributions.estimate_reach(
        inputs.read_raw_log(spark, folder),
        ["publisher_id", "exchange_id", "campaign_id"],
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of floor prices, clearing bids and costs for each publisher."""
    price_cols = ["floor_price", *PRICE_COLUMNS]
    return distributions.estimate_quantiles(
        inputs.processed_log(spark, folder), "publisher_id", price_cols
    )
