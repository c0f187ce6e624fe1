"""Queries that ingest CSV deliveries and raw bid requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.plans import ingest
from bidloom.queries import inputs
from bidloom.sources import bid_requests, deliveries
from bidloom.sources.tables import read_table


def ingest_auction_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid CSV lines into typed auction records and quarantine invalid lines."""
    lines_df = read_table(spark, folder, "auction_csv_lines")
    return ingest.ingest_deliveries(lines_df, inputs.create_empty_store(spark)).drop(
        "delivery_date"
    )


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined lines with their rejection reasons so they can be fixed upstream."""
    validated_df = deliveries.validate_lines(
        read_table(spark, folder, "auction_csv_lines")
    )
    return ingest.quarantine_lines(validated_df, inputs.create_empty_store(spark)).drop(
        "delivery_date"
    )


def file_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and extra header columns for each delivered file."""
    return deliveries.check_headers(read_table(spark, folder, "auction_csv_lines"))


def merge_daily_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all deliveries into the log and return the latest record for each request."""
    lines_df = read_table(spark, folder, "auction_csv_lines")
    return ingest.merge_deliveries(
        inputs.read_raw_log(spark, folder), lines_df, inputs.create_empty_store(spark)
    )


def parse_bid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid JSON bid requests into typed rows and quarantine invalid messages."""
    return ingest.admit_requests(
        read_table(spark, folder, "bid_requests"), inputs.create_empty_store(spark)
    )


def bid_request_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return field-level validation errors for each rejected bid request."""
    return bid_requests.field_errors(
        bid_requests.judge_messages(read_table(spark, folder, "bid_requests"))
    )
