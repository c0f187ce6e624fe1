"""Queries that run each streaming job over a full input table in micro-batches and return the final result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidloom.models.recipes import IMPROVED
from bidloom.operators.experiments import PROFIT_EXTREMES, readout_from_totals
from bidloom.plans.preprocess import read_processed_log
from bidloom.plans.supply import SCORES, store_scores
from bidloom.queries import inputs
from bidloom.sources.store import Store
from bidloom.sources.tables import read_table
from bidloom.streaming import jobs
from bidloom.streaming.batches import read_backfill_stream


def stream_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess the auction log as a stream, deduplicating requests."""
    store = inputs.create_empty_store(spark)
    jobs.clean_auctions(
        read_backfill_stream(spark, folder, "auction_log"), store
    ).awaitTermination()
    return read_processed_log(store)


def stream_score_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of raw bid requests and return the bid responses."""

    def score_requests(store: Store) -> DataFrame:
        jobs.answer_requests(
            read_backfill_stream(spark, folder, "bid_requests"), store
        ).awaitTermination()
        return store.table(jobs.RESPONSES_TABLE).read()

    return inputs.run_with_models(
        spark,
        folder,
        IMPROVED,
        score_requests,
        partial(store_scores, inputs.read_raw_log(spark, folder)),
    )


def _run_windowed_ctr_stream(
    spark: SparkSession, folder: str, ctr_table: jobs.WindowedCtrTable
) -> DataFrame:
    store = inputs.create_empty_store(spark)
    ctr_table.track(
        read_backfill_stream(spark, folder, "auction_log"), store
    ).awaitTermination()
    return ctr_table.read(store)


def stream_publisher_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute publisher CTR over hourly tumbling windows, including late data."""
    return _run_windowed_ctr_stream(spark, folder, jobs.HOURLY_CTR)


def stream_sliding_publisher_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute publisher CTR over three-day sliding windows starting each midnight, including late data."""
    return _run_windowed_ctr_stream(spark, folder, jobs.THREE_DAY_CTR)


def _run_arm_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    store = inputs.create_empty_store(spark)
    jobs.count_arms(
        read_backfill_stream(spark, folder, "experiment_log"), store
    ).awaitTermination()
    return store.table(jobs.ARM_TOTALS_TABLE).read()


def stream_arm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running totals for each experiment arm."""
    return _run_arm_totals_stream(spark, folder).drop(*PROFIT_EXTREMES)


def stream_experiment_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rate and profit significance tests for each live experiment from running totals instead of the log."""
    return readout_from_totals(
        _run_arm_totals_stream(spark, folder), read_table(spark, folder, "experiments")
    )


def stream_supply_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publisher and exchange scores published after the final micro-batch."""
    store = inputs.create_empty_store(spark)
    jobs.score_supply(
        read_backfill_stream(spark, folder, "auction_log"), store
    ).awaitTermination()
    return store.table(SCORES).read()
