"""Streaming jobs. Each returns its running query and writes its output to the store.

Auctions can arrive days late and must still be counted. A watermark would drop them, and without one Spark's
state would grow unbounded. These jobs therefore keep no streaming state: each micro-batch is merged into the
stored table, touching only the affected day partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidloom.distributed.lookup import prepare_join_keys
from bidloom.functions.calendar import event_date
from bidloom.operators import click_rates, experiments, supply
from bidloom.operators.cleaning import deduplicate_requests, preprocess
from bidloom.operators.splits import collect_distinct_dates
from bidloom.operators.supply import QualityWeights
from bidloom.plans.bidding import Bidder
from bidloom.plans.incremental import upsert_totals
from bidloom.plans.preprocess import PROCESSED_TABLE
from bidloom.plans.supply import SCORES
from bidloom.session import materialize, run_concurrently
from bidloom.sources import bid_requests
from bidloom.sources.store import LoadId, Store, Table
from bidloom.streaming.batches import for_each_batch

ARM_TOTALS_TABLE = "arm_totals"
ENTITY_TOTALS_TABLE = "entity_totals"
# Separate from the batch job's tables, which are overwritten on every run.
RESPONSES_TABLE = "streamed_responses"
REJECTED_REQUESTS_TABLE = "streamed_refusals"


def clean_auctions(
    auctions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each non-fraudulent request to the processed log once, however late its duplicates arrive."""
    table = store.table(PROCESSED_TABLE)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if not table.holds(load_id):
            table.append(
                filter_new_requests(deduplicate_requests(preprocess(batch_df)), table),
                event_date(),
                [load_id],
            )

    return for_each_batch(auctions, store, PROCESSED_TABLE, process_batch, every)


def filter_new_requests(df: DataFrame, table: Table) -> DataFrame:
    """Return the requests that are not already in the day-partitioned ``table``.

    Duplicates share a timestamp, so only IDs in the matching day partitions are scanned. A semi join filters them
    to the incoming IDs during the scan, so the shuffle scales with the batch size rather than the log size.
    """
    if not table.exists():
        return df
    df = materialize(df)
    existing_ids_df = table.read(collect_distinct_dates(df, event_date())).select(
        "request_id"
    )
    return df.join(
        existing_ids_df.join(prepare_join_keys(df, "request_id"), "request_id", "semi"),
        "request_id",
        "anti",
    )


def answer_requests(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append a response for each valid bid request and quarantine invalid requests.

    The model and publisher scores are loaded once, when the stream starts.
    """
    bidder = Bidder.load(store)
    parallelism = store.spark.sparkContext.defaultParallelism

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        def append_once(name: str, df: DataFrame) -> None:
            if not store.table(name).holds(load_id):
                store.table(name).append(df, loads=[load_id])

        # Validation is the expensive step: run it on all cores, then coalesce to the input partition count to write.
        num_partitions = max(batch_df.rdd.getNumPartitions(), 1)
        repartitioned_df = (
            batch_df.repartition(parallelism)
            if num_partitions < parallelism
            else batch_df
        )
        validated_df = materialize(
            bid_requests.judge_messages(repartitioned_df)
        ).coalesce(num_partitions)
        run_concurrently(
            store.spark,
            lambda: append_once(
                RESPONSES_TABLE,
                bidder.answer(bid_requests.valid_requests(validated_df)),
            ),
            lambda: append_once(
                REJECTED_REQUESTS_TABLE, bid_requests.refused_messages(validated_df)
            ),
        )

    return for_each_batch(messages, store, RESPONSES_TABLE, process_batch, every)


@dataclass(frozen=True)
class WindowedCtrTable:
    """A stored table of publisher CTR over windows of duration ``length``, with an optional ``slide`` interval."""

    table: str
    length: str
    slide: str | None = None

    def track(
        self, auctions: DataFrame, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Upsert windowed click counts from the stream. Late rows update their event-time windows."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            counts_df = click_rates.count_clicks_by_window(
                batch_df, self.length, self.slide
            )
            keys = ["publisher_id", "window_start", "window_end"]
            upsert_totals(
                store.table(self.table),
                counts_df,
                keys,
                load_id,
                event_date("window_start"),
            )

        return for_each_batch(auctions, store, self.table, process_batch, every)

    def read(self, store: Store) -> DataFrame:
        """Return the stored windows with their CTR."""
        return click_rates.with_ctr(store.table(self.table).read())


HOURLY_CTR = WindowedCtrTable("hourly_publisher_clicks", "1 hour")
THREE_DAY_CTR = WindowedCtrTable("three_day_publisher_clicks", "72 hours", "24 hours")


def count_arms(
    experiment_log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the totals for each experiment arm."""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        totals_df = experiments.arm_totals(batch_df)
        keys = ["experiment_id", "variant"]
        upsert_totals(
            store.table(ARM_TOTALS_TABLE),
            totals_df,
            keys,
            load_id,
            merges=experiments.PROFIT_EXTREMES,
        )

    return for_each_batch(experiment_log, store, ARM_TOTALS_TABLE, process_batch, every)


def score_supply(
    auctions: DataFrame,
    store: Store,
    every: str | None = None,
    weights: QualityWeights = QualityWeights(),
) -> StreamingQuery:
    """Upsert each batch's entity totals, then rescore all entities, since normalization ranges may have changed."""
    totals_table = store.table(ENTITY_TOTALS_TABLE)
    scores_table = store.table(SCORES)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        upsert_totals(
            totals_table, supply.entity_totals(batch_df), supply.ENTITY_KEY, load_id
        )
        scores_table.replace(
            supply.score_totals(totals_table.read(), weights), loads=[load_id]
        )

    return for_each_batch(auctions, store, SCORES, process_batch, every)
