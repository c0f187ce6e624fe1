"""Jobs that export stored results to fixed CSV paths for dashboards and other downstream tools."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, nullif

from bidloom.operators.experiments import REPLAY_METRICS
from bidloom.operators.strategies import DEFAULT_STRATEGIES
from bidloom.operators.supply import EXCHANGE, PUBLISHER
from bidloom.operators.supply_views import best_first
from bidloom.plans.bidding import EXPERIMENT_REPORT, REPLAY_REPORT
from bidloom.plans.preprocess import PROCESSED_TABLE, read_processed_log
from bidloom.plans.supply import SCORES
from bidloom.session import run_concurrently
from bidloom.sources import csv_files
from bidloom.sources.store import DayRange, Store

logger = logging.getLogger(__name__)

PUBLISHER_FILE = "supply_quality/publisher_scores.csv"
EXCHANGE_FILE = "supply_quality/exchange_scores.csv"
REPLAY_FILE = "simulation/bidding_results.csv"
EXPERIMENT_FILE = "simulation/ab_test_report.csv"


def publish_reports(store: Store, output_dir: str) -> None:
    """Export the latest supply scores, replay results and experiment report as four CSV files under ``output_dir``.

    Raises ``FileNotFoundError`` before writing anything if any of the results is missing.
    """
    scores_df = store.table(SCORES).read()
    replay_df = store.report(REPLAY_REPORT).read()
    experiment_df = (
        store.report(EXPERIMENT_REPORT)
        .read()
        .drop("control_n", "treatment_n", "verdict")
    )
    trailing_cols = ["entity_type", "quality_score", "quality_tier"]
    scores_df = scores_df.select(
        *scores_df.drop(*trailing_cols).columns, *trailing_cols
    )
    reports = {
        PUBLISHER_FILE: (
            scores_df.where(col("entity_type") == PUBLISHER),
            best_first(),
        ),
        EXCHANGE_FILE: (scores_df.where(col("entity_type") == EXCHANGE), best_first()),
        REPLAY_FILE: (
            replay_df,
            _build_sort_keys(
                "strategy", (strategy.name for strategy in DEFAULT_STRATEGIES)
            ),
        ),
        EXPERIMENT_FILE: (
            experiment_df,
            _build_sort_keys("metric", (metric.name for metric in REPLAY_METRICS)),
        ),
    }
    writes = (
        partial(csv_files.write_file, df, f"{output_dir}/{path}", order)
        for path, (df, order) in reports.items()
    )
    run_concurrently(store.spark, *writes)


def _build_sort_keys(column: str, ordered_values: Iterable[str]) -> list[Column]:
    """Build sort keys that put ``ordered_values`` first, in the given order, followed by all other values."""
    position = nullif(array_position(lit(list(ordered_values)), col(column)), lit(0))
    return [position.asc_nulls_last(), col(column)]


def export_processed_log(
    store: Store, output_dir: str, days: DayRange = DayRange()
) -> DataFrame:
    """Export the processed log as CSV directly in ``output_dir``, overwriting any previous export, and read it back."""
    log_df = read_processed_log(store, days)
    csv_files.write_part_files(log_df, output_dir, PROCESSED_TABLE)
    logger.info("Exported %d rows to %s", log_df.count(), output_dir)
    return csv_files.read(
        store.spark,
        f"{output_dir}/{PROCESSED_TABLE}-[0-9][0-9][0-9][0-9][0-9]*.csv",
        log_df.schema,
    )
