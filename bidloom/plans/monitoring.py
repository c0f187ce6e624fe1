"""Profiling and drift detection jobs for the stored processed log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from bidloom.operators import distributions, drift, profiling
from bidloom.operators.splits import split_periods
from bidloom.plans.preprocess import read_processed_log
from bidloom.session import run_concurrently
from bidloom.sources.store import DayRange, Store

logger = logging.getLogger(__name__)

PRICE_COLUMNS = ("bid_price", "cost")
PRICE_BINS = 50


def explore(store: Store, days: DayRange = DayRange()) -> DataFrame:
    """Overwrite the exploration report, price histograms and density curves, and return the report."""
    log_df = read_processed_log(store, days)
    report, histograms, densities = map(
        store.report, ["exploration", "price_histograms", "price_densities"]
    )
    stats = distributions.compute_column_stats(log_df, PRICE_COLUMNS)
    run_concurrently(
        store.spark,
        lambda: report.replace(profiling.build_exploration_report(log_df)),
        lambda: histograms.replace(
            distributions.compute_histograms(
                log_df, PRICE_COLUMNS, PRICE_BINS, spreads=stats
            )
        ),
        lambda: densities.replace(
            distributions.estimate_densities(log_df, PRICE_COLUMNS, spreads=stats)
        ),
    )
    return report.read()


def report_drift(store: Store, days: DayRange = DayRange()) -> DataFrame:
    """Compare the current and reference periods of the processed log and overwrite the drift report."""
    periods = split_periods(read_processed_log(store, days))
    report = store.report("drift")
    logger.info(
        "Comparing %d current rows with %d reference rows",
        periods.current_rows,
        periods.reference_rows,
    )
    report.replace(drift.build_drift_report(periods.rows))
    return report.read()
