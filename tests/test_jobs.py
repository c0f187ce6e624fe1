"""Tests for job outputs and for behaviour on reruns, incremental input and interruption."""

import logging
from unittest.mock import Mock

import pytest

from bidloom.plans import monitoring, preprocess
from bidloom.queries import inputs
from bidloom.sources.tables import read_table
from tests.helpers import auctions, column


@pytest.fixture
def log(spark, odd_folder):
    return inputs.read_raw_log(spark, str(odd_folder))


@pytest.fixture
def lines(spark, odd_folder):
    return read_table(spark, str(odd_folder), "auction_csv_lines")


def test_preprocess_logs_dropped_row_counts_and_overwrites_output(
    spark, store, log, caplog
):
    preprocess.preprocess_log(log, store)
    with caplog.at_level(logging.INFO, "bidloom"):
        processed_df = preprocess.preprocess_log(
            auctions(spark, {}, *[{"fraud_flag": 1}] * 2, {"fraud_flag": None}), store
        )
    assert column(processed_df, "request_id") == ["r0000"]
    assert "removed 2 fraud rows and 1 rows without" in caplog.text


@pytest.mark.parametrize("job", [monitoring.explore, monitoring.report_drift])
def test_jobs_raise_when_processed_log_is_missing(store, job):
    with pytest.raises(FileNotFoundError, match="auction_processed"):
        job(store)


def steps(**failure_counts):
    """Return mock steps keyed by name, each failing the given number of times before succeeding."""
    return {
        name: Mock(side_effect=[RuntimeError(name)] * count + [None] * 9)
        for name, count in failure_counts.items()
    }


def get_call_counts(*stages):
    return {name: step.call_count for stage in stages for name, step in stage.items()}
