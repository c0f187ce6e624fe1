"""Tests for the physical plan properties that jobs need in order to scale to large logs."""

import re

import pytest

from bidloom.operators.cleaning import deduplicate_requests
from bidloom.operators.splits import split_periods
from bidloom.queries import evaluation, exploration, features, ingestion, inputs, supply
from bidloom.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def final_plan(spark, odd_folder):
    return lambda query: get_physical_plan(query(spark, str(odd_folder))).rpartition(
        "== Initial Plan =="
    )[0]


def test_scan_pushes_down_fraud_filter_and_prunes_columns(final_plan):
    plan = final_plan(exploration.overview_kpis)
    assert "EqualTo(fraud_flag,0)" in plan
    assert (
        "ReadSchema: struct<actual_click:int,conversion:int,cost:double,fraud_flag:int>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        inputs.processed_log,
        features.holdout_sample,
        features.feature_matrix_v2,
        ingestion.bid_request_errors,
        lambda spark, input_dir: split_periods(
            inputs.processed_log(spark, input_dir).where("request_id != 'repeated'")
        ).rows,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, odd_folder, query):
    assert not re.search(
        r"\bExchange", get_physical_plan(query(spark, str(odd_folder)))
    )


@pytest.mark.parametrize("query", [evaluation.approx_auc])
def test_served_auctions_are_scanned_once(final_plan, query):
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*served_ctr", final_plan(query))) == 1
    )


@pytest.mark.parametrize(
    "query",
    [supply.daily_score_history, evaluation.pr_curve],
)
def test_plan_has_no_cross_join_or_python_udf(final_plan, query):
    assert not re.search("Cartesian|NestedLoop|Python", final_plan(query))


def test_deduplication_uses_one_shuffle_and_no_sort(final_plan):
    plan = final_plan(
        lambda spark, input_dir: deduplicate_requests(
            inputs.processed_log(spark, input_dir)
        )
    )
    assert len(re.findall(r"\bExchange", plan)) == 1 and "Sort" not in plan


def test_filtered_json_payload_is_parsed_once(final_plan):
    assert final_plan(features.bid_request_features).count("from_json") == 1
