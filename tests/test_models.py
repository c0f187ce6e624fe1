"""Tests for click models: holdout accuracy, brute-force checks and save/load round trips."""

import json
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import rand
from bidloom.models.click_models import (
    sample_training_requests,
    make_training_split,
)
from bidloom.models.encoding import Encoder, TrainingSet
from bidloom.plans.preprocess import preprocess_log
from bidloom.queries import features_sql, inputs
from tests.helpers import column, run_sql

PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.leafNodeDefaultParallelism",
)


@pytest.fixture(scope="module")
def sets(planted_folder):
    return run_sql(features_sql.CLASS_SPLIT, planted_folder).df()


@pytest.fixture(scope="module")
def prepared(spark, planted_folder):
    split = make_training_split(inputs.processed_log(spark, str(planted_folder)))
    encoder = Encoder.fit(
        split.only("train"),
        ["publisher_mean_ctr", "device_type", "bid_price", "hour_of_day"],
    )
    return split, encoder, TrainingSet.of(split.only("train"), encoder)


def test_training_set_is_independent_of_row_order_and_partitioning(prepared):
    split, encoder, training_set = prepared
    shuffled = TrainingSet.of(
        split.only("train").orderBy(rand(1)).repartition(5), encoder
    )
    assert shuffled.rows.collect() == training_set.rows.collect()


def test_row_limit_samples_training_requests_deterministically(prepared):
    split, _, training_set = prepared
    small_sample, large_sample, high_limit_sample, all_ids = (
        set(column(sample_training_requests(split, max_rows), "request_id"))
        for max_rows in (200, 600, 10**6, None)
    )
    assert (
        small_sample < large_sample < high_limit_sample == all_ids
        and len(all_ids) == training_set.size
    )
    assert (len(small_sample), len(large_sample)) == pytest.approx((200, 600), abs=50)
