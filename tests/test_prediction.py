"""Test that batch inference with saved boosted models matches Spark ML's row-by-row probabilities."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from bidloom.models import prediction
from bidloom.queries import inputs
from tests.helpers import session_settings


def test_small_arrow_batches_are_combined_for_tree_scoring(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_tree_outputs = prediction.tree_outputs
    monkeypatch.setattr(
        prediction,
        "tree_outputs",
        lambda *args: call_count.add(1) or original_tree_outputs(*args),
    )
    leaves = [(value, -1, -1, -1, None) for value in (-0.5, 0.5)]
    thresholds = (20, 70)
    stumps = [
        prediction.click_probability([[(0.0, 1, 2, 0, threshold), *leaves]])
        for threshold in thresholds
    ]
    requests_df = spark.range(99, numPartitions=1).withColumn(
        "features", array_to_vector(array("id"))
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        rows = requests_df.select("id", *stumps).collect()
    assert (len(rows), call_count.value) == (99, len(stumps))
    for row_id, *probabilities in rows:
        assert probabilities == pytest.approx(
            [
                1 / (1 + math.exp(1 if row_id <= threshold else -1))
                for threshold in thresholds
            ]
        )
