import hashlib
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from bidloom.functions import calendar, hashing, numeric
from tests.helpers import column, make_df

NAN = float("nan")


def evaluate(spark, expression, values, data_type="double"):
    return column(
        make_df(spark, zip(values), f"x {data_type}").select(expression.alias("y")), "y"
    )


def test_clip_returns_null_for_null_and_nan(spark):
    clipped = evaluate(
        spark, numeric.clip(col("x"), 0.0, 5.0), [None, NAN, -1.0, 2.0, 9.0]
    )
    assert clipped == [None, None, 0.0, 2.0, 5.0]


def test_rounds_half_to_even_without_negative_zero(spark):
    rounded = evaluate(
        spark, numeric.round_half_even(col("x"), 2), [0.125, 0.375, -0.001]
    )
    assert list(map(str, rounded)) == ["0.12", "0.38", "0.0"]


@pytest.mark.parametrize(
    "or_equal, search", [(False, bisect_left), (True, bisect_right)]
)
def test_count_edges_below_matches_bisect(spark, or_equal, search):
    edges = [-1.5, 1e-7, 0.3, 0.3, 2.0, 1e20]
    values = [-9.0, 0.0, 0.1 + 0.2, 1e21, *edges]
    counts = evaluate(
        spark, numeric.count_edges_below("x", edges, or_equal=or_equal), values
    )
    assert counts == [search(edges, value) for value in values]


def test_time_buckets(spark):
    hours = [None, -1, 0, 5, 6, 11, 12, 17, 18, 23, 24]
    assert evaluate(spark, calendar.time_bucket(col("x")), hours, "int") == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        0,
    ]


IDS = ["", "größe", "🧭", *(f"user_{i}" for i in range(1000))]
HASH_FRACTIONS = [
    int(hashlib.md5(f"{identifier}exp_1".encode()).hexdigest(), 16) / 2**128
    for identifier in IDS
]


def test_hash_fraction_matches_normalized_md5_digest(spark):
    assert (
        evaluate(spark, hashing.hash_fraction("x", "exp_1"), IDS, "string")
        == HASH_FRACTIONS
    )


@pytest.mark.parametrize(
    "share",
    [-1.0, 0.0, 0.003, 0.3, 0.5, math.nextafter(HASH_FRACTIONS[5], 1), 1.0, 2.0, NAN],
)
def test_hash_sample_matches_hash_fraction_threshold(spark, share):
    in_sample = evaluate(
        spark, hashing.is_in_hash_sample("x", "exp_1", share), IDS, "string"
    )
    assert in_sample == [fraction < share for fraction in HASH_FRACTIONS]
