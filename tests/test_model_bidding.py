"""Compare jobs that bid with the saved model against a row-by-row reference implementation."""

import hashlib

import pytest

from bidloom.operators.recalibration import fit_odds_factor
from bidloom.operators.splits import EXPERIMENT_HOLDOUT, REPLAY_HOLDOUT
from bidloom.queries import inputs
from bidloom.sources.tables import read_table
from tests.helpers import make_df


def value_bid(ctr, quality_score):
    return min(max(20 * 0.15 * ctr * (0.5 + quality_score / 100), 0.01), 20)


def wins_auction(row, bid):
    return row.bid_price is not None and bid >= row.bid_price


@pytest.mark.parametrize(
    "cases, factor",
    [
        ([(1, 0.5), *[(0, 0.5)] * 4], 0.25),
        ([(0, 0.5)], 1),
        ([], 1),
        ([(1, 1.0), (0, 1.0), (0, 0.5)], 1),
    ],
    ids=["one in five", "one class", "no cases", "out of reach"],
)
def test_fit_odds_factor(spark, cases, factor):
    assert fit_odds_factor(
        make_df(spark, cases, "actual_click int, predicted_ctr double")
    ) == pytest.approx(factor)
