"""Compare approximate queries against exact values computed by brute force."""

import math
from datetime import timedelta

import numpy as np
import pytest

from bidloom.operators.distributions import QUANTILES, estimate_reach
from bidloom.queries import (
    drift,
    evaluation,
    evaluation_sql,
    exploration,
    inputs,
    inputs_sql,
)
from tests.helpers import (
    START_TIME,
    assert_same_rows,
    make_auction_rows,
    index_by_key,
    run_sql,
    write_table,
)


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    """Write enough rows to trigger sketch compression, with ties, outliers and scores in a very narrow range."""
    rng = np.random.default_rng(2)
    output_dir = tmp_path_factory.mktemp("crowded")

    def make_row(index):
        click = int(rng.random() < 0.3)
        return {
            "timestamp": START_TIME + timedelta(seconds=index),
            "user_id": f"u{rng.integers(30_000)}",
            "publisher_id": f"p{rng.zipf(1.6) % 40}",
            "floor_price": round(rng.exponential(1 + index / 90_000), 1),
            "bid_price": 1e4 if index == 7 else rng.lognormal(),
            "cost": 0.0 if rng.random() < 0.6 else rng.normal(3, 1),
            "model": f"m{index % 2}",
            "actual_click": click,
            "served_ctr": (
                0.05 + rng.normal(click, 1) * 1e-9
                if index % 2
                else round(rng.beta(1 + click, 9), 1)
            ),
        }

    rows = make_auction_rows(*map(make_row, range(90_000)))
    for table in ("auction_log", "served_auctions"):
        for part in range(3):
            write_table(
                output_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[part::3],
            )
    return output_dir


@pytest.fixture(params=["odd_folder", "crowded_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def sorted_values(pdf, col_name):
    return np.sort(pdf[col_name].dropna().to_numpy())


def test_density_curves_approximate_exact_kde(spark, folder):
    processed_pdf = run_sql(inputs_sql.PROCESSED_LOG, folder).df()
    curves = index_by_key(
        exploration.price_density_curves(spark, str(folder)),
        "column_name",
        "grid_index",
    )
    assert len(curves) == 400
    for col_name in ("bid_price", "cost"):
        values = sorted_values(processed_pdf, col_name)
        grid, bandwidth = (
            np.linspace(values[0], values[-1], 200),
            values.std(ddof=1) * len(values) ** -0.2,
        )
        exact = np.array(
            [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in grid]
        )
        exact /= bandwidth * math.sqrt(2 * math.pi)
        assert [curves[col_name, i].price for i in range(200)] == pytest.approx(grid)
        assert [curves[col_name, i].density for i in range(200)] == pytest.approx(
            exact, abs=0.002 * exact.max()
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    by_publisher = (
        run_sql(inputs_sql.PROCESSED_LOG, folder).df().groupby("publisher_id")
    )
    groups = {
        (p, c): sorted_values(pdf, c)
        for p, pdf in by_publisher
        for c in ("floor_price", "bid_price", "cost")
    }
    estimates = index_by_key(
        exploration.approx_price_quantiles(spark, str(folder)),
        "publisher_id",
        "column_name",
    )
    assert set(estimates) == {key for key, values in groups.items() if len(values)}
    for key, row in estimates.items():
        values = groups[key]
        assert row.value_count == len(values)
        for col_name, quantile in QUANTILES.items():
            rank_bounds = math.floor((quantile - 0.002) * len(values)) - 1, math.ceil(
                (quantile + 0.002) * len(values)
            )
            low, high = values.take(rank_bounds, mode="clip")
            assert low <= row[col_name] <= high


def test_approx_reach_is_within_tolerance(spark, folder):
    sql = """
    SELECT entity_type, entity_id, count(*), count(DISTINCT user_id)
    FROM auction_log UNPIVOT (entity_id FOR entity_type IN (publisher_id, exchange_id, campaign_id)) GROUP BY ALL
    """
    exact = run_sql(sql, folder).fetchall()
    estimates = index_by_key(
        exploration.approx_entity_reach(spark, str(folder)), "entity_type", "entity_id"
    )
    assert len(estimates) == len(exact)
    for entity_type, entity_id, impressions, users in exact:
        assert estimates[entity_type, entity_id].impressions == impressions
        assert estimates[entity_type, entity_id].users == pytest.approx(users, rel=0.04)


def test_reach_is_independent_of_duplicates_and_partitioning(spark, crowded_folder):
    log_df = inputs.read_raw_log(spark, str(crowded_folder))
    input_dfs = (log_df.coalesce(1), log_df.union(log_df).repartition(5))
    assert_same_rows(
        *(estimate_reach(df, ["publisher_id"]).drop("impressions") for df in input_dfs)
    )


def test_approx_auc_is_within_tolerance(spark, folder):
    exact = run_sql(evaluation_sql.MODEL_METRICS, folder).fetchall()
    estimates = index_by_key(evaluation.approx_auc(spark, str(folder)), "model")
    assert len(estimates) == len(exact)
    for row in exact:
        assert tuple(estimates[row[0]]) == pytest.approx(row[:4], abs=0.001)


def test_approx_ks_statistic_is_within_tolerance(spark, folder):
    by_exchange = run_sql(inputs_sql.PERIODS, folder).df().groupby("exchange_id")
    estimates = index_by_key(
        drift.approx_numeric_drift(spark, str(folder)), "exchange_id", "column_name"
    )
    assert len(estimates) == 3 * len(by_exchange)
    for (exchange, col_name), row in estimates.items():
        pdf = by_exchange.get_group(exchange)
        samples = [
            sorted_values(pdf[pdf.period_name == period], col_name)
            for period in ("reference", "current")
        ]
        assert [row.reference_n, row.current_n] == list(map(len, samples))
        if row.reference_n and row.current_n:
            reference_cdf, current_cdf = (
                sample.searchsorted(np.concatenate(samples), "right") / len(sample)
                for sample in samples
            )
            assert row.ks_stat == pytest.approx(
                np.abs(reference_cdf - current_cdf).max(), abs=0.004
            )
        else:
            assert row.ks_stat is None
