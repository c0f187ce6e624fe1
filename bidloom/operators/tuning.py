"""Bid tuning by auction replay: parameter sweeps, static bid landscapes and budget-constrained search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from bidloom.distributed.fanout import explode_settings
from bidloom.distributed.ordering import with_running_sums
from bidloom.functions.numeric import present, total
from bidloom.operators.cleaning import fill_unknown_ids
from bidloom.operators.replay import (
    price_paid,
    replay_sums,
    scorecard,
    wins,
    with_outcome,
)
from bidloom.operators.strategies import (
    DEFAULT_STATIC_STRATEGY,
    Strategy,
    resolve_bidder_settings,
    build_ctr_strategy,
    build_strategy_from_setting,
)

# Monetary amounts within this tolerance are treated as equal, so floating-point summation order does not affect results.
MONEY_TOLERANCE = 1e-4


def _simulate_setting_outcomes(
    auctions_df: DataFrame, settings_df: DataFrame
) -> DataFrame:
    exploded_df = explode_settings(
        auctions_df, resolve_bidder_settings(settings_df), "strategy_id"
    )
    return with_outcome(
        exploded_df, build_strategy_from_setting(col("setting")).bid(exploded_df)
    )


def sweep_bidder_settings(auctions_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Compute the scorecard for every configured bidder setting in one scan of the auctions."""
    totals_df = (
        _simulate_setting_outcomes(auctions_df, settings_df)
        .groupBy("strategy_id")
        .agg(*replay_sums(col("won_auction")))
    )
    keys = ["strategy_id", "strategy"]
    return scorecard(
        settings_df.select(keys).join(totals_df, "strategy_id", "left").fillna(0), keys
    )


def select_best_setting_per_campaign(
    auctions_df: DataFrame, settings_df: DataFrame
) -> DataFrame:
    """Select the most profitable setting for each campaign, breaking ties by lowest ``strategy_id``."""
    results_df = (
        _simulate_setting_outcomes(fill_unknown_ids(auctions_df), settings_df)
        .groupBy(
            "campaign_id", "strategy_id", col("setting.strategy").alias("strategy")
        )
        .agg(
            count("*").alias("auctions"),
            count_if("won_auction").alias("auctions_won"),
            F.sum("profit").alias("profit"),
        )
    )
    # Each window partition has one row per setting, regardless of the campaign's auction volume.
    campaign_window = Window.partitionBy("campaign_id")
    has_max_profit = (
        col("profit") >= F.max("profit").over(campaign_window) - MONEY_TOLERANCE
    )
    return (
        results_df.withColumn("contender", when(has_max_profit, col("strategy_id")))
        .withColumn("chosen", F.min("contender").over(campaign_window))
        .where(col("strategy_id") == col("chosen"))
        .select(
            "campaign_id",
            "auctions",
            "strategy_id",
            "strategy",
            "auctions_won",
            "profit",
        )
    )


def compute_static_bid_landscape(
    auctions_df: DataFrame, by: str = "exchange_id"
) -> DataFrame:
    """Compute wins, spend, revenue and clicks for a static bid at each clearing price, per ``by`` group.

    A higher bid wins every auction that a lower bid wins, so the curve is a single running sum ordered by price.
    """
    price_totals_df = (
        auctions_df.where(col(by).isNotNull())
        .withColumn("bid_price", present("bid_price"))
        .groupBy(by, col("bid_price").alias("bid"))
        .agg(
            count("*").alias("auctions"),
            total(price_paid()).alias("spend"),
            total(present("revenue")).alias("revenue"),
            total("actual_click").alias("clicks"),
        )
    )
    cumulative_df = with_running_sums(
        price_totals_df,
        by=[by],
        order=[isnull("bid"), "bid"],
        sums={
            "auctions_won": "auctions",
            "total_spend": "spend",
            "total_revenue": "revenue",
            "total_clicks": "clicks",
        },
        totals={"all_auctions": "auctions"},
    )
    win_rate = (100 * col("auctions_won") / col("all_auctions")).alias("win_rate")
    priced_df = cumulative_df.where(col("bid").isNotNull())
    return priced_df.select(
        by,
        "bid",
        "auctions_won",
        win_rate,
        "total_spend",
        "total_revenue",
        "total_clicks",
    )


def find_max_base_bid_within_budget(
    auctions_df: DataFrame,
    baseline: Strategy = DEFAULT_STATIC_STRATEGY,
    target_ctr: float = 0.06,
    max_cents: int = 2_000,
) -> DataFrame:
    """Find each campaign's highest CTR-based base bid, in whole cents, that spends no more than ``baseline``.

    To avoid replaying every candidate bid, auctions are grouped by their minimum winning base bid. A
    candidate's spend is then a running sum over at most ``max_cents + 1`` rows per campaign. If even a
    one-cent base bid exceeds the budget, the base bid and its metrics are null.
    """
    unwinnable_cents = max_cents + 1
    baseline_wins = wins(baseline.bid(auctions_df))
    bid_buckets_df = (
        fill_unknown_ids(auctions_df)
        .withColumns(
            {
                "bid_price": present("bid_price"),
                "multiplier": build_ctr_strategy(1.0, target_ctr).bid(auctions_df),
            }
        )
        .groupBy(
            "campaign_id",
            _min_winning_bid_cents(col("multiplier"), max_cents).alias("cents"),
        )
        .agg(
            total(when(baseline_wins, price_paid())).alias("baseline_spend"),
            total(when(baseline_wins, col("actual_click"))).alias("baseline_clicks"),
            count("*").alias("auctions_won"),
            total(price_paid()).alias("total_spend"),
            total("actual_click").alias("total_clicks"),
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    spend_limit = F.sum("baseline_spend").over(campaign_window) + MONEY_TOLERANCE
    is_within_budget = (col("cents") < unwinnable_cents) & (
        F.sum("total_spend").over(campaign_window.orderBy("cents")) <= spend_limit
    )
    min_infeasible_cents = coalesce(
        F.min(when(~col("affordable"), col("cents"))), lit(unwinnable_cents)
    )
    metric_columns = ["auctions_won", "total_spend", "total_clicks"]
    max_bids_df = (
        bid_buckets_df.withColumn("affordable", is_within_budget)
        .groupBy("campaign_id")
        .agg(
            F.sum("baseline_spend").alias("budget"),
            F.sum("baseline_clicks").alias("static_clicks"),
            ((min_infeasible_cents - 1) / 100).alias("base_bid"),
            *(
                total(when(col("affordable"), col(name))).alias(name)
                for name in metric_columns
            ),
        )
    )
    is_feasible = (col("base_bid") > 0) & (
        col("total_spend") <= col("budget") + MONEY_TOLERANCE
    )
    return max_bids_df.withColumns(
        {name: when(is_feasible, col(name)) for name in ["base_bid", *metric_columns]}
    )


def _min_winning_bid_cents(multiplier: Column, max_cents: int) -> Column:
    """Return the lowest base bid in cents that wins when scaled by ``multiplier``, or ``max_cents + 1`` if none does.

    Division is subject to rounding error, so the estimate and its neighbours are checked with the actual bid formula.
    """
    price = col("bid_price")
    quotient = coalesce(try_divide(100 * price, multiplier), lit(0.0))
    estimate = ceil(least(greatest(quotient, lit(2.0)), lit(float(max_cents))))
    candidates = [
        when(cents / 100 * multiplier >= price, cents)
        for cents in (estimate - 1, estimate, estimate + 1)
    ]
    return coalesce(*candidates, lit(max_cents + 1))
