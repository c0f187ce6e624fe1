"""DuckDB reference SQL for the bidding queries."""

from bidloom.queries.features_sql import REQUEST_MATRIX
from bidloom.queries.ingestion_sql import VALID_REQUESTS
from bidloom.queries.inputs_sql import (
    PROCESSED_LOG,
    SERVED_AUCTIONS,
    nan_to_null_sql,
    round_half_even_sql,
)
from bidloom.queries.supply_sql import ENTITY_SCORES, SERVED_WITH_QUALITY


def _clamp_sql(expr: str, low: float, high: float | str) -> str:
    return f"CASE WHEN ({expr}) IS NOT NULL THEN least(greatest({expr}, {low}), {high}) END"


def _totals_sql(bids_sql: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, count(*) AS auctions_participated, count(*) FILTER (bid >= bid_price) AS auctions_won,
           coalesce(sum(bid_price + 0.01) FILTER (bid >= bid_price), 0) AS spend,
           coalesce(sum(revenue) FILTER (bid >= bid_price), 0) AS earned,
           count(*) FILTER (bid >= bid_price AND actual_click = 1) AS total_clicks,
           count(*) FILTER (bid >= bid_price AND conversion = 1) AS total_conversions
    FROM ({bids_sql}) GROUP BY ALL
    """


def _scorecard_sql(bids_sql: str, group_cols: str = "strategy") -> str:
    return f"""
    SELECT {group_cols}, auctions_participated, auctions_won,
           {round_half_even_sql("100 * auctions_won / auctions_participated")} AS win_rate,
           {round_half_even_sql("spend")} AS total_spend, {round_half_even_sql("earned")} AS total_revenue, total_clicks, total_conversions,
           {round_half_even_sql("if(spend > 0, 100 * (earned - spend) / spend, 0)")} AS roi_pct,
           {round_half_even_sql("if(total_conversions > 0, spend / total_conversions, 0)")} AS cpa,
           {round_half_even_sql("if(total_clicks > 0, spend / total_clicks, 0)")} AS cpc
    FROM ({_totals_sql(bids_sql, group_cols)})
    """


SERVED_WITH_BIDS = f"""
SELECT *, 1.5::DOUBLE AS static_bid, 1.2 * {_clamp_sql("served_ctr / 0.06", 0, 5)} AS ctr_bid,
       {_clamp_sql("20 * 0.15 * served_ctr * (0.5 + quality_score / 100)", 0.01, 20)} AS value_bid
FROM ({SERVED_WITH_QUALITY})
"""

STRATEGY_BIDS = (
    f"SELECT request_id, static_bid, ctr_bid, value_bid FROM ({SERVED_WITH_BIDS})"
)

_BID_PER_STRATEGY = f"""
SELECT *, unnest(['Static', 'CTR-Based', 'Value-Based']) AS strategy, unnest([static_bid, ctr_bid, value_bid]) AS bid
FROM ({SERVED_WITH_BIDS})
"""

STRATEGY_SCORECARD = _scorecard_sql(_BID_PER_STRATEGY)

FLOOR_MARKUP_SCORECARD = _scorecard_sql(f"""
SELECT *, unnest(['Static', 'Floor-Markup']) AS strategy, unnest([1.5, floor_price * (1 + 10 * served_ctr)]) AS bid
FROM ({SERVED_AUCTIONS})
""")

SPEND_BY_TIER = f"""
SELECT strategy, quality_tier, auctions_participated, auctions_won, spend AS total_spend, earned AS total_revenue,
       total_clicks, coalesce(spend / nullif(sum(spend) OVER (PARTITION BY strategy), 0), 0) AS spend_share
FROM ({_totals_sql(_BID_PER_STRATEGY, "strategy, quality_tier")})
"""

BIDDER_SETTINGS = f"""
SELECT strategy_id, strategy, coalesce({nan_to_null_sql("default_bid")}, 1) AS default_bid,
       coalesce({nan_to_null_sql("base_bid")}, 1) AS base_bid, coalesce({nan_to_null_sql("target_ctr")}, 0.05) AS target_ctr,
       coalesce({nan_to_null_sql("cpa_goal")}, 25) AS cpa_goal, coalesce({nan_to_null_sql("avg_cvr")}, 0.15) AS avg_cvr
FROM bid_strategies
"""

CONFIGURED_BID = f"""
CASE strategy
    WHEN 'Static' THEN default_bid
    WHEN 'CTR-Based' THEN base_bid * {_clamp_sql("served_ctr / nullif(target_ctr, 0)", 0, 5)}
    WHEN 'Value-Based' THEN {_clamp_sql("cpa_goal * avg_cvr * served_ctr * (0.5 + quality_score / 100)", 0.01, "cpa_goal")}
END
"""

_BID_PER_SETTING = f"""
SELECT * REPLACE (coalesce(campaign_id, 'unknown') AS campaign_id), {CONFIGURED_BID} AS bid
FROM ({SERVED_WITH_QUALITY}), ({BIDDER_SETTINGS})
"""

SETTING_SCORECARD = _scorecard_sql(_BID_PER_SETTING, "strategy_id, strategy")

BEST_SETTINGS = f"""
WITH contenders AS (
    SELECT campaign_id, auctions_participated AS auctions, strategy_id, strategy, auctions_won, earned - spend AS profit
    FROM ({_totals_sql(_BID_PER_SETTING, "campaign_id, strategy_id, strategy")})
    QUALIFY profit >= max(profit) OVER (PARTITION BY campaign_id) - 1e-4
)
SELECT * FROM contenders QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY strategy_id) = 1
"""

STATIC_LANDSCAPE = f"""
SELECT exchange_id, bid_price AS bid, count(*) OVER cheaper AS auctions_won,
       100 * auctions_won / count(*) OVER (PARTITION BY exchange_id) AS win_rate,
       sum(bid_price + 0.01) OVER cheaper AS total_spend, coalesce(sum(revenue) OVER cheaper, 0) AS total_revenue,
       coalesce(sum(actual_click) OVER cheaper, 0)::BIGINT AS total_clicks
FROM ({PROCESSED_LOG}) WHERE exchange_id IS NOT NULL
WINDOW cheaper AS (PARTITION BY exchange_id ORDER BY bid_price NULLS LAST)
QUALIFY bid IS NOT NULL AND row_number() OVER (PARTITION BY exchange_id, bid_price) = 1
"""

BASE_BIDS_WITHIN_BUDGET = f"""
WITH auctions AS (SELECT * REPLACE (coalesce(campaign_id, 'unknown') AS campaign_id) FROM ({SERVED_AUCTIONS})),
budgets AS ({_totals_sql("SELECT *, 1.5 AS bid FROM auctions", "campaign_id")}),
trials AS (
    SELECT *, cents / 100 AS base_bid, base_bid * {_clamp_sql("served_ctr / 0.06", 0, 5)} AS bid
    FROM auctions, range(1, 2001) candidates(cents)
)
SELECT b.campaign_id, b.spend AS budget, b.total_clicks AS static_clicks, t.base_bid, t.auctions_won,
       t.spend AS total_spend, t.total_clicks
FROM budgets b LEFT JOIN ({_totals_sql("FROM trials", "campaign_id, base_bid")}) t
  ON b.campaign_id = t.campaign_id AND t.spend <= b.spend + 1e-4
QUALIFY row_number() OVER (PARTITION BY b.campaign_id ORDER BY t.base_bid DESC) = 1
"""

BIDS_FROM_HISTORY = f"""
WITH priced AS (
    SELECT message_id, request_id, m.publisher_mean_ctr AS predicted_ctr,
           coalesce(s.quality_score, 50) AS quality_score, r.floor_price
    FROM ({VALID_REQUESTS}) r JOIN ({REQUEST_MATRIX}) m USING (message_id)
    LEFT JOIN ({ENTITY_SCORES}) s ON s.entity_type = 'publisher_id' AND s.entity_id = r.publisher_id
)
SELECT * EXCLUDE (floor_price),
       {_clamp_sql("20 * 0.15 * predicted_ctr * (0.5 + quality_score / 100)", 0.01, 20)} AS bid_price,
       bid_price >= floor_price AS bid_placed
FROM priced
"""
