"""DuckDB SQL equivalents of the supply quality queries."""

from bidloom.queries.inputs_sql import (
    PROCESSED_LOG,
    RAW_LOG,
    SERVED_AUCTIONS,
    round_half_even_sql,
)

_TOTALS = """
count(*) AS impressions, count(*) FILTER (actual_click = 1) AS clicks, count(*) FILTER (conversion = 1) AS conversions,
count(*) FILTER (fraud_flag = 1) AS fraud_count, coalesce(sum(cost), 0) AS total_cost,
coalesce(sum(revenue), 0) AS total_revenue
"""
_UNPIVOT_ENTITIES = "UNPIVOT (entity_id FOR entity_type IN (publisher_id, exchange_id))"


def _min_max_scale_sql(metric: str) -> str:
    min_expr = f"min({metric}) OVER peers"
    max_expr = f"max({metric}) OVER peers"
    return (
        f"coalesce(({metric} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0.5)"
    )


_SCORE = f"""
25 * {_min_max_scale_sql("ctr")} + 20 * {_min_max_scale_sql("cvr")} + 25 * (1 - {_min_max_scale_sql("fraud_rate")})
+ 20 * {_min_max_scale_sql("avg_roi")} + 10 * {_min_max_scale_sql("revenue_per_imp")}
"""


def _quality_scores_sql(log_sql: str, partition_by: str = "entity_type") -> str:
    return f"""
    WITH entities AS (
        SELECT {partition_by}, entity_id, {_TOTALS}, clicks / impressions AS ctr, conversions / greatest(clicks, 1) AS cvr,
               fraud_count / impressions AS fraud_rate,
               coalesce((total_revenue - total_cost) / nullif(total_cost + 1e-6, 0), 0) AS avg_roi,
               total_revenue / impressions AS revenue_per_imp, impressions < 50 AS low_volume_flag
        FROM ({log_sql}) {_UNPIVOT_ENTITIES} GROUP BY {partition_by}, entity_id
    )
    SELECT *, {round_half_even_sql(_SCORE)} AS quality_score,
           CASE WHEN quality_score <= 33 THEN 'Low' WHEN quality_score <= 66 THEN 'Medium'
                ELSE 'High' END AS quality_tier
    FROM entities WINDOW peers AS (PARTITION BY {partition_by})
    """


ENTITY_SCORES = _quality_scores_sql(RAW_LOG)

FRAUD_FREE_SCORES = f"""
SELECT entity_id, impressions, ctr, cvr, avg_roi, revenue_per_imp, low_volume_flag, quality_score, quality_tier
FROM ({_quality_scores_sql(PROCESSED_LOG)}) WHERE entity_type = 'publisher_id'
"""

_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY quality_score DESC, entity_id) AS score_rank,
       count(*) OVER (PARTITION BY entity_type) AS entities
FROM ({ENTITY_SCORES})
"""
_PUBLISHERS = f"SELECT * FROM ({_RANKED}) WHERE entity_type = 'publisher_id'"

RANKING = f"""
SELECT entity_type, entity_id, quality_score, quality_tier, score_rank, entities,
       score_rank - 1 > entities // 2 AS bottom_half
FROM ({_RANKED})
"""

RANKING_BARS = f"SELECT score_rank, entity_id, quality_score, quality_tier FROM ({_PUBLISHERS}) WHERE score_rank <= 20"

TOP_AND_BOTTOM = f"""
SELECT list_name, score_rank, entity_id, impressions, ctr, fraud_rate, avg_roi, quality_score, quality_tier
FROM (SELECT *, unnest(['top', 'bottom']) AS list_name FROM ({_PUBLISHERS}))
WHERE if(list_name = 'top', score_rank <= 10, score_rank > entities - 10)
"""

SERVED_WITH_QUALITY = f"""
SELECT s.*, coalesce(p.quality_score, 50) AS quality_score, p.entity_id IS NOT NULL AS is_scored,
       coalesce(p.quality_tier, 'Unscored') AS quality_tier
FROM ({SERVED_AUCTIONS}) s LEFT JOIN ({_PUBLISHERS}) p ON s.publisher_id = p.entity_id
"""

AUCTION_QUALITY = f"""
SELECT request_id, publisher_id, quality_score, is_scored, 0.5 + quality_score / 100 AS quality_multiplier
FROM ({SERVED_WITH_QUALITY})
"""

HEATMAP = f"""
WITH cells AS (
    SELECT score_rank, entity_id, metric, raw_value,
           (raw_value - min(raw_value) OVER m) / (max(raw_value) OVER m - min(raw_value) OVER m + 1e-9) AS scaled_value
    FROM (SELECT * FROM ({_PUBLISHERS}) WHERE score_rank <= 15)
    UNPIVOT (raw_value FOR metric IN (ctr, cvr, fraud_rate, avg_roi, revenue_per_imp))
    WINDOW m AS (PARTITION BY metric)
)
SELECT * REPLACE (if(metric = 'fraud_rate', 1 - scaled_value, scaled_value) AS scaled_value) FROM cells
"""

CTR_VS_FRAUD = f"""
SELECT entity_id, ctr, fraud_rate, greatest(400 * impressions / max(impressions) OVER (), 30) AS point_size,
       CASE quality_tier WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS tier_num,
       score_rank <= 3 OR score_rank > entities - 3 AS annotated
FROM ({_PUBLISHERS})
"""

SCORE_DISTRIBUTION_BY_TIER = f"""
SELECT quality_tier, count(*) AS publishers, min(quality_score) AS min_score,
       quantile_cont(quality_score, 0.25) AS q1_score, quantile_cont(quality_score, 0.5) AS median_score,
       quantile_cont(quality_score, 0.75) AS q3_score, max(quality_score) AS max_score
FROM ({_PUBLISHERS}) GROUP BY quality_tier
"""

DAILY_TOTALS = f"""
SELECT timestamp::DATE AS event_date, entity_type, entity_id, {_TOTALS} FROM ({RAW_LOG}) {_UNPIVOT_ENTITIES} GROUP BY 1, 2, 3
"""

_CUMULATIVE_DAILY_LOG = f"""
SELECT * FROM (SELECT DISTINCT timestamp::DATE AS score_date FROM auction_log)
JOIN ({RAW_LOG}) ON timestamp::DATE <= score_date
"""

SCORE_HISTORY = f"""
SELECT score_date, entity_id, impressions, quality_score, quality_tier,
       lag(quality_tier) OVER (PARTITION BY entity_id ORDER BY score_date) AS previous_tier
FROM ({_quality_scores_sql(_CUMULATIVE_DAILY_LOG, "score_date, entity_type")}) WHERE entity_type = 'publisher_id'
"""
