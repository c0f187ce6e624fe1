"""DuckDB reference SQL for the exploration queries."""

from bidloom.queries.inputs_sql import PROCESSED_LOG, RAW_LOG

CALENDAR_CHECK = """
SELECT request_id, timestamp::DATE AS event_date, hour(timestamp)::INT AS hour_of_day,
       (isodow(timestamp) - 1)::INT AS day_of_week, (isodow(timestamp) >= 6)::INT AS is_weekend,
       coalesce(a.hour_of_day = hour(timestamp) AND a.day_of_week = isodow(timestamp) - 1, false) AS matches_log
FROM auction_log a
"""

RULE_VIOLATIONS = f"""
WITH judged AS (
    SELECT fraud_flag, bid_price < floor_price AS bid_below_floor, cost < 0 AS negative_cost,
           conversion = 1 AND actual_click = 0 AS conversion_without_click,
           actual_click NOT IN (0, 1) OR conversion NOT IN (0, 1) OR fraud_flag NOT IN (0, 1) AS flag_out_of_range,
           row_number() OVER (PARTITION BY request_id) > 1 AS repeated_request
    FROM ({RAW_LOG})
)
SELECT rule_name, count(*) FILTER (broken) AS raw_violations,
       count(*) FILTER (broken AND fraud_flag = 0) AS clean_violations
FROM judged UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (fraud_flag))))
GROUP BY rule_name
"""

EARLIEST_AUCTIONS = f"""
SELECT (row_number() OVER (ORDER BY timestamp, request_id))::INT AS row_position, *
FROM ({RAW_LOG}) QUALIFY row_position <= 100
"""

QUALITY_SUMMARY = f"""
SELECT CASE WHEN count(*) > 0 THEN 'success' ELSE 'error' END AS status, count(*) AS row_count,
       avg(actual_click) AS global_ctr, avg(cost) AS avg_cost, avg(revenue) AS avg_revenue
FROM ({RAW_LOG})
"""


def _null_counts_sql(source_sql: str) -> str:
    counts_sql = f"SELECT count(*) - count(COLUMNS(*)) FROM ({source_sql})"
    return f"SELECT * FROM ({counts_sql}) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))"


MISSING_VALUES = f"""
SELECT column_name, r.missing AS raw_missing, p.missing AS processed_missing
FROM ({_null_counts_sql(RAW_LOG)}) r JOIN ({_null_counts_sql(PROCESSED_LOG)}) p USING (column_name)
"""

DEVICE_SHARES = """
SELECT device_type, count(*) AS auctions, count(*) / sum(count(*)) OVER () AS share
FROM auction_log WHERE device_type IS NOT NULL GROUP BY device_type
"""

OVERVIEW = f"""
SELECT count(*) AS auctions, 100 * avg(actual_click) AS ctr_pct,
       100 * avg(conversion) FILTER (actual_click = 1) AS cvr_pct, coalesce(sum(cost), 0) AS total_spend
FROM ({PROCESSED_LOG})
"""

CLICKS_BY_DEVICE = f"""
SELECT device_type, actual_click, count(*) AS auctions,
       (sum(count(*)) OVER (PARTITION BY actual_click))::BIGINT AS outcome_total
FROM ({PROCESSED_LOG}) WHERE actual_click IS NOT NULL
GROUP BY device_type, actual_click QUALIFY device_type IS NOT NULL
"""

CTR_INTERVALS = f"""
SELECT dimension, category, count(*) AS auctions, sum(actual_click)::BIGINT AS clicks, clicks / auctions AS ctr,
       greatest(ctr - 1.96 * sqrt(ctr * (1 - ctr) / auctions), 0) AS ci_low,
       least(ctr + 1.96 * sqrt(ctr * (1 - ctr) / auctions), 1) AS ci_high
FROM ({PROCESSED_LOG}) UNPIVOT (category FOR dimension IN (device_type, exchange_id))
WHERE actual_click IS NOT NULL GROUP BY dimension, category
"""


def _histograms_sql(
    source_sql: str, columns: str, num_bins: int, bin_condition: str
) -> str:
    return f"""
    WITH prices AS (SELECT column_name, x FROM ({source_sql}) UNPIVOT (x FOR column_name IN ({columns}))),
    numbered AS (
        SELECT column_name, min(x) AS low, max(x) AS high, unnest(range({num_bins})) AS bin FROM prices GROUP BY 1
    ),
    edges AS (
        SELECT column_name, bin::INT AS bin, low + bin * ((high - low) / {num_bins}) AS lower_edge,
               CASE WHEN bin = {num_bins - 1} THEN high ELSE low + (bin + 1) * ((high - low) / {num_bins}) END AS upper_edge
        FROM numbered
    )
    SELECT column_name, bin, lower_edge, upper_edge, count(*) FILTER ({bin_condition}) AS auctions
    FROM edges JOIN prices USING (column_name) GROUP BY ALL
    """


BID_PRICE_HISTOGRAM = f"""
SELECT * EXCLUDE (column_name)
FROM ({_histograms_sql(RAW_LOG, "bid_price", 20, "(x > lower_edge OR bin = 0) AND x <= upper_edge")})
"""

PRICE_HISTOGRAMS = _histograms_sql(
    PROCESSED_LOG,
    "bid_price, cost",
    50,
    "x >= lower_edge AND (x < upper_edge OR bin = 49)",
)

PUBLISHER_SUMMARY = f"""
SELECT publisher_id, count(*) AS impressions, count(*) FILTER (actual_click = 1) AS clicks,
       count(*) FILTER (conversion = 1) AS conversions, avg(roi) AS avg_roi, clicks / impressions AS ctr
FROM ({PROCESSED_LOG}) WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

BEST_PUBLISHERS_BY_CTR = f"""
SELECT (row_number() OVER (ORDER BY ctr DESC, publisher_id))::INT AS ctr_rank, publisher_id, impressions, clicks, ctr
FROM ({PUBLISHER_SUMMARY}) QUALIFY ctr_rank <= 5
"""

EXPLORATION_REPORT = f"""
WITH processed AS ({PROCESSED_LOG})
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS amount FROM processed
UNION ALL SELECT 'shape', 'columns', 21
UNION ALL SELECT 'missing', column_name, missing FROM ({_null_counts_sql(PROCESSED_LOG)}) WHERE missing > 0
UNION ALL SELECT 'checks', 'bid_below_floor', count(*) FROM processed WHERE bid_price < floor_price
UNION ALL SELECT 'checks', 'negative_cost', count(*) FROM processed WHERE cost < 0
UNION ALL SELECT 'rates', 'ctr', avg(actual_click) FROM processed
UNION ALL SELECT 'rates', 'cvr', avg(conversion) FROM processed WHERE actual_click = 1
UNION ALL SELECT 'top_publishers', publisher_id, ctr FROM ({BEST_PUBLISHERS_BY_CTR})
UNION ALL SELECT 'device_ctr', device_type, avg(actual_click) FROM processed WHERE device_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'exchange_ctr', exchange_id, avg(actual_click) FROM processed WHERE exchange_id IS NOT NULL GROUP BY 2
"""
