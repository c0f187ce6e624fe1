"""DuckDB SQL that reproduces the final results of the streaming queries."""

from bidloom.queries.inputs_sql import EXPERIMENT_LOG, PROCESSED_LOG

DISTINCT_PROCESSED_LOG = f"SELECT DISTINCT * FROM ({PROCESSED_LOG})"


def _windowed_ctr_sql(start_expr: str, hours: int) -> str:
    return f"""
    SELECT publisher_id, window_start, window_start + INTERVAL {hours} HOURS AS window_end, count(*) AS impressions,
           sum(actual_click)::BIGINT AS clicks, avg(actual_click) AS ctr
    FROM (SELECT *, {start_expr} AS window_start FROM auction_log)
    WHERE fraud_flag = 0 AND publisher_id IS NOT NULL AND actual_click IS NOT NULL
    GROUP BY publisher_id, window_start
    """


HOURLY_CTR = _windowed_ctr_sql("date_trunc('hour', timestamp)", 1)

THREE_DAY_CTR = _windowed_ctr_sql(
    "(timestamp::DATE - unnest([0, 1, 2]))::TIMESTAMP", 72
)

ARM_TOTALS = f"""
SELECT experiment_id, variant, count(*) AS requests, count(*) FILTER (won = 1) AS wins,
       count(*) FILTER (actual_click = 1) AS clicks, count(*) FILTER (conversion = 1) AS conversions,
       sum(profit) AS profit_sum, sum(profit * profit) AS profit_sum_squares
FROM (SELECT *, coalesce(revenue, 0) - coalesce(cost, 0) AS profit FROM ({EXPERIMENT_LOG}))
WHERE variant IN ('Control', 'Treatment') GROUP BY experiment_id, variant
"""
