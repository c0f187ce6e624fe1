"""DuckDB table expressions and helpers shared by the SQL equivalents of the queries."""


def nan_to_null_sql(column: str) -> str:
    """Build SQL that replaces NaN with null in a double column.

    Uses a string comparison because DuckDB may evaluate ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END"


def _select_nan_as_null_sql(table: str, *columns: str) -> str:
    return f"SELECT * REPLACE ({', '.join(f'{nan_to_null_sql(name)} AS {name}' for name in columns)}) FROM {table}"


def round_half_even_sql(expr: str, decimals: int = 2) -> str:
    """Build SQL that rounds ``expr`` using half-even rounding."""
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def hash_fraction(expr: str) -> str:
    """Build SQL for the MD5 hash of a string expression as a fraction of 2^128."""
    high, low = (
        f"('0x' || substr(md5({expr}), {start}, 13))::BIGINT" for start in (1, 14)
    )
    return f"({high} / pow(2, 52) + {low} / pow(2, 104))"


RAW_LOG = _select_nan_as_null_sql(
    "auction_log", "floor_price", "bid_price", "cost", "revenue"
)
SERVED_AUCTIONS = _select_nan_as_null_sql(
    "served_auctions", "served_ctr", "floor_price", "bid_price", "revenue"
)
EXPERIMENT_LOG = _select_nan_as_null_sql("experiment_log", "cost", "revenue")

PROCESSED_LOG = f"""
SELECT * REPLACE (coalesce(ad_id, 'unknown') AS ad_id, coalesce(campaign_id, 'unknown') AS campaign_id),
       CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       (revenue - cost) / nullif(cost + 1e-5, 0) AS roi
FROM ({RAW_LOG})
WHERE fraud_flag = 0
"""

PERIODS = f"""
SELECT *, row_number() OVER (ORDER BY timestamp, request_id) AS row_position,
       CASE WHEN row_position <= 7 * count(*) OVER () // 10 THEN 'reference' ELSE 'current' END AS period_name
FROM ({PROCESSED_LOG})
"""
