"""DuckDB SQL equivalents of the feature and split queries."""

from bidloom.operators.features import (
    BASELINE_FEATURES,
    LABEL_ENCODED_COLUMNS,
    FREQUENCY_ENCODED_COLUMNS,
    DERIVED_NUMERIC_FEATURES,
    IMPROVED_FEATURES,
)
from bidloom.queries.ingestion_sql import VALID_REQUESTS
from bidloom.queries.inputs_sql import PERIODS, PROCESSED_LOG, hash_fraction

_PUB_DEVICE = (
    "coalesce(publisher_id, 'nan') || '_' || coalesce(device_type, 'nan') AS pub_device"
)
_REFERENCE_PERIOD = f"SELECT * FROM ({PERIODS}) WHERE period_name = 'reference'"
_CURRENT_PERIOD = f"SELECT * FROM ({PERIODS}) WHERE period_name = 'current'"
_PRICED_REQUESTS = f"SELECT *, floor_price * 1.1 AS bid_price FROM ({VALID_REQUESTS})"


def _frequencies_sql(history_sql: str) -> str:
    return f"""
    SELECT column_name, category, count(*)::DOUBLE AS freq
    FROM ({history_sql}) UNPIVOT (category FOR column_name IN ({", ".join(FREQUENCY_ENCODED_COLUMNS)})) GROUP BY ALL
    """


def _publisher_rates_sql(history_sql: str) -> str:
    return f"""
    SELECT publisher_id, count(actual_click) AS labelled_rows, avg(actual_click) AS ctr,
           (SELECT avg(actual_click) FROM ({history_sql})) AS global_ctr
    FROM ({history_sql}) WHERE publisher_id IS NOT NULL GROUP BY publisher_id
    """


def _unpivot_categories_sql(source_sql: str) -> str:
    return f"""
    SELECT column_name, coalesce(text, 'nan') AS category
    FROM (SELECT *, {_PUB_DEVICE} FROM ({source_sql})) UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(LABEL_ENCODED_COLUMNS)}))
    """


def _category_codes_sql(history_sql: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT * FROM ({_unpivot_categories_sql(history_sql)}))
    """


def _features_sql(requests_sql: str, history_sql: str) -> str:
    """Build SQL that label-encodes ``requests_sql`` and adds the derived features and ``pub_device_text``."""
    code_exprs = (
        f"coalesce((SELECT code FROM codes WHERE column_name = '{c}' AND category = coalesce(r.{c}, 'nan')), -1) AS {c}"
        for c in LABEL_ENCODED_COLUMNS
    )
    frequency_exprs = (
        f"coalesce((SELECT freq FROM frequencies WHERE column_name = '{c}' AND category = r.{c}), 1) AS {c}_freq"
        for c in FREQUENCY_ENCODED_COLUMNS
    )
    return f"""
    WITH history AS ({history_sql}), codes AS ({_category_codes_sql("FROM history")}), frequencies AS ({_frequencies_sql("FROM history")}),
    rates AS ({_publisher_rates_sql("FROM history")})
    SELECT * REPLACE ({", ".join(code_exprs)}), r.pub_device AS pub_device_text,
           CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
           bid_price / nullif(floor_price + 1e-6, 0) AS bid_to_floor_ratio, bid_price - floor_price AS bid_surplus,
           CASE WHEN hour_of_day BETWEEN 6 AND 11 THEN 1 WHEN hour_of_day BETWEEN 12 AND 17 THEN 2
                WHEN hour_of_day BETWEEN 18 AND 23 THEN 3 ELSE 0 END AS time_bucket,
           {", ".join(frequency_exprs)},
           coalesce((SELECT ctr FROM rates WHERE publisher_id = r.publisher_id),
                    (SELECT avg(actual_click) FROM history), 0.06) AS publisher_mean_ctr
    FROM (SELECT COLUMNS(lambda name: name <> 'is_weekend'), {_PUB_DEVICE} FROM ({requests_sql})) r
    """


CATEGORY_FREQUENCIES = _frequencies_sql(PROCESSED_LOG)

PUBLISHER_RATES = _publisher_rates_sql(PROCESSED_LOG)

CATEGORY_CODES = _category_codes_sql(PROCESSED_LOG)

DERIVED_FEATURES = f"""
SELECT request_id, {", ".join(DERIVED_NUMERIC_FEATURES)}, pub_device_text AS pub_device
FROM ({_features_sql(PROCESSED_LOG, PROCESSED_LOG)})
"""

BASELINE_MATRIX = f"""
SELECT request_id, {", ".join(BASELINE_FEATURES)}, actual_click FROM ({_features_sql(PROCESSED_LOG, PROCESSED_LOG)})
"""

IMPROVED_MATRIX = f"""
SELECT request_id, {", ".join(IMPROVED_FEATURES)}, actual_click FROM ({_features_sql(PROCESSED_LOG, PROCESSED_LOG)})
"""

CURRENT_PERIOD_MATRIX = f"""
SELECT request_id, {", ".join(IMPROVED_FEATURES)}, actual_click FROM ({_features_sql(_CURRENT_PERIOD, _REFERENCE_PERIOD)})
"""

REQUEST_MATRIX = f"""
SELECT message_id, {", ".join(IMPROVED_FEATURES)} FROM ({_features_sql(_PRICED_REQUESTS, PROCESSED_LOG)})
"""

UNSEEN_CATEGORIES = f"""
SELECT column_name, count(*) AS current_rows, count(*) FILTER (code IS NULL) AS unseen_rows,
       count(DISTINCT category) FILTER (code IS NULL) AS unseen_values, unseen_rows / current_rows AS unseen_share
FROM ({_unpivot_categories_sql(_CURRENT_PERIOD)}) LEFT JOIN ({_category_codes_sql(_REFERENCE_PERIOD)}) USING (column_name, category)
GROUP BY column_name
"""

TRAILING_CTR = f"""
SELECT request_id, publisher_id, timestamp, count(click) OVER past AS past_impressions,
       coalesce(sum(click) OVER past, 0)::BIGINT AS past_clicks, avg(click) OVER past AS rolling_ctr
FROM (SELECT *, CASE WHEN publisher_id IS NOT NULL THEN actual_click END AS click FROM ({PROCESSED_LOG}))
WINDOW past AS (PARTITION BY publisher_id ORDER BY timestamp
                RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

CLASS_SPLIT = f"""
WITH requests AS (SELECT DISTINCT request_id, actual_click FROM ({PROCESSED_LOG}) WHERE actual_click IN (0, 1)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY actual_click ORDER BY md5(request_id || 'split_42'), request_id) AS place,
           count(*) OVER (PARTITION BY actual_click) AS n, 6 * n // 10 AS train_n
    FROM requests
),
counted AS (SELECT *, count(*) FILTER (place <= train_n) OVER () AS all_train FROM placed)
SELECT request_id, actual_click,
       CASE WHEN place <= train_n THEN 'train' WHEN place <= train_n + (n - train_n) // 2 THEN 'validation'
            ELSE 'test' END AS split_name,
       CASE WHEN place <= train_n THEN all_train / (2 * train_n) END AS balanced_weight,
       CASE WHEN place <= train_n THEN if(actual_click = 1, (all_train - train_n) / train_n, 1) END AS boost_weight
FROM counted
"""

HOLDOUTS = f"""
WITH auctions AS (SELECT request_id, timestamp, publisher_id, actual_click FROM ({PROCESSED_LOG}))
SELECT 'replay' AS sample_name, * FROM auctions WHERE {hash_fraction("request_id || '42'")} < 0.2
UNION ALL
SELECT 'experiment', * FROM auctions WHERE {hash_fraction("request_id || '123'")} < 0.3
"""

TIME_POSITIONS = (
    f"SELECT row_position, request_id, timestamp, period_name FROM ({PERIODS})"
)


def _frequency_lookup_sql(column: str) -> str:
    return f"greatest((SELECT count(*) FROM history WHERE history.{column} = batch.{column}), 1)::DOUBLE"


BATCH_FREQUENCIES = f"""
WITH history AS ({PROCESSED_LOG})
SELECT batch_name, request_id, {_frequency_lookup_sql("user_id")} AS user_id_freq,
       {_frequency_lookup_sql("publisher_id")} AS publisher_id_freq,
       CASE WHEN batch_name = 'history' THEN {_frequency_lookup_sql("country")} END AS country_freq
FROM (SELECT 'history' AS batch_name, * FROM history
      UNION ALL BY NAME SELECT 'served' AS batch_name, * FROM served_auctions) AS batch
"""
