"""DuckDB reference SQL for the model evaluation queries."""

from bidloom.queries.inputs_sql import SERVED_AUCTIONS, round_half_even_sql

_VALID_PREDICTIONS = f"""
SELECT model, publisher_id, timestamp::DATE AS event_date, actual_click AS y, served_ctr AS p
FROM ({SERVED_AUCTIONS}) WHERE actual_click IN (0, 1) AND served_ctr BETWEEN 0 AND 1
"""


def _metrics_sql(group_cols: str) -> str:
    """Build SQL for model metrics. AUC uses Mann-Whitney mid-ranks; average precision is averaged over clicks."""
    return f"""
    WITH ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(y) OVER (PARTITION BY {group_cols} ORDER BY p DESC) AS precision_here,
               least(greatest(p, pow(2, -52)), 1 - pow(2, -52)) AS held
        FROM ({_VALID_PREDICTIONS}) WINDOW rising AS (PARTITION BY {group_cols} ORDER BY p)
    )
    SELECT {group_cols}, count(*) AS cases, sum(y)::BIGINT AS clicks, avg(p) AS mean_predicted,
           (sum(y * mid_rank) - clicks * (clicks + 1) / 2) / nullif(clicks * (cases - clicks), 0) AS auc_roc,
           -avg(ln(if(y = 1, held, 1 - held))) AS log_loss, avg(precision_here) FILTER (y = 1) AS avg_precision
    FROM ranked GROUP BY {group_cols}
    """


MODEL_METRICS = f"SELECT * EXCLUDE (mean_predicted) FROM ({_metrics_sql('model')})"

PUBLISHER_AUC = f"""
SELECT model, publisher_id, cases, clicks, auc_roc
FROM ({_metrics_sql("model, publisher_id")}) WHERE publisher_id IS NOT NULL
"""

DAILY_METRICS = f"""
WITH daily AS ({_metrics_sql("model, event_date")})
SELECT today.*, {round_half_even_sql("today.auc_roc - yesterday.auc_roc", 9)} AS auc_change
FROM daily today LEFT JOIN daily yesterday
  ON today.model = yesterday.model AND today.event_date = yesterday.event_date + 1
"""

PRECISION_RECALL = f"""
SELECT DISTINCT model, p AS threshold, (sum(y) OVER falling)::BIGINT AS true_positives,
       (sum(1 - y) OVER falling)::BIGINT AS false_positives,
       true_positives / (true_positives + false_positives) AS precision,
       true_positives / nullif(sum(y) OVER (PARTITION BY model), 0) AS recall
FROM ({_VALID_PREDICTIONS}) WINDOW falling AS (PARTITION BY model ORDER BY p DESC)
"""

CALIBRATION = f"""
SELECT model, len([edge FOR edge IN range(1, 10) IF edge / 10 < p])::INT AS bin, count(*) AS cases,
       avg(p) AS mean_predicted, avg(y) AS fraction_positive
FROM ({_VALID_PREDICTIONS}) GROUP BY 1, 2
"""

CLASS_REPORT = f"""
WITH per_class AS (SELECT model, y, (p >= 0.5)::INT AS guess, unnest([0, 1]) AS class FROM ({_VALID_PREDICTIONS})),
classes AS (
    SELECT model, class::VARCHAR AS label, coalesce(avg((y = class)::INT) FILTER (guess = class), 0) AS precision,
           coalesce(avg((guess = class)::INT) FILTER (y = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (y = class) AS support, avg((y = guess)::INT) AS accuracy
    FROM per_class GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
"""
