"""DuckDB reference SQL for the drift queries."""

from bidloom.operators.drift import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from bidloom.queries.inputs_sql import PERIODS, PROCESSED_LOG

# Each row is tagged with a comparison label and whether it belongs to the reference or current period.
_PERIOD_COMPARISON = f"SELECT 0 AS comparison, period_name = 'reference' AS is_reference, * FROM ({PERIODS})"
_DAILY_COMPARISONS = f"""
WITH dated AS (
    SELECT *, timestamp::DATE AS event_date, event_date < min(event_date) OVER () + 7 AS is_reference
    FROM ({PROCESSED_LOG})
)
SELECT * FROM (SELECT DISTINCT event_date AS comparison FROM dated WHERE NOT is_reference)
JOIN dated ON is_reference OR event_date = comparison
"""

_PSI = """
sum((greatest(c, 1e-4) - greatest(r, 1e-4)) * ln(greatest(c, 1e-4) / greatest(r, 1e-4))) FILTER (r + c IS NOT NULL)
"""


def _value_shares_sql(
    comparisons_sql: str, columns: tuple[str, ...], data_type: str
) -> str:
    """Build SQL for per-value counts and reference (r) and current (c) shares. Nulls are kept with counts of 0."""
    casts = ", ".join(f"{name}::{data_type} AS {name}" for name in columns)
    return f"""
    SELECT comparison, column_name, x,
           count(x) FILTER (is_reference) AS r_rows, count(x) FILTER (NOT is_reference) AS c_rows,
           (sum(r_rows) OVER whole)::BIGINT AS reference_n, (sum(c_rows) OVER whole)::BIGINT AS current_n,
           r_rows / nullif(reference_n, 0) AS r, c_rows / nullif(current_n, 0) AS c
    FROM (SELECT comparison, is_reference, {casts} FROM ({comparisons_sql}))
    UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(columns)}))
    GROUP BY comparison, column_name, x WINDOW whole AS (PARTITION BY comparison, column_name)
    """


def _numeric_distances_sql(comparisons_sql: str) -> str:
    return f"""
    WITH steps AS (
        SELECT *, sum(r_rows) OVER rising AS r_upto, lead(x) OVER rising - x AS width,
               abs(r_upto / nullif(reference_n, 0) - sum(c_rows) OVER rising / nullif(current_n, 0)) AS gap,
               sum(r * x) OVER (PARTITION BY comparison, column_name) AS reference_mean
        FROM ({_value_shares_sql(comparisons_sql, NUMERIC_COLUMNS, "DOUBLE")})
        WINDOW rising AS (PARTITION BY comparison, column_name ORDER BY x NULLS LAST)
    ),
    distances AS (
        SELECT comparison, column_name, reference_n, current_n, max(gap) AS ks_stat,
               sum(gap * coalesce(width, 0)) AS wasserstein, sqrt(sum(r * (x - reference_mean) ** 2)) AS deviation,
               [{", ".join(f"min(x) FILTER (r_upto >= ceil({decile} * reference_n / 10))" for decile in range(1, 10))}] AS edges
        FROM steps GROUP BY comparison, column_name, reference_n, current_n
    ),
    bins AS (
        SELECT comparison, column_name, len([edge FOR edge IN edges IF edge < x]) AS bin, sum(r) AS r, sum(c) AS c
        FROM steps JOIN distances USING (comparison, column_name) GROUP BY 1, 2, 3
    )
    SELECT * FROM distances
    JOIN (SELECT comparison, column_name, {_PSI} AS psi FROM bins GROUP BY 1, 2) USING (comparison, column_name)
    """


def _categorical_distances_sql(comparisons_sql: str, columns: tuple[str, ...]) -> str:
    return f"""
    SELECT comparison, column_name, reference_n, current_n,
           sqrt(abs(sum(r * ln(if(r > 0, 2 * r / (r + c), 1))
                        + c * ln(if(c > 0, 2 * c / (r + c), 1))) / 2)) AS js_distance,
           {_PSI} AS psi, count(x) FILTER (r_rows = 0) AS new_values, count(x) FILTER (c_rows = 0) AS vanished_values
    FROM ({_value_shares_sql(comparisons_sql, columns, "VARCHAR")}) GROUP BY comparison, column_name, reference_n, current_n
    """


def _drift_scores_sql(comparisons_sql: str) -> str:
    return f"""
    SELECT *, coalesce(drift_score >= 0.1, false) AS drifted FROM (
        SELECT comparison, column_name, current_n, 'wasserstein' AS drift_method,
               wasserstein / greatest(deviation, 0.001) AS drift_score
        FROM ({_numeric_distances_sql(comparisons_sql)})
        UNION ALL
        SELECT comparison, column_name, current_n, 'jensen_shannon', js_distance
        FROM ({_categorical_distances_sql(comparisons_sql, CATEGORICAL_COLUMNS)})
    )
    """


NUMERIC_DISTANCES = f"""
SELECT column_name, reference_n, current_n, ks_stat, wasserstein, psi FROM ({_numeric_distances_sql(_PERIOD_COMPARISON)})
"""

CATEGORICAL_DISTANCES = f"SELECT * EXCLUDE (comparison) FROM ({_categorical_distances_sql(_PERIOD_COMPARISON, TEXT_COLUMNS)})"

DRIFT_REPORT = f"""
SELECT column_name, drift_method, drift_score, drifted, avg(drifted::INT) OVER () AS drift_share,
       drift_share >= 0.5 AS dataset_drift
FROM ({_drift_scores_sql(_PERIOD_COMPARISON)})
"""

DRIFT_BY_DAY = f"""
SELECT comparison AS event_date, column_name, current_n, drift_score, drifted FROM ({_drift_scores_sql(_DAILY_COMPARISONS)})
"""
