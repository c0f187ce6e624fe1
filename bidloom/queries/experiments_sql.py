"""DuckDB reference SQL for the experiment queries. P-values are computed by numerically integrating the densities."""

from bidloom.queries.bidding_sql import (
    BIDDER_SETTINGS,
    CONFIGURED_BID,
    SERVED_WITH_BIDS,
)
from bidloom.queries.inputs_sql import EXPERIMENT_LOG, hash_fraction, nan_to_null_sql
from bidloom.queries.supply_sql import SERVED_WITH_QUALITY

_IN_CONTROL = "FILTER (variant = 'Control')"
_IN_TREATMENT = "FILTER (variant = 'Treatment')"
_VARIANT = f"CASE WHEN hash_fraction < {nan_to_null_sql('split_ratio')} THEN 'Treatment' ELSE 'Control' END AS variant"

_NORMAL_DENSITY = "exp(-x * x / 2) / sqrt(2 * pi())"
_STUDENT_T_DENSITY = """
exp(lgamma((dof + 1) / 2) - lgamma(dof / 2) - (dof + 1) / 2 * ln(1 + x * x / dof)) / sqrt(dof * pi())
"""


def _two_sided_p_value_sql(statistic: str, density: str) -> str:
    """Build SQL for twice the upper-tail integral of a density in x, substituting x = |statistic| + e^u."""
    grid_sql = f"SELECT exp(step / 20) AS beyond, abs({statistic}) + beyond AS x FROM range(-800, 801) steps(step)"
    return f"(SELECT least(2 * sum({density} * beyond) / 20, 1) FROM ({grid_sql}))"


def _arm_stats_sql(source_sql: str, metrics: dict[str, str], default_mean: str) -> str:
    """Build SQL for each arm's sample size, mean and variance of the mean, per experiment and metric."""
    return " UNION ALL ".join(f"""
        SELECT experiment_id, '{name}' AS metric,
               count(*) {_IN_CONTROL} AS control_n, count(*) {_IN_TREATMENT} AS treatment_n,
               coalesce(avg({expr}) {_IN_CONTROL}, {default_mean}) AS control_mean,
               coalesce(avg({expr}) {_IN_TREATMENT}, {default_mean}) AS treatment_mean,
               treatment_mean - control_mean AS absolute_diff,
               if(control_mean = 0, 0, 100 * absolute_diff / control_mean) AS relative_lift_pct,
               avg({expr}) FILTER (variant IN ('Control', 'Treatment')) AS pooled,
               var_samp({expr}) {_IN_CONTROL} / control_n AS control_noise,
               var_samp({expr}) {_IN_TREATMENT} / treatment_n AS treatment_noise
        FROM experiments LEFT JOIN ({source_sql}) USING (experiment_id) GROUP BY experiment_id
        """ for name, expr in metrics.items())


def _z_tests_sql(source_sql: str, success_conditions: dict[str, str]) -> str:
    indicators = {
        name: f"if({condition}, 1, 0)" for name, condition in success_conditions.items()
    }
    return f"""
    WITH arms AS (
        SELECT *, CASE WHEN least(control_n, treatment_n) > 0 AND pooled NOT IN (0, 1)
                  THEN absolute_diff / sqrt(pooled * (1 - pooled) * (1 / control_n + 1 / treatment_n)) END AS z_stat
        FROM ({_arm_stats_sql(source_sql, indicators, "0")})
    ),
    tested AS (SELECT *, if(z_stat IS NULL, 1, {_two_sided_p_value_sql("z_stat", _NORMAL_DENSITY)}) AS p_value FROM arms)
    SELECT experiment_id, metric, if(least(control_n, treatment_n) > 0, 'Proportions Z-Test', 'None') AS test_type,
           control_n, treatment_n, control_mean, treatment_mean, absolute_diff, relative_lift_pct, z_stat, p_value,
           p_value < 0.05 AS significant
    FROM tested
    """


def _welch_tests_sql(source_sql: str, metrics: dict[str, str]) -> str:
    return f"""
    WITH arms AS (
        SELECT *, nullif(control_noise + treatment_noise, 0) AS noise, absolute_diff / sqrt(noise) AS t_stat,
               noise ** 2 / (control_noise ** 2 / (control_n - 1) + treatment_noise ** 2 / (treatment_n - 1)) AS dof
        FROM ({_arm_stats_sql(source_sql, metrics, "NULL")})
    ),
    tested AS (
        SELECT *, CASE WHEN least(control_n, treatment_n) < 2 THEN 1
                       WHEN noise IS NOT NULL THEN {_two_sided_p_value_sql("t_stat", _STUDENT_T_DENSITY)}
                       WHEN absolute_diff <> 0 THEN 0 END AS p_value
        FROM arms
    )
    SELECT experiment_id, metric, if(least(control_n, treatment_n) > 1, 'Welch T-Test', 'None') AS test_type,
           control_n, treatment_n, control_mean, treatment_mean, absolute_diff, relative_lift_pct, t_stat, dof, p_value,
           coalesce(p_value < 0.05, false) AS significant
    FROM tested
    """


ASSIGNMENTS = f"""
WITH units AS (
    SELECT false AS is_user, request_id AS unit_id FROM auction_log
    UNION SELECT true, coalesce(user_id, 'nan') FROM auction_log
)
SELECT experiment_id, unit_id, {hash_fraction("unit_id || salt")} AS hash_fraction, {_VARIANT}
FROM experiments JOIN units ON is_user = (id_col = 'user_id')
"""

OBSERVED_SPLIT = f"""
SELECT experiment_id, split_ratio, count(*) {_IN_CONTROL} AS control_n, count(*) {_IN_TREATMENT} AS treatment_n,
       count(request_id) - control_n - treatment_n AS other_n,
       treatment_n / nullif(control_n + treatment_n, 0) AS treatment_share,
       count(DISTINCT user_id) {_IN_CONTROL} + count(DISTINCT user_id) {_IN_TREATMENT}
       - count(DISTINCT user_id) FILTER (variant IN ('Control', 'Treatment')) AS users_in_both
FROM experiments LEFT JOIN experiment_log USING (experiment_id) GROUP BY experiment_id, split_ratio
"""

ARM_OUTCOMES = f"""
SELECT request_id, if(md5(request_id || 'phase8_exp') < '8', 'Treatment', 'Control') AS variant,
       if(variant = 'Treatment', value_bid, static_bid) AS final_bid,
       coalesce(final_bid >= bid_price, false) AS won_auction,
       if(won_auction, bid_price + 0.01, 0) AS sim_cost, if(won_auction, coalesce(revenue, 0) - sim_cost, 0) AS profit,
       if(won_auction, coalesce(actual_click, 0), 0) AS click_event,
       if(won_auction, coalesce(conversion, 0), 0) AS conversion_event
FROM ({SERVED_WITH_BIDS})
"""

RATE_TESTS = _z_tests_sql(
    EXPERIMENT_LOG,
    {
        "Win Rate": "won = 1",
        "Click Rate": "actual_click = 1",
        "Conversion Rate": "conversion = 1",
    },
)

AMOUNT_TESTS = _welch_tests_sql(
    EXPERIMENT_LOG,
    {
        "Profit Per Request": "coalesce(revenue, 0) - coalesce(cost, 0)",
        "Revenue Per Request": "coalesce(revenue, 0)",
    },
)

_REPLAYED_RATES = _z_tests_sql(
    "FROM outcomes", {"Win Rate": "won", "Conversion Rate": "won AND conversion = 1"}
)
_REPLAYED_PROFIT = _welch_tests_sql("FROM outcomes", {"Profit Per Request": "profit"})

REPLAYED_READOUTS = f"""
WITH routed AS (
    SELECT *, if(id_col = 'user_id', coalesce(user_id, 'nan'), request_id) AS unit_id,
           {hash_fraction("unit_id || salt")} AS hash_fraction, {_VARIANT}
    FROM experiments, ({SERVED_WITH_QUALITY})
),
outcomes AS (
    SELECT experiment_id, variant, conversion, {CONFIGURED_BID} >= bid_price AS won,
           if(won, coalesce(revenue, 0) - (bid_price + 0.01), 0) AS profit
    FROM routed LEFT JOIN ({BIDDER_SETTINGS})
      ON strategy_id = if(variant = 'Treatment', treatment_strategy_id, control_strategy_id)
)
SELECT * EXCLUDE (z_stat) FROM ({_REPLAYED_RATES})
UNION ALL
SELECT * EXCLUDE (t_stat, dof) FROM ({_REPLAYED_PROFIT})
"""


def _verdict_sql(effect_col: str) -> str:
    return f"""
    CASE WHEN significant AND {effect_col} > 0 THEN 'SUCCESS'
         WHEN significant AND {effect_col} < 0 THEN 'WARNING' ELSE 'NEUTRAL' END
    """


PROFIT_VERDICTS = f"""
SELECT experiment_id, control_mean, absolute_diff, relative_lift_pct, significant,
       {_verdict_sql("absolute_diff")} AS verdict, {_verdict_sql("relative_lift_pct")} AS lift_verdict,
       verdict <> lift_verdict AS verdicts_differ
FROM ({AMOUNT_TESTS}) WHERE metric = 'Profit Per Request'
"""

_USERS = """
SELECT experiment_id, variant, user_id, max(conversion) AS converted
FROM experiment_log WHERE user_id IS NOT NULL GROUP BY ALL
"""

USER_CONVERSION = f"""
WITH tested AS (
    SELECT *, 1.96 * sqrt(control_mean * (1 - control_mean) / nullif(control_n, 0)
                          + treatment_mean * (1 - treatment_mean) / nullif(treatment_n, 0)) AS margin
    FROM ({_z_tests_sql(_USERS, {"Converted Users": "converted = 1"})})
)
SELECT experiment_id, control_n AS control_users, treatment_n AS treatment_users,
       round(control_n * control_mean)::BIGINT AS control_converted,
       round(treatment_n * treatment_mean)::BIGINT AS treatment_converted,
       control_mean AS control_rate, treatment_mean AS treatment_rate, relative_lift_pct, p_value, significant,
       absolute_diff - margin AS ci_low, absolute_diff + margin AS ci_high
FROM tested
"""

LIVE_READOUTS = f"""
SELECT * EXCLUDE (z_stat) FROM ({RATE_TESTS})
UNION ALL
SELECT * EXCLUDE (t_stat, dof) FROM ({AMOUNT_TESTS}) WHERE metric = 'Profit Per Request'
"""

SPLIT_MISMATCHES = f"""
WITH units AS (
    SELECT *, if(id_col = 'user_id', coalesce(user_id, 'nan'), request_id) AS unit_id
    FROM experiments LEFT JOIN experiment_log USING (experiment_id)
),
sizes AS (
    SELECT experiment_id, split_ratio, count(DISTINCT unit_id) {_IN_CONTROL} AS control_units,
           count(DISTINCT unit_id) {_IN_TREATMENT} AS treatment_units,
           (control_units + treatment_units) * {nan_to_null_sql("split_ratio")} AS expected,
           (treatment_units - expected) / nullif(sqrt(expected * (1 - split_ratio)), 0) AS z
    FROM units GROUP BY experiment_id, split_ratio
),
tested AS (
    SELECT *, if(z IS NULL, (treatment_units = expected)::INT, {_two_sided_p_value_sql("z", _NORMAL_DENSITY)}) AS p_value FROM sizes
)
SELECT * EXCLUDE (expected, z), coalesce(p_value < 0.001, false) AS mismatch FROM tested
"""
