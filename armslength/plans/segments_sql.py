"""DuckDB SQL for the non-iterative queries in ``segments``."""

from armslength.plans.inputs_sql import (
    ARCHIVE_METRICS,
    COHORT_MONTH,
    CONTROL_FILTER,
    METRICS,
    STAGED,
    TREATMENT_FILTER,
    two_sided_p_value,
    rates,
    compute_results,
)


def _unpivot_segments(metrics_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT *, unnest(['fico_tier', 'balance_tier', 'high_risk_flag', 'state']) AS dimension,
            unnest([fico_tier, balance_tier, CAST(high_risk_flag AS VARCHAR), state]) AS segment
        FROM ({metrics_sql}))
    WHERE segment IS NOT NULL"""


SEGMENT_SCAN = f"""
    WITH tests AS (
        SELECT experiment_id, dimension, segment, n_ctrl, n_trt, absolute_lift, z_score,
            {two_sided_p_value("z_score")} AS p_value
        FROM ({compute_results(_unpivot_segments(ARCHIVE_METRICS), "experiment_id, dimension, segment")})
        WHERE z_score IS NOT NULL),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY experiment_id) AS m,
            row_number() OVER (PARTITION BY experiment_id ORDER BY p_value) AS place
        FROM tests)
    SELECT *, q_value <= 0.05 AS discovery FROM (
        SELECT * EXCLUDE (m, place),
            least(1, min(p_value * m / place) OVER (PARTITION BY experiment_id ORDER BY place DESC))
                AS q_value
        FROM ranked)"""

SEGMENT_HETEROGENEITY = f"""
    WITH usable AS (
        SELECT * FROM ({rates(_unpivot_segments(METRICS), "dimension, segment")}) WHERE v > 0),
    pooled AS (
        SELECT dimension, sum(d / v) / sum(1 / v) AS pooled_lift FROM usable
        GROUP BY dimension HAVING count(*) > 1)
    SELECT dimension, count(segment) AS n_segments, pooled_lift,
        sum(pow(d - pooled_lift, 2) / v) AS q_statistic,
        if(q_statistic <= n_segments - 1, 0, 1 - (n_segments - 1) / q_statistic) AS i_squared
    FROM (SELECT unnest(['fico_tier', 'balance_tier', 'high_risk_flag', 'state']) AS dimension)
    LEFT JOIN usable USING (dimension) LEFT JOIN pooled USING (dimension)
    GROUP BY dimension, pooled_lift"""

STRATIFIED_LIFT = f"""
    SELECT experiment_id, CAST(sum(n0 + n1) AS BIGINT) AS n, sum(w * d) AS lift,
        sqrt(sum(w * w * v)) AS std_error,
        lift - 1.96 * std_error AS ci_lower, lift + 1.96 * std_error AS ci_upper,
        sum(x1 * (n0 - x0) / (n0 + n1)) / nullif(sum(x0 * (n1 - x1) / (n0 + n1)), 0) AS odds_ratio
    FROM (
        SELECT *, (n0 + n1) / sum(n0 + n1) OVER (PARTITION BY experiment_id) AS w
        FROM ({rates(ARCHIVE_METRICS, "experiment_id, fico_tier")}) WHERE n0 > 0 AND n1 > 0)
    GROUP BY experiment_id"""


def _trailing_window_results(lookback_months: int) -> str:
    window_sql = f"""
    SELECT * FROM months JOIN dated
        ON date_diff('month', cohort_month, as_of) BETWEEN 0 AND {lookback_months}"""
    return compute_results(window_sql, "as_of")


VINTAGE_CUMULATIVE_LIFT = f"""
    WITH dated AS (SELECT *, {COHORT_MONTH} AS cohort_month FROM ({METRICS})),
    months AS (SELECT DISTINCT cohort_month AS as_of FROM dated)
    SELECT as_of AS cohort_month, coalesce(own.n_ctrl, 0) + coalesce(own.n_trt, 0) AS n_month,
        coalesce(ever.n_ctrl, 0) + coalesce(ever.n_trt, 0) AS n_cumulative,
        own.absolute_lift AS lift_month, past_year.absolute_lift AS lift_trailing,
        ever.absolute_lift AS lift_cumulative, ever.z_score AS z_cumulative
    FROM ({_trailing_window_results(0)}) AS own
    JOIN ({_trailing_window_results(11)}) AS past_year USING (as_of)
    JOIN ({_trailing_window_results(12 * 9999)}) AS ever USING (as_of)"""

TARGETING_GAIN_CURVE = f"WITH staged AS ({STAGED})" + " UNION ALL ".join(f"""
    SELECT '{column}' AS ranked_by, CAST(t AS INTEGER) AS tenths, min({column}) AS cutoff,
        count(*) {CONTROL_FILTER} AS n_ctrl, count(*) {TREATMENT_FILTER} AS n_trt,
        avg(payment_made_flag) {TREATMENT_FILTER} - avg(payment_made_flag) {CONTROL_FILTER} AS lift,
        lift * count(place) AS extra_payers
    FROM range(1, 11) AS steps(t) LEFT JOIN (
        SELECT *, row_number() OVER (ORDER BY {column} DESC, borrower_id) AS place, count(*) OVER () AS n
        FROM staged WHERE {column} + payment_made_flag IS NOT NULL) ON place <= (t * n + 9) // 10
    GROUP BY t""" for column in ("credit_score", "debt_to_income", "loan_balance"))

CHARGE_OFF_FOLLOWUP = f"""
    SELECT fico_tier, experiment_group, count(*) AS n, count(*) FILTER (found) AS n_found,
        count(*) FILTER (lost) AS n_charged_off,
        n_charged_off / nullif(n_found, 0) AS charge_off_rate,
        coalesce(sum(loan_balance) FILTER (lost), 0) AS charged_off_balance
    FROM (
        SELECT *, borrower_id IN (SELECT id FROM loans) AS found,
            borrower_id IN (SELECT id FROM loans WHERE loans.loan_status = 'Charged Off') AS lost
        FROM ({METRICS}))
    GROUP BY fico_tier, experiment_group"""
