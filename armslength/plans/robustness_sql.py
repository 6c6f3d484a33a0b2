"""DuckDB SQL for the queries in ``robustness``."""

from armslength.plans.inputs_sql import (
    ARCHIVE_METRICS,
    CONTROL_FILTER,
    NORMALIZED_ARM,
    RAW,
    STAGED,
    TREATMENT_FILTER,
    TWO_ARMS,
    clean_rows,
    enrich_rows,
    rates,
    compute_results,
    deduplicate_rows,
)
from armslength.plans.quality_sql import DEDUP_LATEST_BY_MONTH
from armslength.plans.running_sql import LINKED_BORROWER_CLUSTERS, WINDOW_OUTCOMES

_VALID_ROWS = f"({RAW} WHERE loan_balance + credit_score IS NOT NULL AND {NORMALIZED_ARM} IN ({TWO_ARMS}))"
_IN_BOTH_ARMS = f"""
    SELECT borrower_id FROM raw_experiment_events WHERE {NORMALIZED_ARM} IN ({TWO_ARMS})
    GROUP BY borrower_id HAVING count(DISTINCT {NORMALIZED_ARM}) = 2"""

CLEANING_SENSITIVITY = " UNION ALL ".join(
    f"""
    SELECT '{policy}' AS policy, n_ctrl, n_trt, absolute_lift, z_score, verdict
    FROM ({compute_results(enrich_rows(borrowers_sql))}) WHERE coalesce(n_ctrl, n_trt) > 0"""
    for policy, borrowers_sql in (
        ("standard", STAGED),
        ("calendar_order", clean_rows(DEDUP_LATEST_BY_MONTH)),
        ("validate_first", clean_rows(deduplicate_rows(_VALID_ROWS))),
        (
            "drop_conflicts",
            f"FROM ({STAGED}) ANTI JOIN ({_IN_BOTH_ARMS}) USING (borrower_id)",
        ),
    )
)

MISSING_OUTCOME_BOUNDS = f"""
    SELECT experiment_id, avg(high - low) {CONTROL_FILTER} AS missing_ctrl,
        avg(high - low) {TREATMENT_FILTER} AS missing_trt,
        avg(low) {TREATMENT_FILTER} - avg(high) {CONTROL_FILTER} AS lowest_lift,
        avg(high) {TREATMENT_FILTER} - avg(low) {CONTROL_FILTER} AS highest_lift,
        coalesce(lowest_lift * highest_lift > 0, false) AS sign_is_certain
    FROM (
        SELECT *, coalesce(payment_made_flag, 0) AS low, coalesce(payment_made_flag, 1) AS high
        FROM ({ARCHIVE_METRICS}))
    GROUP BY experiment_id"""

# 0.8416... is the 80th percentile of the standard normal distribution (80% power).
SAMPLE_SIZE_PLAN = f"""
    SELECT experiment_id, n0 + n1 AS n, (x0 + x1) / n AS pooled_rate,
        (1.96 + 0.8416212335729144) * sqrt(pooled_rate * (1 - pooled_rate) * n / n0 / n1)
            AS detectable_lift,
        CAST(ceil(n * pow(detectable_lift / 0.02, 2)) AS BIGINT) AS borrowers_needed,
        greatest(borrowers_needed - n, 0) AS borrowers_lacking
    FROM ({rates(ARCHIVE_METRICS, "experiment_id")}) WHERE x0 + x1 BETWEEN 1 AND n0 + n1 - 1"""

HOUSEHOLD_ROBUST_LIFT = f"""
    WITH outcomes AS ({WINDOW_OUTCOMES}),
    households AS (
        SELECT experiment_id, d, v,
            sum(if(experiment_group = 'treatment', (payment_made_flag * n1 - x1) * n0 * n0,
                   (x0 - payment_made_flag * n0) * n1 * n1)) / pow(n0 * n1, 2) AS residual
        FROM outcomes JOIN ({rates("FROM outcomes", "experiment_id")}) USING (experiment_id)
        LEFT JOIN ({LINKED_BORROWER_CLUSTERS}) USING (borrower_id)
        WHERE d IS NOT NULL GROUP BY experiment_id, d, v, n0, n1, coalesce(cluster_id, borrower_id))
    SELECT experiment_id, count(*) AS n_households, d AS lift, sqrt(v) AS naive_std_error,
        sqrt(sum(residual * residual)) AS robust_std_error,
        d / nullif(robust_std_error, 0) AS z_score,
        if(abs(z_score) > 1.96, 'YES', 'NO') AS statistically_significant
    FROM households GROUP BY experiment_id, d, v"""
