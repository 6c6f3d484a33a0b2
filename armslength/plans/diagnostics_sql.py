"""DuckDB SQL for the queries in ``diagnostics`` that do not use random sampling."""

from armslength.plans.inputs_sql import (
    ARCHIVE_METRICS,
    CONTROL_FILTER,
    NORMALIZED_ARM,
    STAGED,
    TREATMENT_FILTER,
)

SAMPLE_RATIO_CHECK = f"""
    SELECT * EXCLUDE (n), n_ctrl / n AS observed_share,
        pow(n_ctrl - n * control_share, 2) / (n * control_share * (1 - control_share))
            AS chi_square,
        chi_square > 10.828 AS mismatch
    FROM (
        SELECT experiment_id, count(*) {CONTROL_FILTER} AS n_ctrl, count(*) {TREATMENT_FILTER} AS n_trt,
            control_share, count(*) AS n
        FROM ({ARCHIVE_METRICS}) JOIN experiments USING (experiment_id)
        GROUP BY experiment_id, control_share)"""

_COVARIATES = (
    "loan_balance int_rate debt_to_income credit_score annual_income prior_delinquency"
)
COVARIATE_BALANCE = f"WITH staged AS ({STAGED})" + " UNION ALL ".join(f"""
    SELECT '{x}' AS covariate, count(*) {CONTROL_FILTER} AS n_ctrl, count(*) {TREATMENT_FILTER} AS n_trt,
        avg({x}) {CONTROL_FILTER} AS mean_ctrl, avg({x}) {TREATMENT_FILTER} AS mean_trt,
        (mean_trt - mean_ctrl)
            / nullif(sqrt((var_samp({x}) {CONTROL_FILTER} + var_samp({x}) {TREATMENT_FILTER}) / 2), 0)
            AS std_difference,
        max(abs(distance)) AS ks_distance
    FROM (
        SELECT *, sum(t) OVER (ORDER BY {x}) / nullif(sum(t) OVER (), 0)
            - sum(1 - t) OVER (ORDER BY {x}) / nullif(sum(1 - t) OVER (), 0) AS distance
        FROM (SELECT *, if(experiment_group = 'treatment', 1, 0) AS t FROM staged)
        WHERE {x} IS NOT NULL)""" for x in _COVARIATES.split())

ARM_CONFLICTS = f"""
    SELECT experiment_id, borrower_id, control_rows, treatment_rows, experiment_group AS staged_arm
    FROM (
        SELECT experiment_id, borrower_id, count(*) FILTER ({NORMALIZED_ARM} = 'control') AS control_rows,
            count(*) FILTER ({NORMALIZED_ARM} = 'treatment') AS treatment_rows
        FROM archived_events WHERE borrower_id IS NOT NULL GROUP BY experiment_id, borrower_id)
    LEFT JOIN ({ARCHIVE_METRICS}) USING (experiment_id, borrower_id)
    WHERE least(control_rows, treatment_rows) > 0"""

EXPERIMENT_OVERLAP = f"""
    WITH seats AS (
        SELECT experiment_id, borrower_id, experiment_group[1] AS arm FROM ({ARCHIVE_METRICS}))
    SELECT *,
        n_shared * pow(cc * tt - ct * tc, 2)
            / nullif(CAST(cc + ct AS DOUBLE) * (tc + tt) * (cc + tc) * (ct + tt), 0) AS chi_square,
        coalesce(chi_square > 10.828, false) AS entangled
    FROM (
        SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b,
            count(*) AS n_shared,
            count(*) FILTER (a.arm || b.arm = 'cc') AS cc,
            count(*) FILTER (a.arm || b.arm = 'ct') AS ct,
            count(*) FILTER (a.arm || b.arm = 'tc') AS tc,
            count(*) FILTER (a.arm || b.arm = 'tt') AS tt
        FROM seats AS a JOIN seats AS b USING (borrower_id)
        WHERE a.experiment_id < b.experiment_id GROUP BY experiment_a, experiment_b)"""
