"""DuckDB SQL for the queries in ``portfolio`` that have a closed form."""

from armslength.plans.inputs_sql import (
    ARCHIVE_RESULTS,
    ARCHIVE_DEDUPLICATED,
    METRICS,
    TWO_ARMS,
    clean_rows,
    enrich_rows,
    two_sided_p_value,
    compute_results,
)

RESULTS_BY_EXPERIMENT = ARCHIVE_RESULTS

_ALL_RESULTS = f"""
    SELECT 'main' AS experiment, * FROM ({compute_results(METRICS)})
    UNION ALL BY NAME
    SELECT CAST(experiment_id AS VARCHAR) AS experiment, * FROM ({ARCHIVE_RESULTS})"""

P_VALUE = f"""
    SELECT experiment, z_score, {two_sided_p_value("z_score")} AS p_value FROM ({_ALL_RESULTS})"""

GUARDRAIL_DELTA = f"""
    SELECT experiment, severe_rate_control, severe_rate_treatment,
        severe_rate_treatment - severe_rate_control AS severe_delta,
        coalesce(severe_rate_treatment <= 1.05 * severe_rate_control, false) AS guardrail_passed
    FROM ({_ALL_RESULTS})"""

_ALL_ARMS = f"{TWO_ARMS}, 'treatment_b', 'treatment_c'"
_PAIRWISE_COMPARISON_ROWS = """
    SELECT * REPLACE (if(experiment_group = 'control', 'control', 'treatment') AS experiment_group)
    FROM variants JOIN borrowers USING (experiment_id)
    WHERE experiment_group IN ('control', variant)"""
MULTI_ARM_COMPARISON = f"""
    WITH borrowers AS ({enrich_rows(clean_rows(ARCHIVE_DEDUPLICATED, _ALL_ARMS))}),
    variants AS (
        SELECT experiment_id, experiment_group AS variant,
            CAST([1.96, 2.2414, 2.394][count(*) OVER (PARTITION BY experiment_id)] AS DOUBLE)
                AS critical_z
        FROM borrowers WHERE experiment_group <> 'control' GROUP BY experiment_id, experiment_group)
    SELECT experiment_id, variant, n_ctrl, n_trt, absolute_lift, z_score, critical_z, verdict,
        verdict = 'SHIP IT' AND row_number() OVER (
            PARTITION BY experiment_id, verdict ORDER BY absolute_lift DESC, variant) = 1 AS winner
    FROM ({compute_results(_PAIRWISE_COMPARISON_ROWS, "experiment_id, variant, critical_z", "critical_z")})"""
