"""DuckDB SQL for the queries in ``reports``."""

from armslength.plans.inputs_sql import (
    METRICS,
    round_half_up,
    round_results,
    compute_results,
)
from armslength.plans.layers_sql import EXPERIMENT_RESULTS

ARM_SUMMARY = f"""
    SELECT unnest(['CONTROL', 'TREATMENT']) AS group_name, unnest([n_ctrl, n_trt]) AS sample_size,
        unnest([payment_rate_control, payment_rate_treatment]) AS payment_rate,
        unnest([severe_rate_control, severe_rate_treatment]) AS severe_delinquency_rate,
        unnest([avg_recovery_ctrl, avg_recovery_trt]) AS avg_recovery_dollars
    FROM ({EXPERIMENT_RESULTS})"""

EVIDENCE_REPORT = f"""
    SELECT absolute_lift, relative_lift_pct, z_score, statistically_significant, ci_lower, ci_upper,
        verdict
    FROM ({EXPERIMENT_RESULTS})"""

ECONOMIC_IMPACT = f"""
    SELECT total_recovery_trt - total_recovery_ctrl AS incremental_dollars_recovered,
        avg_recovery_trt - avg_recovery_ctrl AS avg_incremental_recovery_per_borrower
    FROM ({EXPERIMENT_RESULTS})"""

SEGMENT_BREAKDOWN = f"""
    SELECT fico_tier, experiment_group, count(*) AS n,
        {round_half_up("sum(payment_made_flag) / count(payment_made_flag)", 4)} AS payment_rate,
        {round_half_up("sum(rolled_to_severe) / count(rolled_to_severe)", 4)} AS severe_rate
    FROM ({METRICS}) GROUP BY fico_tier, experiment_group ORDER BY fico_tier, experiment_group"""

SEGMENT_LIFT = f"""
    SELECT fico_tier, n_ctrl, n_trt, payment_rate_control, payment_rate_treatment, absolute_lift
    FROM ({round_results(compute_results(METRICS, "fico_tier"))})"""

DASHBOARD_EXTRACT = f"""
    SELECT experiment_group, coalesce(m.fico_tier, 'All') AS fico_tier,
        coalesce(m.balance_tier, 'All') AS balance_tier,
        coalesce(CAST(high_risk_flag AS VARCHAR), 'All') AS high_risk, count(*) AS n,
        count(*) FILTER (payment_made_flag = 1) AS conversions,
        count(*) FILTER (rolled_to_severe = 1) AS severe_count,
        avg(payment_made_flag) AS payment_rate, avg(rolled_to_severe) AS severe_rate,
        avg(effective_recovery) AS avg_recovery, sum(effective_recovery) AS total_recovery
    FROM ({METRICS}) AS m
    GROUP BY experiment_group, CUBE (m.fico_tier, m.balance_tier, high_risk_flag)"""
