"""DuckDB SQL for the queries in ``recovery`` that do not use random sampling."""

from armslength.plans.inputs_sql import (
    ARCHIVE_METRICS,
    CONTROL_FILTER,
    METRICS,
    TREATMENT_FILTER,
)

RECOVERY_MEAN_TEST = f"""
    WITH borrowers AS ({ARCHIVE_METRICS}),
    caps AS (
        SELECT experiment_id, unnest(['raw', 'capped']) AS version,
            unnest([NULL, list_sort(list(effective_recovery))[(99 * count(*) + 99) // 100]]) AS cap
        FROM borrowers GROUP BY experiment_id)
    SELECT experiment_id, version, cap, avg(y) {CONTROL_FILTER} AS mean_ctrl, avg(y) {TREATMENT_FILTER} AS mean_trt,
        mean_trt - mean_ctrl AS difference,
        sqrt(var_samp(y) {CONTROL_FILTER} / count(*) {CONTROL_FILTER}
            + var_samp(y) {TREATMENT_FILTER} / count(*) {TREATMENT_FILTER}) AS std_error,
        difference / nullif(std_error, 0) AS t_statistic,
        difference - 1.96 * std_error AS ci_lower, difference + 1.96 * std_error AS ci_upper,
        difference * count(*) {TREATMENT_FILTER} AS incremental_dollars
    FROM (
        SELECT *, if(effective_recovery > cap, cap, effective_recovery) AS y
        FROM borrowers JOIN caps USING (experiment_id))
    GROUP BY experiment_id, version, cap"""

RECOVERY_PER_BALANCE = f"""
    WITH tiers AS (
        SELECT unnest([fico_tier, 'All']) AS tier, experiment_group, effective_recovery AS y,
            loan_balance AS x
        FROM ({METRICS})),
    arms AS (
        SELECT tier, experiment_group, max(r) AS ratio,
            var_samp(y - r * x) / nullif(count(*) * pow(avg(x), 2), 0) AS v
        FROM (SELECT *, sum(y) OVER arm / nullif(sum(x) OVER arm, 0) AS r FROM tiers
              WINDOW arm AS (PARTITION BY tier, experiment_group))
        GROUP BY tier, experiment_group
        UNION ALL BY NAME SELECT 'All' AS tier)
    SELECT tier AS fico_tier, max(ratio) {CONTROL_FILTER} AS ratio_ctrl, max(ratio) {TREATMENT_FILTER} AS ratio_trt,
        ratio_trt - ratio_ctrl AS difference,
        sqrt(max(v) {CONTROL_FILTER} + max(v) {TREATMENT_FILTER}) AS std_error,
        difference / nullif(std_error, 0) AS z_score
    FROM arms GROUP BY tier"""

RECOVERY_RANK_TEST = f"""
    SELECT count(*) {CONTROL_FILTER} AS n_ctrl, count(*) {TREATMENT_FILTER} AS n_trt,
        coalesce(sum(first_rank + (ties - 1) / 2) {TREATMENT_FILTER}, 0) - n_trt * (n_trt + 1) / 2
            AS u_statistic,
        u_statistic / nullif(n_ctrl * n_trt, 0) AS win_share,
        (u_statistic - n_ctrl * n_trt / 2) / nullif(sqrt(n_ctrl * n_trt / 12 * (
            count(*) + 1 - sum(ties * ties - 1) / nullif(count(*) * (count(*) - 1), 0))), 0)
            AS z_score
    FROM (
        SELECT experiment_group, rank() OVER (ORDER BY effective_recovery) AS first_rank,
            count(*) OVER (PARTITION BY effective_recovery) AS ties
        FROM ({METRICS}))"""

RECOVERY_QUANTILE_EFFECTS = f"""
    SELECT *, value_trt - value_ctrl AS difference FROM (
        SELECT CAST(unnest(range(1, 100)) AS INTEGER) AS pct,
            unnest([ctrl[(p * len(ctrl) + 99) // 100] FOR p IN range(1, 100)]) AS value_ctrl,
            unnest([trt[(p * len(trt) + 99) // 100] FOR p IN range(1, 100)]) AS value_trt
        FROM (
            SELECT list_sort(list(effective_recovery) {CONTROL_FILTER}) AS ctrl,
                list_sort(list(effective_recovery) {TREATMENT_FILTER}) AS trt
            FROM ({METRICS})))"""
