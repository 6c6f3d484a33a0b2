"""DuckDB SQL for the queries in ``layers``."""

from armslength.plans.inputs_sql import (
    EVENT_COLUMNS,
    METRICS,
    RAW,
    STAGED,
    clean_rows,
    enrich_rows,
    round_results,
    compute_results,
)

RAW_TABLE_LOAD = RAW

STAGED_EVENTS = STAGED

BORROWER_METRICS = f"""
    SELECT borrower_id, experiment_group, loan_balance, credit_score, debt_to_income, annual_income,
        prior_delinquency, recovery_amount, state, cohort_date, payment_made_flag, rolled_to_severe,
        fico_tier, balance_tier, effective_recovery, high_risk_flag
    FROM ({METRICS})"""

EXPERIMENT_RESULTS = round_results(compute_results(METRICS))

LAYER_BUILD = f"""
    SELECT unnest(['raw', 'staging', 'intermediate', 'marts']) AS layer,
        unnest(['table', 'view', 'view', 'table']) AS materialization,
        unnest([(SELECT count(*) FROM raw_experiment_events), n, n, 1]) AS row_count,
        unnest([14, 14, 16, 19]) AS column_count
    FROM (SELECT count(*) AS n FROM ({STAGED}))"""

_VERSIONS = f"""
    SELECT * FROM raw_event_updates WHERE borrower_id IS NOT NULL
    UNION ALL BY NAME SELECT *, false AS withdrawn FROM ({STAGED})"""
_NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, update_id DESC"

_CURRENT = f"""
    SELECT * FROM ({_VERSIONS})
    QUALIFY row_number() OVER (PARTITION BY borrower_id {_NEWEST_FIRST}) = 1 AND NOT withdrawn"""
STAGED_UPSERT = f"SELECT {EVENT_COLUMNS} FROM ({clean_rows(_CURRENT)})"

_STATES = f"""
    SELECT *, lead(changed_at) OVER (PARTITION BY borrower_id ORDER BY changed_at NULLS FIRST)
        AS valid_to
    FROM (SELECT * FROM ({_VERSIONS})
          QUALIFY row_number() OVER (PARTITION BY borrower_id, changed_at {_NEWEST_FIRST}) = 1)"""
BORROWER_HISTORY = f"""
    SELECT {EVENT_COLUMNS},
        CAST(row_number() OVER (PARTITION BY borrower_id ORDER BY changed_at NULLS FIRST) AS INT)
            AS version_no,
        update_id, changed_at AS valid_from, valid_to
    FROM ({clean_rows(_STATES)}) WHERE NOT withdrawn"""

_BATCHES = "SELECT DISTINCT batch_no AS as_of FROM raw_event_updates"
_CURRENT_BY_BATCH = f"""
    SELECT * FROM ({_BATCHES}) JOIN ({_VERSIONS}) ON coalesce(batch_no <= as_of, true)
    QUALIFY row_number() OVER (PARTITION BY as_of, borrower_id {_NEWEST_FIRST}) = 1
        AND NOT withdrawn"""
RESULTS_AFTER_EACH_BATCH = f"""
    SELECT as_of AS batch_no, n_ctrl, n_trt, conv_ctrl, conv_trt, absolute_lift, z_score,
        coalesce(verdict, 'RUN LONGER') AS verdict
    FROM ({_BATCHES})
    LEFT JOIN ({compute_results(enrich_rows(clean_rows(_CURRENT_BY_BATCH)), "as_of")}) USING (as_of)"""
