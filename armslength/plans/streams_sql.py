"""DuckDB SQL for the output of the queries in ``streams`` after all input is processed."""

from armslength.plans.inputs_sql import (
    COUNTED_PAYMENTS,
    NORMALIZED_ARM,
    STAGED,
    TWO_ARMS,
    enrich_rows,
    round_results,
    compute_results,
)
from armslength.plans.layers_sql import STAGED_UPSERT

STREAM_STAGED_EVENTS = STAGED

STREAM_EXPERIMENT_RESULTS = round_results(compute_results(enrich_rows(STAGED_UPSERT)))

STREAM_DEFECT_MONITOR = f"""
    SELECT change_date, count(*) AS n_updates, count(*) FILTER (missing) AS n_missing_field,
        count(*) FILTER (mislabelled) AS n_bad_label,
        count(*) FILTER (missing OR mislabelled) AS n_invalid, n_invalid > n_updates / 20 AS alert
    FROM (
        SELECT DISTINCT update_id, CAST(changed_at AS DATE) AS change_date,
            borrower_id IS NULL OR loan_balance + credit_score IS NULL AS missing,
            coalesce({NORMALIZED_ARM}, '') NOT IN ({TWO_ARMS}) AS mislabelled
        FROM raw_event_updates)
    GROUP BY change_date"""

STREAM_FIRST_PAYMENT = f"""
    SELECT experiment_id, borrower_id, experiment_group, assigned_at, payment_id, paid_at, amount
    FROM ({COUNTED_PAYMENTS})
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, borrower_id ORDER BY paid_at, payment_id) = 1"""

STREAM_DAILY_RECOVERY = f"""
    SELECT experiment_id, experiment_group, CAST(paid_at AS DATE) AS paid_date,
        count(*) AS n_payments,
        count(*) FILTER (posted_at > paid_at + INTERVAL 24 HOUR) AS n_posted_late,
        sum(amount) AS recovered
    FROM ({COUNTED_PAYMENTS}) GROUP BY ALL"""

STREAM_SEVERE_ALERTS = """
    WITH readings AS (
        SELECT borrower_id, snapshot_date, max(days_past_due) AS late FROM arrears_snapshots
        GROUP BY borrower_id, snapshot_date),
    severe AS (
        SELECT borrower_id, min(snapshot_date) AS first_severe_date FROM readings WHERE late >= 60
        GROUP BY borrower_id)
    SELECT borrower_id, first_severe_date, max(late) AS peak_days,
        min(snapshot_date) FILTER (late < 16 AND snapshot_date > first_severe_date) AS cured_date
    FROM severe JOIN readings USING (borrower_id) GROUP BY borrower_id, first_severe_date"""
