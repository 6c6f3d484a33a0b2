"""DuckDB SQL for the queries in ``steps`` that do not use random sampling."""

from armslength.plans.inputs_sql import (
    ARCHIVE_METRICS,
    ARCHIVE_RESULTS,
    IS_LATE,
    NORMALIZED_ARM,
    PARSED_LOANS,
    RAW,
    TWO_ARMS,
    enrich_rows,
    parse_number,
    round_results,
    add_scores,
    deduplicate_rows,
)
from armslength.plans.preparation_sql import LATE_COHORT, LOAN_FILE_INGEST
from armslength.sources.tables import LOAN_COLUMNS


def _select_raw_columns(columns: str) -> str:
    return f"SELECT borrower_id, {columns} FROM ({add_scores(enrich_rows(RAW))})"


def _select_result_columns(columns: str) -> str:
    return f"SELECT experiment_id, {columns} FROM ({ARCHIVE_RESULTS})"


def _select_rounded_columns(columns: str) -> str:
    results_sql = f"""
        SELECT *,
            coalesce(severe_rate_treatment <= 1.05 * severe_rate_control, false) AS guardrail_passed
        FROM ({ARCHIVE_RESULTS})"""
    return f"SELECT experiment_id, {columns} FROM ({round_results(results_sql)})"


SCANNED_LOAN_FILES = LOAN_FILE_INGEST
REOPENED_RAW_TABLE = RAW
LATE_LOANS = f"SELECT {', '.join(LOAN_COLUMNS)} FROM loans WHERE {IS_LATE}"
PARSED_NUMBERS = (
    f"SELECT * EXCLUDE (loan_status, addr_state, issue_d) FROM ({PARSED_LOANS})"
)
PARSED_INTEREST_RATES = f"""
    SELECT id, int_rate, {parse_number("replace(int_rate, '%', '')")} AS "percent" FROM loans"""
STRATUM_SIZES = (
    f"SELECT fico_bucket, count(*) AS n FROM ({LATE_COHORT}) GROUP BY fico_bucket"
)

WINNING_ROWS = deduplicate_rows("raw_experiment_events")
COMPLETE_ROWS = (
    f"{RAW} WHERE borrower_id IS NOT NULL AND loan_balance + credit_score IS NOT NULL"
)
ROWS_WITH_VALID_ARM = f"{RAW} WHERE {NORMALIZED_ARM} IN ({TWO_ARMS})"

CREDIT_STRATA = _select_raw_columns("credit_score, fico_bucket")
PAYMENT_SCORES = _select_raw_columns(
    "fico_bucket, experiment_group, loan_balance, payment_score"
)
SEVERE_SCORES = _select_raw_columns(
    "fico_bucket, experiment_group, payment_made_flag, severe_score"
)
NORMALIZED_LABELS = _select_raw_columns(
    f"experiment_group, {NORMALIZED_ARM} AS normalized"
)
FILLED_RECOVERIES = _select_raw_columns(
    "recovery_amount, ifnull(recovery_amount, 0) AS filled"
)
CREDIT_TIERS = _select_raw_columns("credit_score, fico_tier")
BALANCE_TIERS = _select_raw_columns("loan_balance, balance_tier")
EFFECTIVE_RECOVERIES = _select_raw_columns(
    "payment_made_flag, recovery_amount, effective_recovery"
)
RISK_FLAGS = _select_raw_columns(
    "credit_score, debt_to_income, prior_delinquency, high_risk_flag"
)

ARM_STATS = f"""
    SELECT experiment_id, experiment_group, count(*) AS n,
        CAST(sum(payment_made_flag) AS BIGINT) AS conversions,
        CAST(sum(rolled_to_severe) AS BIGINT) AS severe_count,
        conversions / count(payment_made_flag) AS payment_rate,
        severe_count / count(rolled_to_severe) AS severe_rate,
        fsum(effective_recovery) / n AS avg_recovery, fsum(effective_recovery) AS total_recovery
    FROM ({ARCHIVE_METRICS}) GROUP BY experiment_id, experiment_group"""
PIVOTED_ARMS = _select_result_columns("""
    n_ctrl, n_trt, conv_ctrl, conv_trt,
    payment_rate_control AS rate_ctrl, payment_rate_treatment AS rate_trt,
    severe_rate_control AS severe_ctrl, severe_rate_treatment AS severe_trt,
    avg_recovery_ctrl AS avg_rec_ctrl, avg_recovery_trt AS avg_rec_trt,
    total_recovery_ctrl AS tot_rec_ctrl, total_recovery_trt AS tot_rec_trt""")
POOLED_RATES = _select_result_columns(
    """
    (conv_ctrl + conv_trt) / (n_ctrl + n_trt) AS pooled_rate,
    sqrt(pooled_rate * (1 - pooled_rate) * (n_ctrl + n_trt) / n_ctrl / n_trt) AS std_error"""
)
ABSOLUTE_LIFTS = _select_rounded_columns(
    "payment_rate_control, payment_rate_treatment, absolute_lift"
)
RELATIVE_LIFTS = _select_rounded_columns("payment_rate_control, relative_lift_pct")
Z_SCORES = _select_rounded_columns("absolute_lift, z_score")
SIGNIFICANCE_FLAGS = _select_rounded_columns("z_score, statistically_significant")
CONFIDENCE_INTERVALS = _select_rounded_columns("absolute_lift, ci_lower, ci_upper")
GUARDRAIL_CHECKS = _select_rounded_columns(
    "severe_rate_control, severe_rate_treatment, guardrail_passed"
)
RECOVERED_MONEY = _select_rounded_columns(
    "avg_recovery_ctrl, avg_recovery_trt, total_recovery_ctrl, total_recovery_trt"
)
VERDICTS = _select_rounded_columns(
    "z_score, severe_rate_control, severe_rate_treatment, verdict"
)
