"""Verify that every query expressible in plain SQL matches its reference SQL exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from armslength.plans import (
    diagnostics_sql,
    layers_sql,
    models_sql,
    portfolio_sql,
    preparation_sql,
    quality_sql,
    recovery_sql,
    reports_sql,
    robustness_sql,
    running_sql,
    segments_sql,
    steps_sql,
    streams_sql,
)
from armslength.plans.index import QUERIES
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    "loan_file_ingest": preparation_sql.LOAN_FILE_INGEST,
    "stage_counts": preparation_sql.STAGE_COUNTS,
    "late_cohort": preparation_sql.LATE_COHORT,
    "outcome_scorecards": preparation_sql.OUTCOME_SCORECARDS,
    "raw_table_load": layers_sql.RAW_TABLE_LOAD,
    "staged_events": layers_sql.STAGED_EVENTS,
    "borrower_metrics": layers_sql.BORROWER_METRICS,
    "experiment_results": layers_sql.EXPERIMENT_RESULTS,
    "layer_build": layers_sql.LAYER_BUILD,
    "staged_upsert": layers_sql.STAGED_UPSERT,
    "results_after_each_batch": layers_sql.RESULTS_AFTER_EACH_BATCH,
    "borrower_history": layers_sql.BORROWER_HISTORY,
    "arm_summary": reports_sql.ARM_SUMMARY,
    "evidence_report": reports_sql.EVIDENCE_REPORT,
    "economic_impact": reports_sql.ECONOMIC_IMPACT,
    "segment_breakdown": reports_sql.SEGMENT_BREAKDOWN,
    "segment_lift": reports_sql.SEGMENT_LIFT,
    "dashboard_extract": reports_sql.DASHBOARD_EXTRACT,
    "data_tests": quality_sql.DATA_TESTS,
    "check_unique": quality_sql.CHECK_UNIQUE,
    "check_not_null": quality_sql.CHECK_NOT_NULL,
    "check_accepted_values": quality_sql.CHECK_ACCEPTED_VALUES,
    "defect_profile": quality_sql.DEFECT_PROFILE,
    "coercion_audit": quality_sql.COERCION_AUDIT,
    "staging_quarantine": quality_sql.STAGING_QUARANTINE,
    "dedup_latest_by_month": quality_sql.DEDUP_LATEST_BY_MONTH,
    "sample_ratio_check": diagnostics_sql.SAMPLE_RATIO_CHECK,
    "covariate_balance": diagnostics_sql.COVARIATE_BALANCE,
    "arm_conflicts": diagnostics_sql.ARM_CONFLICTS,
    "experiment_overlap": diagnostics_sql.EXPERIMENT_OVERLAP,
    "segment_scan": segments_sql.SEGMENT_SCAN,
    "segment_heterogeneity": segments_sql.SEGMENT_HETEROGENEITY,
    "stratified_lift": segments_sql.STRATIFIED_LIFT,
    "vintage_cumulative_lift": segments_sql.VINTAGE_CUMULATIVE_LIFT,
    "targeting_gain_curve": segments_sql.TARGETING_GAIN_CURVE,
    "charge_off_followup": segments_sql.CHARGE_OFF_FOLLOWUP,
    "recovery_mean_test": recovery_sql.RECOVERY_MEAN_TEST,
    "recovery_per_balance": recovery_sql.RECOVERY_PER_BALANCE,
    "recovery_rank_test": recovery_sql.RECOVERY_RANK_TEST,
    "recovery_quantile_effects": recovery_sql.RECOVERY_QUANTILE_EFFECTS,
    "results_by_experiment": portfolio_sql.RESULTS_BY_EXPERIMENT,
    "p_value": portfolio_sql.P_VALUE,
    "guardrail_delta": portfolio_sql.GUARDRAIL_DELTA,
    "multi_arm_comparison": portfolio_sql.MULTI_ARM_COMPARISON,
    "first_assignments": running_sql.FIRST_ASSIGNMENTS,
    "window_outcomes": running_sql.WINDOW_OUTCOMES,
    "live_experiment_results": running_sql.LIVE_EXPERIMENT_RESULTS,
    "time_to_payment_curve": running_sql.TIME_TO_PAYMENT_CURVE,
    "sequential_monitor": running_sql.SEQUENTIAL_MONITOR,
    "history_adjusted_recovery": running_sql.HISTORY_ADJUSTED_RECOVERY,
    "roll_rate_matrix": running_sql.ROLL_RATE_MATRIX,
    "outreach_funnel": running_sql.OUTREACH_FUNNEL,
    "reach_adjusted_lift": running_sql.REACH_ADJUSTED_LIFT,
    "last_touch_attribution": running_sql.LAST_TOUCH_ATTRIBUTION,
    "linked_borrower_clusters": running_sql.LINKED_BORROWER_CLUSTERS,
    "payment_reconciliation": running_sql.PAYMENT_RECONCILIATION,
    "rollout_list": running_sql.ROLLOUT_LIST,
    "cleaning_sensitivity": robustness_sql.CLEANING_SENSITIVITY,
    "missing_outcome_bounds": robustness_sql.MISSING_OUTCOME_BOUNDS,
    "sample_size_plan": robustness_sql.SAMPLE_SIZE_PLAN,
    "household_robust_lift": robustness_sql.HOUSEHOLD_ROBUST_LIFT,
    "scorecard_evaluation": models_sql.SCORECARD_EVALUATION,
    "stream_staged_events": streams_sql.STREAM_STAGED_EVENTS,
    "stream_experiment_results": streams_sql.STREAM_EXPERIMENT_RESULTS,
    "stream_defect_monitor": streams_sql.STREAM_DEFECT_MONITOR,
    "stream_first_payment": streams_sql.STREAM_FIRST_PAYMENT,
    "stream_daily_recovery": streams_sql.STREAM_DAILY_RECOVERY,
    "stream_severe_alerts": streams_sql.STREAM_SEVERE_ALERTS,
    "scanned_loan_files": steps_sql.SCANNED_LOAN_FILES,
    "reopened_raw_table": steps_sql.REOPENED_RAW_TABLE,
    "late_loans": steps_sql.LATE_LOANS,
    "parsed_numbers": steps_sql.PARSED_NUMBERS,
    "parsed_interest_rates": steps_sql.PARSED_INTEREST_RATES,
    "stratum_sizes": steps_sql.STRATUM_SIZES,
    "credit_strata": steps_sql.CREDIT_STRATA,
    "payment_scores": steps_sql.PAYMENT_SCORES,
    "severe_scores": steps_sql.SEVERE_SCORES,
    "winning_rows": steps_sql.WINNING_ROWS,
    "complete_rows": steps_sql.COMPLETE_ROWS,
    "rows_with_valid_arm": steps_sql.ROWS_WITH_VALID_ARM,
    "normalized_labels": steps_sql.NORMALIZED_LABELS,
    "filled_recoveries": steps_sql.FILLED_RECOVERIES,
    "credit_tiers": steps_sql.CREDIT_TIERS,
    "balance_tiers": steps_sql.BALANCE_TIERS,
    "effective_recoveries": steps_sql.EFFECTIVE_RECOVERIES,
    "risk_flags": steps_sql.RISK_FLAGS,
    "arm_stats": steps_sql.ARM_STATS,
    "pivoted_arms": steps_sql.PIVOTED_ARMS,
    "pooled_rates": steps_sql.POOLED_RATES,
    "absolute_lifts": steps_sql.ABSOLUTE_LIFTS,
    "relative_lifts": steps_sql.RELATIVE_LIFTS,
    "z_scores": steps_sql.Z_SCORES,
    "significance_flags": steps_sql.SIGNIFICANCE_FLAGS,
    "confidence_intervals": steps_sql.CONFIDENCE_INTERVALS,
    "guardrail_checks": steps_sql.GUARDRAIL_CHECKS,
    "recovered_money": steps_sql.RECOVERED_MONEY,
    "verdicts": steps_sql.VERDICTS,
}

# Queries that choose an execution strategy based on input size or skew.
SIZE_AWARE = [
    "loan_file_ingest",
    "stage_counts",
    "staged_upsert",
    "staging_quarantine",
    "covariate_balance",
    "targeting_gain_curve",
    "recovery_mean_test",
    "recovery_rank_test",
    "recovery_quantile_effects",
    "first_assignments",
    "window_outcomes",
    "history_adjusted_recovery",
    "outreach_funnel",
    "last_touch_attribution",
    "linked_borrower_clusters",
    "borrower_history",
    "payment_reconciliation",
    "stream_experiment_results",
    "stream_first_payment",
    "stream_daily_recovery",
]

QUERIES_WITHOUT_REFERENCE_SQL = [name for name in QUERIES if name not in REFERENCE_SQL]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Return a function that gets a test's query result for a data directory fixture.

    The first call for each test function and fixture runs all selected queries concurrently. This
    is several times faster and verifies that queries sharing a session do not interfere.
    """
    futures_cache = {}

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(test_item, fixture_name):
        cache_key = (test_item.function, fixture_name)
        if cache_key not in futures_cache:
            data_dir = request.getfixturevalue(fixture_name)
            selected = [
                item
                for item in request.session.items
                if item.function is test_item.function
            ]
            names = sorted({item.callspec.params["name"] for item in selected})
            with ThreadPoolExecutor(max_workers=6) as pool:
                futures_cache[cache_key] = {
                    name: pool.submit(run_query, name, data_dir) for name in names
                }
        return futures_cache[cache_key][test_item.callspec.params["name"]].result()

    return get_result


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, result_of, name, tables):
    expected = run_sql(REFERENCE_SQL[name], request.getfixturevalue(tables))
    assert_same_rows(result_of(request.node, tables), expected)
    assert expected.num_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize("name", SIZE_AWARE)
def test_large_input_path_matches_reference_sql(
    request, result_of, awkward_dir, as_if_large, name
):
    assert_same_rows(
        result_of(request.node, "awkward_dir"),
        run_sql(REFERENCE_SQL[name], awkward_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE_SQL)
def test_schema_is_stable_on_edge_case_and_empty_input(request, result_of, name):
    edge_case, empty = (
        result_of(request.node, tables) for tables in ("awkward_dir", "empty_dir")
    )
    assert edge_case.num_rows > 0
    assert (edge_case.schema.names, edge_case.schema.types) == (
        empty.schema.names,
        empty.schema.types,
    )
