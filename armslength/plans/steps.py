"""Queries that expose individual pipeline steps, for tracing a value back to its source.

Row-level steps run on the uncleaned tables and return their inputs alongside their output.
Statistical steps run on every completed experiment. Published metrics are rounded as in the final
result, but all decisions use the unrounded values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from armslength import workflow
from armslength.analysis import preparation, staging
from armslength.functions import inference, parsing
from armslength.operators import arms
from armslength.plans import inputs
from armslength.plans.preparation import late_cohort
from armslength.sources.loan_files import read_loan_files
from armslength.sources.storage import materialize
from armslength.sources.tables import EVENT_COLUMNS, read_table
from armslength.sources.warehouse import Warehouse


def scanned_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the required columns from the source CSV files, before ingestion."""
    return read_loan_files(spark, inputs.loan_files(spark, data_dir)).loans


def reopened_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, then read it back through a new ``Warehouse`` on the same root path."""
    warehouse = Warehouse.scratch(spark)
    workflow.load_raw(warehouse, inputs.raw(spark, data_dir))
    return Warehouse(spark, warehouse.root, f"{warehouse.prefix}_reader").attach(
        workflow.RAW
    )


def late_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that pass the cohort filter, with fields still as strings."""
    return preparation.late_loans(read_table(spark, data_dir, "loans"))


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's parsed numeric fields."""
    parsed_df = preparation.parse_numbers(read_table(spark, data_dir, "loans"))
    return parsed_df.select("id", *preparation.NUMBER_PARSERS)


def parsed_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's raw and parsed interest rate."""
    percent = parsing.parse_percent(col("int_rate")).alias("percent")
    return read_table(spark, data_dir, "loans").select("id", "int_rate", percent)


def stratum_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late loans in each credit stratum."""
    return (
        late_cohort(spark, data_dir).groupBy("fico_bucket").agg(count("*").alias("n"))
    )


def drawn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return simulated events for the late cohort in the raw schema, before defect injection."""
    assigned_df = preparation.split_cohort(late_cohort(spark, data_dir))
    return preparation.simulate_outcomes(assigned_df).select(*EVENT_COLUMNS)


def prepared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all preparation steps on the loans table instead of the source files."""
    return preparation.prepare_events(late_cohort(spark, data_dir))


def planted_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged table with only duplicates injected."""
    return preparation.inject_duplicates(
        _materialize_staged(spark, data_dir), ["borrower_id"]
    )


def planted_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged table with only nulls injected."""
    return preparation.plant_blanks(
        _materialize_staged(spark, data_dir), ["borrower_id"]
    )


def planted_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged table with only malformed labels injected."""
    return preparation.plant_bad_labels(
        _materialize_staged(spark, data_dir), ["borrower_id"]
    )


def credit_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignment stratum for each raw row."""
    return _load_scored_events(spark, data_dir).select(
        "borrower_id", "credit_score", "fico_bucket"
    )


def payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment score for each raw row."""
    return _load_scored_events(spark, data_dir).select(
        "borrower_id",
        "fico_bucket",
        "experiment_group",
        "loan_balance",
        "payment_score",
    )


def severe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severe-delinquency score for each raw row."""
    return _load_scored_events(spark, data_dir).select(
        "borrower_id",
        "fico_bucket",
        "experiment_group",
        "payment_made_flag",
        "severe_score",
    )


def winning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows deduplicated by borrower, before validation."""
    return staging.winning_rows(inputs.raw(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a borrower ID, a balance and a credit score."""
    return inputs.raw(spark, data_dir).filter(staging.has_required_fields())


def rows_with_valid_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose normalized label is a valid arm."""
    return inputs.raw(spark, data_dir).filter(staging.has_valid_arm())


def normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's arm label before and after normalization."""
    label = parsing.normalize_label(col("experiment_group")).alias("normalized")
    return inputs.raw(spark, data_dir).select("borrower_id", "experiment_group", label)


def filled_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's recovery amount before and after filling missing values with 0."""
    filled_amount = parsing.fill_default(col("recovery_amount")).alias("filled")
    return inputs.raw(spark, data_dir).select(
        "borrower_id", "recovery_amount", filled_amount
    )


def credit_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit tier for each raw row."""
    return _load_enriched_events(spark, data_dir).select(
        "borrower_id", "credit_score", "fico_tier"
    )


def balance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance tier for each raw row."""
    return _load_enriched_events(spark, data_dir).select(
        "borrower_id", "loan_balance", "balance_tier"
    )


def effective_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective recovery amount for each raw row."""
    return _load_enriched_events(spark, data_dir).select(
        "borrower_id", "payment_made_flag", "recovery_amount", "effective_recovery"
    )


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-risk flag for each raw row."""
    return _load_enriched_events(spark, data_dir).select(
        "borrower_id",
        "credit_score",
        "debt_to_income",
        "prior_delinquency",
        "high_risk_flag",
    )


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's sample size, outcome counts, rates and recovery amounts."""
    group_keys = inputs.PER_EXPERIMENT
    return arms.arm_stats(
        arms.compute_arm_totals(inputs.archive_metrics(spark, data_dir), group_keys),
        group_keys,
    )


def pivoted_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both arms' statistics into one row per experiment."""
    return arms.pivot_arms(arm_stats(spark, data_dir), inputs.PER_EXPERIMENT)


def pooled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled payment rate and the pooled standard error."""
    z_test_df = arms.z_test(pivoted_arms(spark, data_dir))
    return z_test_df.select("experiment_id", "pooled_rate", "std_error")


def absolute_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both payment rates and their difference."""
    return _select_result_columns(
        spark,
        data_dir,
        "payment_rate_control",
        "payment_rate_treatment",
        "absolute_lift",
    )


def relative_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift relative to the control payment rate."""
    return _select_result_columns(
        spark, data_dir, "payment_rate_control", "relative_lift_pct"
    )


def z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift and its z-score."""
    return _select_result_columns(spark, data_dir, "absolute_lift", "z_score")


def significance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score and whether it is statistically significant."""
    return _select_result_columns(
        spark, data_dir, "z_score", "statistically_significant"
    )


def confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift and its 95% confidence interval."""
    return _select_result_columns(
        spark, data_dir, "absolute_lift", "ci_lower", "ci_upper"
    )


def guardrail_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both severe-delinquency rates and whether treatment passes the guardrail."""
    control_rate = col("severe_rate_control")
    treatment_rate = col("severe_rate_treatment")
    passed = inference.guardrail_holds(control_rate, treatment_rate).alias(
        "guardrail_passed"
    )
    return _select_result_columns(spark, data_dir, control_rate, treatment_rate, passed)


def recovered_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's average and total effective recovery."""
    recovery_columns = [
        "avg_recovery_ctrl",
        "avg_recovery_trt",
        "total_recovery_ctrl",
        "total_recovery_trt",
    ]
    return _select_result_columns(spark, data_dir, *recovery_columns)


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and the metrics that determine it."""
    decision_columns = ["z_score", "severe_rate_control", "severe_rate_treatment"]
    return _select_result_columns(spark, data_dir, *decision_columns, "verdict")


def _materialize_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.staged(spark, data_dir))


def _load_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.with_scores(inputs.raw(spark, data_dir))


def _load_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.enrich(inputs.raw(spark, data_dir))


def _select_result_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    results_df = arms.analyze(
        inputs.archive_metrics(spark, data_dir), inputs.PER_EXPERIMENT
    )
    return arms.round_result(results_df.select("experiment_id", *columns))
