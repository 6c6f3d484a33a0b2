"""Experiment setup queries: ingestion, cohorts, assignment, scoring, sampling, fault injection."""

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.analysis import preparation
from armslength.functions.randomness import bernoulli
from armslength.operators.sampling import sample_rows
from armslength.plans import inputs
from armslength.sources.tables import read_table
from armslength.sources.warehouse import Warehouse
from armslength.spec import DEFAULT_SEED

SAMPLE_SIZES_BY_SEED = {1: 40, 2: 25, 3: 15}


def loan_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the required columns from the gzipped CSV loan files into the landing table.

    Column order varies by sender, so columns are resolved from each file's header. Returns the
    landing table: one row of untrimmed strings per line, including footers and duplicates. A file
    missing a required column is skipped and recorded in the rejected-files table.
    """
    return workflow.land_loan_files(
        Warehouse.scratch(spark), inputs.loan_files(spark, data_dir)
    )


def prepare_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the raw experiment table from the source loan files.

    Assigns late loans to arms within each credit stratum, simulates outcomes from the scorecards
    and injects defects. The table has a known lift of eight percentage points and known defects,
    so it exercises the whole downstream pipeline.
    """
    return _prepare_warehouse(spark, data_dir).read(workflow.RAW)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded, selected and written during preparation.

    Returns one row per ``stage``, so operators can spot an incomplete delivery. 'final' exceeds
    'cohort' by the number of injected duplicates.
    """
    return _prepare_warehouse(spark, data_dir).read(workflow.STAGE_COUNTS)


def loan_file_to_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the loan files to the published verdict and reports.

    Returns the published result row, which is deterministic. Raises if staging fails a data test.
    """
    return workflow.run_experiment(
        Warehouse.scratch(spark), inputs.loan_files(spark, data_dir)
    )


def late_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select late loans, parse their numeric columns and add a credit stratum.

    These are the borrowers eligible for outreach. The status must match exactly. Duplicate rows
    and null ids are retained, since cleaning happens in staging.
    """
    return preparation.late_cohort(read_table(spark, data_dir, "loans"))


def stratified_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the late cohort to arms with an exact, seeded 50/50 split within each credit stratum.

    Stratification prevents chance imbalance in credit quality between the arms. Returns one row per
    cohort row; in an odd-sized stratum the extra row is assigned to treatment.
    """
    assigned = preparation.split_cohort(late_cohort(spark, data_dir))
    return assigned.select("id", "fico_bucket", "stratum_size", "experiment_group")


def rerandomized_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerandomize until the arms are balanced on amount, interest rate and prior delinquencies.

    Stratification only balances credit score. This accepts the first of up to 200 assignments whose
    covariate means are within half a standard error of each other across arms.
    """
    return preparation.split_until_balanced(late_cohort(spark, data_dir)).select(
        "id",
        "fico_bucket",
        *preparation.BALANCED_FIELDS,
        "experiment_group",
        "draws",
        "balanced"
    )


def outcome_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule-based payment and severe delinquency probabilities for each raw row.

    No rows are dropped. A row whose label does not normalize to 'treatment' is scored as untreated.
    """
    scored = preparation.with_scores(inputs.raw(spark, data_dir))
    return scored.select("borrower_id", "fico_bucket", "payment_score", "severe_score")


def bernoulli_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw two independent, seeded Bernoulli flags using each borrower's payment probability.

    Preparation uses the same sampler to simulate outcomes. Returns one row per staged borrower.
    """
    prob = preparation.payment_probability()
    draws = [
        bernoulli(prob, DEFAULT_SEED, col_name, "borrower_id").alias(col_name)
        for col_name in ("first_draw", "second_draw")
    ]
    return inputs.staged(spark, data_dir).select(
        "borrower_id", prob.alias("probability"), *draws
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw three seeded, fixed-size samples from the archive.

    Intended for audits and spot checks that must be reproducible. Each row includes its sample's
    ``seed``; a table smaller than the sample size is returned in full.
    """
    return sample_rows(
        read_table(spark, data_dir, "archived_events"), SAMPLE_SIZES_BY_SEED
    )


def fault_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known duplicates, nulls and malformed labels into the staged table.

    A cleaning job can then be validated against exact counts: 40 duplicates, 8 rows with null
    score, balance and income, and 15 malformed labels.
    """
    return preparation.inject_defects(inputs.staged(spark, data_dir), ["borrower_id"])


def _prepare_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    workflow.land_loan_files(warehouse, inputs.loan_files(spark, data_dir))
    workflow.prepare_raw(warehouse)
    return warehouse
