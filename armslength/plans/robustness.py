"""Queries for robustness checks and sample size planning."""

from pyspark.sql import DataFrame, SparkSession

from armslength.analysis import enrollment, outreach, robustness
from armslength.plans import inputs
from armslength.sources.tables import read_table


def cleaning_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main experiment's verdict across borrower deduplication policies."""
    results = robustness.cleaning_sensitivity(inputs.raw(spark, data_dir))
    return results.select(
        "policy", "n_ctrl", "n_trt", "absolute_lift", "z_score", "verdict"
    )


def missing_outcome_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed experiment's worst- and best-case lift given its missing outcomes."""
    return robustness.missing_outcome_bounds(inputs.staged_archive(spark, data_dir))


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed experiment's minimum detectable effect and sample size shortfall."""
    return robustness.sample_size_plan(inputs.staged_archive(spark, data_dir))


def household_robust_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each running experiment's lift using standard errors clustered by household."""
    enrollments = inputs.enrollments(spark, data_dir)
    return robustness.household_robust_lift(
        enrollment.compute_payment_outcomes(
            enrollments, read_table(spark, data_dir, "payments")
        ),
        outreach.cluster_households(
            read_table(spark, data_dir, "outreach_messages"), enrollments
        ),
    )
