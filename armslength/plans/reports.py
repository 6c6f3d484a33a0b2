"""Reporting queries for the main experiment's result."""

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.analysis import reports
from armslength.plans import inputs
from armslength.plans.layers import borrower_metrics, experiment_results


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the published result into one row per arm.

    Always returns two rows and preserves the published rounding.
    """
    return reports.arm_summary(experiment_results(spark, data_dir))


def evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test statistics supporting the published verdict.

    The single row contains the absolute and relative lift, z-score, significance flag and 95%
    confidence interval.
    """
    return reports.summarize_test_statistics(experiment_results(spark, data_dir))


def economic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental recovery from treatment, in total and per borrower.

    Differences are computed from the published, rounded values. For arms of unequal size, see
    ``recovery_mean_test`` for a size-adjusted total.
    """
    return reports.economic_impact(experiment_results(spark, data_dir))


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample size, payment rate and severe delinquency rate by credit tier and arm.

    A lift that appears in every tier is not driven by a single subgroup. Sorted by tier and arm.
    """
    return reports.segment_breakdown(borrower_metrics(spark, data_dir))


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control and treatment payment rates and the lift for each credit tier.

    A tier with only one arm is retained with a null lift.
    """
    return reports.segment_lift(inputs.metrics(spark, data_dir))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dashboard cube of arm statistics for every segment combination, with subtotals.

    'All' in a segment column marks a subtotal over that dimension, so a dashboard can filter
    without re-aggregating rates. Rows are never aggregated across arms.
    """
    return workflow.publish_dashboard(inputs.warehouse_with_views(spark, data_dir))
