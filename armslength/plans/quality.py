"""Queries that detect and diagnose data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.analysis import quality
from armslength.analysis.staging import get_latest_by_month
from armslength.operators import checks
from armslength.plans import inputs
from armslength.sources.tables import read_table
from armslength.sources.warehouse import Warehouse
from armslength.spec import OUTREACH_SPEC


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unique, not-null and accepted-values tests on the raw and staging layers.

    Returns one row per layer and test. Staging should always pass; failures in the raw layer show
    how much cleaning was required.
    """
    return workflow.check_layers(inputs.warehouse_with_views(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate borrower ids in the raw table.

    Ids are compared as stored, and exact duplicate rows count. The check passes if the result is
    empty.
    """
    return checks.find_duplicate_values(inputs.raw(spark, data_dir), OUTREACH_SPEC.unit)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a null borrower id.

    Empty strings are not treated as null. The check passes if the result is empty.
    """
    return checks.find_null_rows(inputs.raw(spark, data_dir), OUTREACH_SPEC.unit)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw arm labels that are not exactly 'control' or 'treatment'.

    Each distinct label is counted separately and nulls are excluded. The check passes if the result
    is empty.
    """
    return checks.find_unaccepted_values(
        inputs.raw(spark, data_dir), OUTREACH_SPEC.arm, OUTREACH_SPEC.arms
    )


def defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows, null fields and malformed labels in the raw table.

    Always returns one row. An input row may count towards several defects. A label is repairable if
    it is valid after staging normalizes it.
    """
    return quality.defect_profile(inputs.raw(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse failures for each numeric column of the loans table.

    Unparseable strings are silently coerced to null. Returns one row per column with the failure
    count and the most frequent rejected value, which usually identifies the upstream error.
    """
    return quality.coercion_audit(read_table(spark, data_dir, "loans"))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that staging drops, with its rejection reason.

    Only the first matching reason is recorded. The job fails unless the staged and quarantined row
    counts sum to the raw row count.
    """
    return workflow.publish_quarantine(
        Warehouse.scratch(spark), inputs.raw(spark, data_dir)
    )


def dedup_latest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate borrowers by latest calendar month, flagging where string ordering disagrees.

    Staging compares months lexicographically; the flag identifies the affected borrowers. Rows are
    not validated, and unparseable months rank last.
    """
    return get_latest_by_month(inputs.raw(spark, data_dir))
