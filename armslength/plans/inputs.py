"""Cleaned inputs shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.analysis.enrollment import first_assignments
from armslength.analysis.staging import enrich, stage
from armslength.sources.loan_files import write_loan_files
from armslength.sources.storage import temporary_folder
from armslength.sources.tables import SCHEMAS, read_table, table_path
from armslength.sources.warehouse import Warehouse
from armslength.spec import OUTREACH_SPEC

PER_EXPERIMENT = ("experiment_id",)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main experiment's raw events."""
    return read_table(spark, data_dir, "raw_experiment_events")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main experiment's deduplicated, validated borrowers."""
    return stage(raw(spark, data_dir))


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main experiment's staged borrowers enriched with segments."""
    return enrich(staged(spark, data_dir))


def warehouse_with_views(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose staging and intermediate views read the raw input in place."""
    warehouse = Warehouse.scratch(spark)
    table_name = "raw_experiment_events"
    warehouse.link(workflow.RAW, table_path(data_dir, table_name), SCHEMAS[table_name])
    workflow.publish_views(warehouse)
    return warehouse


def staged_archive(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = OUTREACH_SPEC.arms
) -> DataFrame:
    """Return the borrowers of all finished experiments, staged separately per experiment."""
    return stage(read_table(spark, data_dir, "archived_events"), PER_EXPERIMENT, arms)


def archive_metrics(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = OUTREACH_SPEC.arms
) -> DataFrame:
    """Return ``staged_archive`` enriched with segments."""
    return enrich(staged_archive(spark, data_dir, arms), PER_EXPERIMENT)


def enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollments of the running experiments."""
    assignments_df = read_table(spark, data_dir, "assignments")
    return first_assignments(assignments_df, read_table(spark, data_dir, "experiments"))


def loan_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the source gzip CSV files from ``loan_file_lines`` and return their folder."""
    folder = temporary_folder(spark, "loan-files")
    write_loan_files(read_table(spark, data_dir, "loan_file_lines"), folder)
    return folder
