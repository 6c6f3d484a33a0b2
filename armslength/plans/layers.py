"""Queries that build the main experiment's layers, from the raw table to the verdict."""

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.analysis import corrections
from armslength.plans import inputs
from armslength.sources.storage import temporary_folder
from armslength.sources.tables import read_table
from armslength.sources.warehouse import Warehouse


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into the typed raw table and read it back by name.

    The load overwrites the table without transforming any values, so the raw layer preserves the
    data as received.
    """
    return workflow.load_raw(Warehouse.scratch(spark), inputs.raw(spark, data_dir))


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one clean row per borrower as the staging view.

    Rows are deduplicated to the latest per borrower before validation. A valid row has an ID, a
    balance, a score and a label that matches an arm after trimming and lowercasing.
    """
    return inputs.warehouse_with_views(spark, data_dir).read(workflow.STAGING)


def borrower_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged borrowers with tiers, risk flag and effective recovery as a view.

    All segment reports build on this layer, so they share the same definitions.
    """
    return inputs.warehouse_with_views(spark, data_dir).read(workflow.INTERMEDIATE)


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the experiment summary: lift, z-test, guardrail, recovery amounts and verdict.

    Returns one row, even for empty input. A statistic is null if an arm is missing or it would
    divide by zero, and then the verdict is 'RUN LONGER'. Rounding is applied after the decision.
    """
    return workflow.publish_result(inputs.warehouse_with_views(spark, data_dir))


def layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four layers in order and describe what was published.

    Returns one row per layer, with its materialization and size read back from the catalog.
    """
    warehouse = Warehouse.scratch(spark)
    workflow.build_layers(warehouse, inputs.raw(spark, data_dir))
    return workflow.describe_layers(warehouse)


def staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every batch of corrections into the persisted staged table.

    Returns one row per borrower still in the experiment. The latest change by source timestamp
    takes precedence, so batches may be late, duplicated or out of order.
    """
    table = corrections.CorrectedTable(spark, temporary_folder(spark, "staged"))
    table.initialize(inputs.staged(spark, data_dir))
    table.merge_deliveries(read_table(spark, data_dir, "raw_event_updates"))
    return table.read()


def borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of every staged borrower with its validity interval (SCD Type 2).

    This supports point-in-time queries on the corrected table. Rows with a null ``valid_to``
    match the output of ``staged_upsert``.
    """
    updates_df = read_table(spark, data_dir, "raw_event_updates")
    history_df = corrections.build_version_history(
        inputs.staged(spark, data_dir), updates_df
    )
    return Warehouse.scratch(spark).publish(workflow.HISTORY, history_df)


def results_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the lift and verdict as of each batch of corrections.

    Provides an audit trail of the results visible at the time: an update takes effect from the
    batch that delivered it. Values are unrounded.
    """
    updates_df = read_table(spark, data_dir, "raw_event_updates")
    return corrections.compute_results_by_batch(
        inputs.staged(spark, data_dir), updates_df
    )
