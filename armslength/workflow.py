"""Warehouse pipeline: loan files → raw → staging → intermediate → result → reports.

Each step reads its upstream layer by name and fully overwrites its output, so any step, or the
whole pipeline, is idempotent and safe to rerun after an interruption.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, struct

from armslength.analysis import preparation, quality, reports, views
from armslength.analysis.staging import split_staged_and_rejected
from armslength.operators.arms import analyze, round_result
from armslength.operators.checks import count_rows
from armslength.sources.loan_files import read_loan_files
from armslength.sources.storage import temporary_steps
from armslength.sources.tables import LOAN_COLUMNS, SCHEMAS, conform_to_schema
from armslength.sources.warehouse import Relation, Warehouse
from armslength.spec import DEFAULT_SEED

LANDED = Relation("landing", "loans")
REJECTED_FILES = Relation("landing", "rejected_files")
RAW = Relation("raw", "experiment_events")
STAGE_COUNTS = Relation("raw", "stage_counts")
STAGING = Relation("staging", "experiment_events")
INTERMEDIATE = Relation("intermediate", "borrower_metrics")
RESULT = Relation("marts", "experiment_results")
TEST_OUTCOMES = Relation("audit", "data_tests")
KEPT = Relation("audit", "staged_events")
QUARANTINE = Relation("audit", "quarantined_events")
HISTORY = Relation("marts", "borrower_history")

LAYERS = (RAW, STAGING, INTERMEDIATE, RESULT)

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when stored data fails a data quality check."""


@temporary_steps()
def land_loan_files(
    warehouse: Warehouse, paths: str | list[str], columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Overwrite the landing table with the loans in ``paths`` and record any rejected files."""
    batch = read_loan_files(warehouse.spark, paths, columns)
    num_rejected = warehouse.publish(REJECTED_FILES, batch.rejected_files).count()
    if num_rejected:
        table_name = warehouse.sql_name(REJECTED_FILES)
        log.warning(
            "Skipped %d loan file(s) that lack a needed column; see %s.",
            num_rejected,
            table_name,
        )
    return warehouse.publish(LANDED, batch.loans)


@temporary_steps()
def prepare_raw(warehouse: Warehouse, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rebuild the raw experiment events from the landing table and record row counts by stage."""
    loans_df = warehouse.read(LANDED)
    cohort_df = preparation.late_cohort(loans_df)
    raw_df = load_raw(warehouse, preparation.prepare_events(cohort_df, seed))
    counts_df = count_rows(
        {"loaded": loans_df, "cohort": cohort_df, "final": raw_df}, "stage"
    )
    log.info(
        "Rows by stage: %s", dict(warehouse.publish(STAGE_COUNTS, counts_df).collect())
    )
    return raw_df


def load_raw(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the raw table with ``events``, conformed to its schema by column name."""
    return warehouse.publish(
        RAW, conform_to_schema(events, SCHEMAS["raw_experiment_events"])
    )


def publish_views(warehouse: Warehouse) -> None:
    """Create the staging and intermediate views, which always reflect the latest raw load."""
    warehouse.publish_view(STAGING, views.staging_view(warehouse.sql_name(RAW)))
    warehouse.publish_view(
        INTERMEDIATE, views.build_metrics_view_sql(warehouse.sql_name(STAGING))
    )


def publish_result(warehouse: Warehouse) -> DataFrame:
    """Rebuild the one-row result table from the intermediate view."""
    return warehouse.publish(
        RESULT, round_result(analyze(warehouse.read(INTERMEDIATE)))
    )


def build_layers(warehouse: Warehouse, events: DataFrame | None = None) -> DataFrame:
    """Build all layers in order, from ``events`` or the existing raw table; return the result."""
    if events is None:
        warehouse.attach(RAW)
    else:
        load_raw(warehouse, events)
    publish_views(warehouse)
    return publish_result(warehouse)


def register_layers(warehouse: Warehouse) -> None:
    """Register previously built layers in this session's catalog without recomputing them."""
    warehouse.attach(RAW)
    publish_views(warehouse)
    warehouse.attach(RESULT)


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return the materialization, row count and column count of each layer in the catalog."""
    tables = {relation.layer: warehouse.read(relation) for relation in LAYERS}
    map_args = []
    for relation in LAYERS:
        table_info = warehouse.spark.catalog.getTable(warehouse.sql_name(relation))
        metadata = struct(
            lit("view" if table_info.tableType == "VIEW" else "table").alias(
                "materialization"
            ),
            lit(len(tables[relation.layer].columns)).alias("column_count"),
        )
        map_args += [lit(relation.layer), metadata]
    return (
        count_rows(tables, "layer")
        .withColumn("shape", create_map(*map_args)[col("layer")])
        .selectExpr(
            "layer", "shape.materialization", "n AS row_count", "shape.column_count"
        )
    )


def count_payers(warehouse: Warehouse) -> DataFrame:
    """Return each layer's schema name, row count and payer count.

    The result table's payer count can be stale until that table is rebuilt.
    """
    result_payers_sql = (
        "coalesce(sum(coalesce(conv_ctrl, 0) + coalesce(conv_trt, 0)), 0)"
    )
    layer_counts = [
        warehouse.read(relation).selectExpr(
            f"'{relation.layer}' AS layer",
            f"'{warehouse.schema_name(relation)}' AS schema_name",
            "count(*) AS row_count",
            f"{result_payers_sql if relation == RESULT else 'count_if(payment_made_flag = 1)'} AS payers",
        )
        for relation in LAYERS
    ]
    return reduce(DataFrame.unionByName, layer_counts)


def check_layers(warehouse: Warehouse) -> DataFrame:
    """Run the data tests on staging and, to show what cleaning removes, on the raw table."""
    staging_results, raw_results = (
        quality.run_data_tests(warehouse.read(r)).select(
            lit(r.layer).alias("layer"), "*"
        )
        for r in (STAGING, RAW)
    )
    return staging_results.unionByName(raw_results)


def require_checks_passed(test_results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any data test in ``test_results`` failed."""
    failed_tests = test_results.filter("NOT passed").collect()
    if failed_tests:
        summary = ", ".join(
            f"{test.test_name} ({test.failures})" for test in failed_tests
        )
        raise DataQualityError(f"Failed data tests: {summary}")


@temporary_steps()
def publish_quarantine(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write the staged and quarantined rows, and reconcile their counts against ``raw``."""
    staged_df, rejected_df = split_staged_and_rejected(raw)
    staged_df = warehouse.publish(KEPT, staged_df)
    rejected_df = warehouse.publish(QUARANTINE, rejected_df)
    counts = dict(
        count_rows(
            {"raw": raw, "kept": staged_df, "dropped": rejected_df}, "table"
        ).collect()
    )
    if counts["kept"] + counts["dropped"] != counts["raw"]:
        raise DataQualityError(f"Staged and quarantined rows do not add up: {counts}")
    return rejected_df


def publish_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the arm, evidence, economic and segment reports, and return them keyed by name."""
    result_df = warehouse.read(RESULT)
    report_dfs = {
        "arm_summary": reports.arm_summary(result_df),
        "evidence": reports.summarize_test_statistics(result_df),
        "economic_impact": reports.economic_impact(result_df),
        "segment_breakdown": reports.segment_breakdown(warehouse.read(INTERMEDIATE)),
    }
    return {
        name: warehouse.publish(Relation("reports", name), df)
        for name, df in report_dfs.items()
    }


def publish_dashboard(warehouse: Warehouse, output_dir: str | None = None) -> DataFrame:
    """Overwrite the dashboard extract at a stable path."""
    cube_df = reports.build_dashboard_cube(warehouse.read(INTERMEDIATE))
    return warehouse.export("dashboard_extract", cube_df.coalesce(1), output_dir)


def run_experiment(
    warehouse: Warehouse, loan_files: str | list[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the pipeline from loan files to the result and reports. Abort if a data test fails."""
    land_loan_files(warehouse, loan_files)
    prepare_raw(warehouse, seed)
    publish_views(warehouse)
    require_checks_passed(quality.run_data_tests(warehouse.read(STAGING)))
    result_df = publish_result(warehouse)
    publish_reports(warehouse)
    return result_df
