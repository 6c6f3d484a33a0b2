"""Tests for the warehouse pipeline and CLI, including recovery from interrupted runs."""

import math

import pytest

from armslength import Warehouse, analyze, cli, enrich, stage, workflow
from armslength.analysis import reconciliation, views
from armslength.analysis.corrections import CorrectedTable
from armslength.operators.arms import round_result
from armslength.plans import inputs, layers_sql
from armslength.plans.index import QUERIES
from armslength.sources.tables import read_table, table_path
from armslength.sources.warehouse import Relation
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def loan_files(spark, sample_dir):
    return inputs.loan_files(spark, sample_dir)


def stop(*_):
    raise InterruptedError


def test_experiment_recovers_simulated_lift_and_is_idempotent(spark, loan_files):
    warehouse = Warehouse.scratch(spark)
    result = workflow.run_experiment(warehouse, loan_files)
    raw = warehouse.read(workflow.RAW)
    assert_same_rows(result, round_result(analyze(enrich(stage(raw)))))
    row = result.first()
    assert row.absolute_lift == pytest.approx(
        0.08, abs=4 / math.sqrt(row.n_ctrl + row.n_trt)
    )
    expected_counts = {
        "arm_summary": 2,
        "evidence": 1,
        "economic_impact": 1,
        "segment_breakdown": 6,
    }
    assert {
        name: warehouse.read(Relation("reports", name)).count()
        for name in expected_counts
    } == expected_counts
    assert warehouse.read(workflow.REJECTED_FILES).count() > 0

    assert_same_rows(workflow.run_experiment(warehouse, loan_files), result)
    assert_same_rows(warehouse.read(workflow.RAW), raw)


def test_data_quality_failure_aborts_run_before_publishing(
    spark, loan_files, monkeypatch
):
    monkeypatch.setattr(views, "staging_view", "SELECT * FROM {}".format)
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(workflow.DataQualityError, match="unique_borrower_id.*accepted"):
        workflow.run_experiment(warehouse, loan_files)
    assert not spark.catalog.tableExists(warehouse.sql_name(workflow.RESULT))


def test_build_can_be_rerun_after_interruption(spark, awkward_dir, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    raw = inputs.raw(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "publish_result", stop)
        workflow.build_layers(warehouse, raw)
    workflow.build_layers(warehouse, raw)
    expected = run_sql(layers_sql.LAYER_BUILD, awkward_dir)
    assert_same_rows(workflow.describe_layers(warehouse), expected)


def test_load_raw_conforms_to_schema_by_column_name(spark, awkward_dir):
    raw = inputs.raw(spark, awkward_dir)
    raw_as_strings = raw.selectExpr(
        "1 AS extra", *[f"string({c}) AS {c}" for c in reversed(raw.columns)]
    )
    assert_same_rows(workflow.load_raw(Warehouse.scratch(spark), raw_as_strings), raw)


def test_upsert_resumes_and_accepts_out_of_order_batches(spark, awkward_dir, tmp_path):
    updates = read_table(spark, awkward_dir, "raw_event_updates")
    merged_batches = []
    for incoming_updates in (updates.filter("batch_no > 1"), updates, updates):
        table = CorrectedTable(spark, str(tmp_path))
        table.initialize(inputs.staged(spark, awkward_dir))
        merged_batches.append(table.merge_deliveries(incoming_updates))
        table.versions.compact()
    assert merged_batches == [[2, 5], [-1, 1], []]
    table.versions.merge(updates.filter("batch_no = 1"))
    assert_same_rows(table.read(), run_sql(layers_sql.STAGED_UPSERT, awkward_dir))


def test_upsert_of_split_batch_matches_single_load(spark, awkward_dir, tmp_path):
    updates = read_table(spark, awkward_dir, "raw_event_updates")
    table = CorrectedTable(spark, str(tmp_path))
    table.initialize(inputs.staged(spark, awkward_dir))
    table.merge_deliveries(updates.filter("batch_no != 2 OR update_id % 2 = 0"))
    assert table.merge_deliveries(updates) == [2]
    assert_same_rows(table.read(), run_sql(layers_sql.STAGED_UPSERT, awkward_dir))


def test_views_reflect_reloaded_data_across_sessions(spark, sample_dir, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    reloaded = inputs.raw(spark, awkward_dir)
    first_result = workflow.build_layers(
        warehouse, inputs.raw(spark, sample_dir)
    ).toArrow()
    workflow.load_raw(warehouse, reloaded)
    for session in (spark, spark.newSession()):
        staged = session.table(f"{warehouse.prefix}_staging.experiment_events")
        metrics = session.table(f"{warehouse.prefix}_intermediate.borrower_metrics")
        assert_same_rows(staged, stage(reloaded))
        assert_same_rows(metrics, enrich(stage(reloaded)))
    assert_same_rows(warehouse.read(workflow.RESULT), first_result)
    assert_same_rows(
        workflow.publish_result(warehouse),
        round_result(analyze(enrich(stage(reloaded)))),
    )


def test_publish_dashboard_overwrites_previous_extract(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        workflow.publish_dashboard(
            inputs.warehouse_with_views(spark, data_dir), str(tmp_path)
        )
    expected = QUERIES["dashboard_extract"](spark, awkward_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_reconciliation_raises_when_payments_are_dropped(
    spark, awkward_dir, monkeypatch
):
    original_reconcile = reconciliation.reconcile_payments

    def reconcile_and_drop_payments(payments, enrollments):
        return original_reconcile(payments, enrollments).filter(
            "status != 'counted_once'"
        )

    monkeypatch.setattr(
        reconciliation, "reconcile_payments", reconcile_and_drop_payments
    )
    with pytest.raises(workflow.DataQualityError, match="n_payments.*ledger.*credited"):
        QUERIES["payment_reconciliation"](spark, awkward_dir)


def test_cli_commands_share_state_via_warehouse_directory(
    spark, loan_files, tmp_path, capsys
):
    ad_hoc_query = (
        "SELECT DISTINCT balance_tier FROM cli_sql_intermediate.borrower_metrics"
    )
    for command in (
        ["prepare", loan_files],
        ["build"],
        ["test"],
        ["report"],
        ["sql", ad_hoc_query],
    ):
        assert (
            cli.main(
                [
                    *command,
                    "--warehouse",
                    str(tmp_path),
                    "--prefix",
                    f"cli_{command[0]}",
                ]
            )
            == 0
        )
    stdout = capsys.readouterr().out
    for expected in (
        "verdict",
        "unique_borrower_id",
        "TREATMENT",
        "Near-Prime",
        "Mid Balance",
    ):
        assert expected in stdout


def test_cli_exits_nonzero_on_missing_layer_or_failed_data_test(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse_args = ["--warehouse", str(tmp_path), "--prefix", "cli_failing"]
    events_path = table_path(awkward_dir, "raw_experiment_events")
    assert cli.main(["build", *warehouse_args]) == 1
    assert cli.main(["build", "--events", events_path, *warehouse_args]) == 0
    monkeypatch.setattr(views, "staging_view", "SELECT * FROM {}".format)
    assert cli.main(["test", *warehouse_args]) == 1


def test_cli_lists_queries_and_writes_query_result(
    spark, awkward_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    output_path = str(tmp_path / "staged")
    assert (
        cli.main(
            ["query", "staged_events", "--data", awkward_dir, "--output", output_path]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(layers_sql.STAGED_EVENTS, awkward_dir)
    )


def test_result_can_be_exported_as_csv(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "extract")
    export_args = ["--output", output_path, "--format", "csv"]
    assert (
        cli.main(["query", "dashboard_extract", "--data", sample_dir, *export_args])
        == 0
    )
    expected = QUERIES["dashboard_extract"](spark, sample_dir)
    assert_same_rows(
        spark.read.csv(output_path, expected.schema, header=True), expected
    )
