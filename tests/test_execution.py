"""Test that physical plans are suitable for large and skewed inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from armslength import analyze
from armslength.analysis.corrections import CorrectedTable
from armslength.operators import sampling
from armslength.operators.sampling import sample_keys
from armslength.operators.skew import join_lookup
from armslength.plans import inputs
from armslength.plans.index import QUERIES
from armslength.sources.tables import read_table
from armslength.streaming.payments import DailyRecoveryJob


def get_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_operator_tree(df):
    """Return the operator tree at the top of the formatted plan."""
    return get_plan(df).split("\n\n")[0]


def assert_snapshot_join_has_no_shuffle(df):
    """Assert there is no Exchange between a bucketed snapshot scan and the join that filters it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    *fragments_above_scans, _ = re.split(
        r"FileScan parquet spark_catalog\.\w+\.armslength_", plan
    )
    assert fragments_above_scans and plan.count("Bucketed: true") == len(
        fragments_above_scans
    )
    for fragment in fragments_above_scans:
        assert "ShuffledHashJoin" in fragment
        assert "Exchange" not in fragment.rpartition("ShuffledHashJoin")[2]


def test_stored_table_shuffles_only_updates(spark, sample_dir, tmp_path, as_if_large):
    updates = read_table(spark, sample_dir, "raw_event_updates")
    CorrectedTable(spark, str(tmp_path)).initialize(inputs.staged(spark, sample_dir))
    # A later run may have more shuffle partitions than the table has buckets.
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "50")
    table = CorrectedTable(new_session, str(tmp_path)).versions
    table.merge(updates)
    assert_snapshot_join_has_no_shuffle(table.read())
    assert_snapshot_join_has_no_shuffle(table.lookup(updates))


def test_payment_lookup_does_not_shuffle_enrollments(
    spark, sample_dir, tmp_path, as_if_large
):
    job = DailyRecoveryJob(spark, str(tmp_path), inputs.enrollments(spark, sample_dir))
    payments = read_table(spark, sample_dir, "payments")
    assert_snapshot_join_has_no_shuffle(job.enrollments.lookup(payments))


def test_data_tests_scan_each_layer_once(spark, sample_dir):
    tree = get_operator_tree(QUERIES["data_tests"](spark, sample_dir))
    assert tree.count("Scan parquet") == 2 and tree.count("Window (") == 1


@pytest.mark.parametrize("name", ["arm_conflicts", "dedup_latest_by_month"])
def test_deduplication_and_counts_share_one_aggregation(spark, sample_dir, name):
    tree = get_operator_tree(QUERIES[name](spark, sample_dir))
    assert tree.count("Scan parquet") == tree.count("Exchange") == 1


def test_staging_prunes_duplicates_before_single_shuffle(spark, sample_dir):
    tree = get_operator_tree(inputs.staged(spark, sample_dir))
    assert tree.count("Exchange") == 1
    assert "WindowGroupLimit" in tree.partition("Exchange")[2]


def test_analyze_uses_one_scan_and_no_python_udfs(spark, sample_dir):
    tree = get_operator_tree(analyze(inputs.metrics(spark, sample_dir)))
    assert tree.count("Scan parquet") == 1
    assert not any(operator in tree for operator in ("Python", "Arrow", "Join"))


def test_cohort_query_pushes_down_filter_and_avoids_shuffle(spark, sample_dir):
    plan = get_plan(QUERIES["late_cohort"](spark, sample_dir))
    assert "PushedFilters: [In(loan_status" in plan
    assert "Exchange" not in plan and "loan_note" not in plan


def test_sample_keys_avoids_global_sort(spark, sample_dir):
    tree = get_operator_tree(
        sample_keys(inputs.raw(spark, sample_dir), ["borrower_id"], 40, seed=1)
    )
    assert "TakeOrderedAndProject" in tree and "Exchange" not in tree


def test_sample_rows_reuses_shuffle_across_seeds(spark, sample_dir, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        sampling, "materialize", lambda df: captured_dfs.append(df) or df
    )
    sampling.sample_rows(inputs.raw(spark, sample_dir), {1: 4, 2: 3, 3: 2})
    (sampled_df,) = captured_dfs
    sampled_df.collect()
    final_plan = get_operator_tree(sampled_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("Scan parquet") <= 1
        and final_plan.count("ReusedExchange") >= 2
    )


def test_lookup_is_broadcast_only_when_small(spark, request):
    facts, lookup = spark.range(10**7), spark.range(5)
    assert "BroadcastHashJoin" in get_operator_tree(join_lookup(facts, lookup, ["id"]))
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_operator_tree(
        join_lookup(facts.limit(100), lookup, ["id"])
    )


@pytest.mark.parametrize(
    "name", ["arm_conflicts", "charge_off_followup", "dedup_latest_by_month"]
)
def test_growing_tables_are_not_broadcast_even_when_small(spark, sample_dir, name):
    assert "Broadcast" not in get_operator_tree(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["last_touch_attribution", "experiment_overlap"])
def test_per_borrower_queries_avoid_joins(spark, sample_dir, name):
    assert "Join" not in get_operator_tree(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "window_outcomes",
        "time_to_payment_curve",
        "sequential_monitor",
        "roll_rate_matrix",
        "results_after_each_batch",
        "vintage_cumulative_lift",
        "targeting_gain_curve",
        "recovery_rank_test",
        "aa_calibration",
    ],
)
def test_range_and_cumulative_queries_avoid_cross_joins(spark, sample_dir, name):
    tree = get_operator_tree(QUERIES[name](spark, sample_dir))
    assert "CartesianProduct" not in tree and "NestedLoopJoin" not in tree
