"""Tests for staging on hand-picked rows. All malformed labels are synthetic."""

from armslength import stage
from armslength.analysis.preparation import MALFORMED_LABELS
from armslength.analysis.staging import calendar_dedup_order
from armslength.plans import inputs
from tests.comparing import assert_same_rows, to_records
from tests.made_up import event, make_dataframe


def collect_staged_rows(spark, *rows):
    staged = to_records(stage(make_dataframe(spark, "raw_experiment_events", rows)))
    return sorted(staged, key=lambda row: row["borrower_id"])


def test_dedup_keeps_lexicographic_max_date_with_nulls_last(spark):
    rows = [
        event(cohort_date=month) for month in ("Dec-2018", "Sep-2015", None, "Sep-2015")
    ]
    assert collect_staged_rows(spark, *rows) == [event(cohort_date="Sep-2015")]


def test_dedup_supports_calendar_order(spark):
    rows = [
        event(cohort_date=month) for month in ("Dec-2018", "Sep-2015", "soon", None)
    ]
    staged_df = stage(
        make_dataframe(spark, "raw_experiment_events", rows),
        order=calendar_dedup_order(),
    )
    assert to_records(staged_df) == [event(cohort_date="Dec-2018")]


def test_dedup_breaks_ties_ascending_with_nulls_last(spark):
    rows = [event(loan_balance=balance) for balance in (None, 9000.0, 8000.0)]
    assert collect_staged_rows(spark, *rows) == [event(loan_balance=8000.0)]


def test_invalid_top_ranked_row_drops_borrower_despite_valid_duplicate(spark):
    invalid_row = event(cohort_date="Oct-2017", experiment_group="ctrl")
    assert collect_staged_rows(spark, invalid_row, event(cohort_date="Apr-2017")) == []


def test_only_id_balance_score_and_label_are_required(spark):
    required_columns = (
        "borrower_id",
        "loan_balance",
        "credit_score",
        "experiment_group",
    )
    invalid_rows = [event(column) | {column: None} for column in required_columns]
    valid_row = event(
        "", annual_income=None, payment_made_flag=None, recovery_amount=None
    )
    assert collect_staged_rows(spark, valid_row, *invalid_rows) == [
        valid_row | {"recovery_amount": 0.0}
    ]


def test_normalizes_label_case_and_whitespace_but_drops_misspellings(spark):
    rows = [event(label, experiment_group=label) for label in MALFORMED_LABELS]
    staged = {
        row["borrower_id"]: row["experiment_group"]
        for row in collect_staged_rows(spark, *rows)
    }
    assert set(MALFORMED_LABELS) - set(staged) == {
        "ctrl",
        "treat",
        "CTRL",
        "treatmnt",
        "controI",
    }
    assert sorted(staged.values()) == ["control"] * 5 + ["treatment"] * 5


def test_staging_is_idempotent_and_ignores_row_order_and_duplicates(spark, awkward_dir):
    raw_df = inputs.raw(spark, awkward_dir)
    assert_same_rows(stage(raw_df.union(raw_df).repartition(5)), stage(raw_df))
    assert_same_rows(stage(stage(raw_df)), stage(raw_df))
