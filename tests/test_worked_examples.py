"""Verify the registered queries against hand-calculated results on small tables."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from armslength.plans.index import QUERIES
from tests.made_up import START_TIME, event, write_tables


def day(offset):
    return START_TIME + timedelta(offset)


def arm(experiment_id, label, size, payers, severe=0, unknown=0):
    payment_flags = [1] * payers + [None] * unknown + [0] * (size - payers - unknown)
    severe_flags = [1] * severe + [0] * (size - severe)
    outcomes = [
        dict(payment_made_flag=p, rolled_to_severe=s)
        for p, s in zip(payment_flags, severe_flags)
    ]
    return [
        event(
            f"{label} {i}",
            experiment_id=experiment_id,
            experiment_group=label,
            **outcome,
        )
        for i, outcome in enumerate(outcomes)
    ]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that runs a query on the example tables and returns its sorted rows.

    The rows can optionally be filtered to one experiment.
    """
    raw_events = [
        event("steady"),
        event("by calendar", cohort_date="Sep-2015", payment_made_flag=0),
        event("by calendar", cohort_date="Dec-2018"),
        event(
            "broken",
            cohort_date="Jan-2019",
            experiment_group="treatment",
            credit_score=None,
        ),
        event("broken", experiment_group="treatment", payment_made_flag=0),
        event(
            "in both",
            cohort_date="Jan-2019",
            experiment_group="treatment",
            payment_made_flag=0,
        ),
        event("in both"),
        event("treated", experiment_group="treatment"),
    ]
    archived_events = [
        *arm(1, "control", 3, payers=1, severe=1),
        *arm(1, "treatment", 7, payers=5, severe=2),
        *arm(2, "control", 4, payers=1, unknown=1),
        *arm(2, "treatment", 5, payers=3, unknown=1),
        # 1/99 just exceeds 1.05/104.
        *arm(3, "control", 104, payers=0, severe=1),
        *arm(3, "treatment", 99, payers=0, severe=1),
        # 1/101 is below 1.05/106, but after rounding, 0.0099 is above 1.05 * 0.0094.
        *arm(4, "control", 106, payers=0, severe=1),
        *arm(4, "treatment", 101, payers=0, severe=1),
    ]
    assignment_days = {"a": 0, "b": 0, "c": 1, "x": 0, "y": 0, "z": 1}
    assignments = [
        dict(
            experiment_id=9,
            borrower_id=borrower_id,
            experiment_group="control" if borrower_id in "abc" else "treatment",
            assigned_at=day(offset),
        )
        for borrower_id, offset in assignment_days.items()
    ]
    payment_data = [("a", 2, 5.0), ("a", 3, 7.0), ("b", 10, 9.0), ("c", 2, 0.0)]
    payment_data += [("x", 0, 4.0), ("y", 4, 6.0), ("stranger", 20, 1.0)]
    payments = [
        dict(
            payment_id=i,
            borrower_id=borrower_id,
            paid_at=day(offset),
            posted_at=day(offset),
            amount=amount,
        )
        for i, (borrower_id, offset, amount) in enumerate(payment_data)
    ]
    tables = {
        "raw_experiment_events": raw_events,
        "archived_events": archived_events,
        "experiments": [dict(experiment_id=9, window_days=10)],
        "assignments": assignments,
        "payments": [*payments, payments[0]],
        "arrears_snapshots": [
            dict(
                borrower_id=borrower_id,
                snapshot_date=day(offset).date(),
                days_past_due=arrears,
            )
            for borrower_id, offset, arrears in [
                ("a", 5, 59),
                ("b", 9, 60),
                ("c", 0, 90),
            ]
        ],
        "outreach_messages": [
            dict(
                message_id=i,
                borrower_id=borrower_id,
                contact_id=1,
                channel="sms",
                sent_at=START_TIME,
            )
            for i, borrower_id in enumerate("xy")
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def collect_rows(name, experiment_id=None):
        rows = QUERIES[name](spark, data_dir).collect()
        if experiment_id is None:
            return sorted(row[:] for row in rows)
        return sorted(row[1:] for row in rows if row.experiment_id == experiment_id)

    return collect_rows


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("absolute_lifts", (0.3333, 0.7143, 0.381)),
        ("relative_lifts", (0.3333, 1.1429)),
        ("z_scores", (0.381, 1.1269)),
        ("confidence_intervals", (0.381, -0.2816, 1.0436)),
        ("guardrail_checks", (0.3333, 0.2857, True)),
        ("recovered_money", (3.33, 7.14, 10.0, 50.0)),
    ],
)
def test_published_metrics_are_rounded(rows_of, name, expected):
    assert rows_of(name, 1) == [expected]


def test_guardrail_is_evaluated_before_rounding(rows_of):
    edge_cases = rows_of("guardrail_checks")[2:]
    assert edge_cases == [(3, 0.0096, 0.0101, False), (4, 0.0094, 0.0099, True)]


def test_borrower_counts_and_lift_per_dedup_policy(rows_of):
    assert [row[:4] for row in rows_of("cleaning_sensitivity")] == [
        ("calendar_order", 2, 2, -0.5),
        ("drop_conflicts", 2, 1, 0.5),
        ("standard", 2, 2, 0.0),
        ("validate_first", 2, 3, pytest.approx(1 / 3 - 1 / 2)),
    ]


def test_lift_bounds_account_for_missing_outcomes(rows_of):
    (row,) = rows_of("missing_outcome_bounds", 2)
    assert row == pytest.approx((1 / 4, 1 / 5, 3 / 5 - 2 / 4, 4 / 5 - 1 / 4, True))


def test_sample_size_matches_power_formula(rows_of):
    # (1.96 + 0.8416)^2 * 0.6 * 0.4 * (1 / 0.3 + 1 / 0.7) / 0.02^2 = 22,425.9
    (row,) = rows_of("sample_size_plan", 1)
    assert row == (10, 0.6, pytest.approx(0.9471, abs=1e-4), 22_426, 22_416)


def test_within_household_correlation_increases_standard_error(rows_of):
    # Residuals by household: 2/3, -1/3, -1/3 in control; (1/3 + 1/3), -2/3 in treatment.
    (row,) = rows_of("household_robust_lift", 9)
    assert row[:4] == pytest.approx((5, 1 / 3, math.sqrt(12) / 9, math.sqrt(14) / 9))


def test_outcome_window_includes_start_and_excludes_end(rows_of):
    assert rows_of("window_outcomes", 9) == [
        ("a", "control", 1, day(2), 12.0, 0),
        ("b", "control", 0, None, 0.0, 1),
        ("c", "control", 0, None, 0.0, None),
        ("x", "treatment", 1, day(0), 4.0, None),
        ("y", "treatment", 1, day(4), 6.0, None),
        ("z", "treatment", 0, None, 0.0, None),
    ]


def test_payment_curves_step_at_each_first_payment(rows_of):
    assert rows_of("time_to_payment_curve", 9) == [
        ("control", 2, 3, 1, pytest.approx(1 / 3)),
        ("treatment", 0, 3, 1, pytest.approx(1 / 3)),
        ("treatment", 4, 2, 1, pytest.approx(2 / 3)),
    ]


def test_sequential_test_is_evaluated_at_each_window_end(rows_of):
    # The variances are 1/8 and 4/27.
    assert rows_of("sequential_monitor", 9) == [
        (day(10).date(), 2, 2, 0.5, pytest.approx(0.02374, abs=1e-5), False),
        (
            day(11).date(),
            3,
            3,
            pytest.approx(1 / 3),
            pytest.approx(-0.00562, abs=1e-5),
            False,
        ),
    ]


def test_segments_containing_all_borrowers_match_overall_result(rows_of):
    rows = rows_of("segment_scan", 1)
    assert [row[1] for row in rows] == ["Low Balance (<10K)", "Near-Prime", "0", "QA"]
    for row in rows:
        assert row[2:] == pytest.approx(
            (3, 7, 8 / 21, 1.1269, 0.2598, 0.2598, False), abs=1e-4
        )


def test_reconciliation_counts_each_payment_once(rows_of):
    rows = rows_of("payment_reconciliation")
    assert [((date - START_TIME.date()).days, *rest) for date, *rest in rows] == [
        (0, "counted_once", 1, 4.0, 4.0),
        (2, "counted_once", 1, 5.0, 5.0),
        (2, "no_amount", 1, 0.0, 0.0),
        (3, "counted_once", 1, 7.0, 7.0),
        (4, "counted_once", 1, 6.0, 6.0),
        (10, "outside_window", 1, 9.0, 0.0),
        (20, "not_enrolled", 1, 1.0, 0.0),
    ]


def test_exact_sampling_returns_requested_sizes(spark, sample_dir):
    rows = QUERIES["sample_exact"](spark, sample_dir).collect()
    assert Counter(row.seed for row in rows) == {1: 40, 2: 25, 3: 15}


@pytest.mark.parametrize(
    ("name", "clean", "expected"),
    [
        ("planted_duplicates", "staged_events", (40, 0, 0)),
        ("planted_blanks", "staged_events", (0, 8, 0)),
        ("planted_bad_labels", "staged_events", (0, 0, 15)),
        ("fault_injection", "staged_events", (40, 8, 15)),
        ("prepared_events", "drawn_events", (40, 8, 15)),
    ],
)
def test_fault_injection_adds_expected_defect_counts(
    spark, sample_dir, name, clean, expected
):
    count_exprs = [
        "count(*)",
        "count_if(coalesce(credit_score, loan_balance, annual_income) IS NULL)",
        "count_if(experiment_group NOT IN ('control', 'treatment'))",
    ]
    dfs = (QUERIES[query](spark, sample_dir) for query in (name, clean))
    after, before = (df.selectExpr(*count_exprs).first() for df in dfs)
    assert tuple(a - b for a, b in zip(after, before)) == expected


def test_assigns_all_late_loans_and_rounds_control_size_down_per_stratum(
    spark, sample_dir
):
    stratum_sizes = Counter(
        row.fico_bucket for row in QUERIES["late_cohort"](spark, sample_dir).collect()
    )
    assigned = QUERIES["stratified_assign"](spark, sample_dir).collect()
    control_sizes = Counter(
        row.fico_bucket for row in assigned if row.experiment_group == "control"
    )
    assert (
        len(assigned)
        == stratum_sizes.total()
        == QUERIES["drawn_events"](spark, sample_dir).count()
    )
    assert control_sizes == {
        stratum: size // 2 for stratum, size in stratum_sizes.items()
    }
