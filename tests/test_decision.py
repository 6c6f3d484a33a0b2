"""Tests for the z-test and experiment verdict against hand-calculated results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from armslength import ExperimentSpec, analyze
from armslength.operators.arms import round_result
from tests.comparing import assert_same_rows

METRIC_COLUMNS = [
    "absolute_lift",
    "relative_lift_pct",
    "z_score",
    "ci_lower",
    "ci_upper",
]
NULL_METRICS = (None,) * 5

# Each arm is a tuple of counts: (borrowers, payers, severely delinquent borrowers).
CASES = {
    "large win": (
        (12903, 5663, 2484),
        (12900, 6780, 2002),
        (0.0867, 0.1975, 13.9343, 0.0745, 0.0989, "YES", "SHIP IT"),
    ),
    "guardrail at its limit": (
        (1000, 400, 200),
        (1000, 500, 210),
        (0.1, 0.25, 4.4947, 0.0564, 0.1436, "YES", "SHIP IT"),
    ),
    "guardrail fails": (
        (1000, 400, 200),
        (1000, 500, 211),
        (0.1, 0.25, 4.4947, 0.0564, 0.1436, "YES", "RUN LONGER"),
    ),
    "loss": (
        (1000, 500, 200),
        (1000, 400, 200),
        (-0.1, -0.2, -4.4947, -0.1436, -0.0564, "YES", "DO NOT SHIP"),
    ),
    "just below the critical value": (
        (1000, 400, 200),
        (1000, 443, 200),
        (0.043, 0.1075, 1.9472, -0.0003, 0.0863, "NO", "RUN LONGER"),
    ),
    "just above the critical value": (
        (1000, 400, 200),
        (1000, 444, 200),
        (0.044, 0.11, 1.9921, 0.0007, 0.0873, "YES", "SHIP IT"),
    ),
    "nobody pays": (
        (100, 0, 0),
        (100, 0, 0),
        (0, None, None, 0, 0, "NO", "RUN LONGER"),
    ),
    "everybody pays": (
        (100, 100, 0),
        (100, 100, 0),
        (0, 0, None, 0, 0, "NO", "RUN LONGER"),
    ),
    "no control pays": (
        (100, 0, 0),
        (100, 20, 0),
        (0.2, None, 4.714, 0.1168, 0.2832, "YES", "SHIP IT"),
    ),
    "one arm": ((100, 40, 20), (0, 0, 0), (*NULL_METRICS, "NO", "RUN LONGER")),
    "no borrowers": ((0, 0, 0), (0, 0, 0), (*NULL_METRICS, "NO", "RUN LONGER")),
}


def borrowers(spark, control, treatment):
    arms = [
        spark.range(size).selectExpr(
            f"'{arm}' AS experiment_group",
            f"int(id < {n_payers}) AS payment_made_flag",
            f"int(id < {n_severe}) AS rolled_to_severe",
            "payment_made_flag * 2.5D AS effective_recovery",
        )
        for arm, (size, n_payers, n_severe) in (
            ("control", control),
            ("treatment", treatment),
        )
    ]
    return arms[0].union(arms[1])


@pytest.mark.parametrize("case", CASES)
def test_metrics_and_verdict_match_expected(spark, case):
    control, treatment, expected = CASES[case]
    result = round_result(analyze(borrowers(spark, control, treatment)))
    assert result.select(
        *METRIC_COLUMNS, "statistically_significant", "verdict"
    ).collect() == [expected]


def test_rounds_half_away_from_zero(spark):
    result = round_result(analyze(borrowers(spark, (32, 1, 0), (160, 0, 69)))).first()
    assert (result.payment_rate_control, result.absolute_lift) == (0.0313, -0.0313)
    assert result.severe_rate_treatment == 0.4313


arm_counts = st.tuples(st.integers(30, 60), st.integers(1, 29), st.integers(0, 30))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(first=arm_counts, second=arm_counts)
def test_swapping_arms_negates_lift_and_z_score(spark, first, second):
    original = analyze(borrowers(spark, first, second)).first()
    swapped = analyze(borrowers(spark, second, first)).first()
    assert swapped.absolute_lift == pytest.approx(-original.absolute_lift)
    assert swapped.z_score == pytest.approx(-original.z_score)


def test_groups_are_analyzed_independently(spark):
    win_df, loss_df = (
        borrowers(spark, *CASES[case][:2]) for case in ("guardrail fails", "loss")
    )
    df = win_df.withColumn("site", lit("north")).union(
        loss_df.withColumn("site", lit(None))
    )
    result = analyze(df, by=["site"])
    assert_same_rows(result.filter("site = 'north'").drop("site"), analyze(win_df))
    assert_same_rows(result.filter("site IS NULL").drop("site"), analyze(loss_df))


def test_spec_configures_column_names_and_thresholds(spark):
    visits = borrowers(spark, *CASES["guardrail fails"][:2]).toDF(
        "side", "buy", "quit", "spend"
    )
    visits = visits.replace({"control": "old", "treatment": "new"})
    spec_kwargs = {"arm": "side", "control": "old", "treatment": "new"}
    spec_kwargs |= {"primary": "buy", "guardrail": "quit", "value": "spend"}

    def get_verdict(**thresholds):
        return (
            analyze(visits, spec=ExperimentSpec(**spec_kwargs, **thresholds))
            .first()
            .verdict
        )

    assert get_verdict() == "RUN LONGER"
    assert get_verdict(guardrail_ratio=1.1) == "SHIP IT"
    assert get_verdict(guardrail_ratio=1.1, critical_z=5) == "RUN LONGER"
