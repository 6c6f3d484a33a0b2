"""Test column expressions on boundary values and edge cases."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from armslength.functions import inference, lending, parsing, rules
from armslength.functions.randomness import bernoulli, fingerprint, uniform


def evaluate_column_function(spark, function, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, schema)
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


def assert_function_outputs(spark, function, schema, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, schema, cases)))
        == cases
    )


def test_to_number_accepts_only_finite_decimals(spark):
    accepted = {
        " 12.5 ": 12.5,
        "1e3": 1000.0,
        "1E-2": 0.01,
        "5.": 5.0,
        ".5": 0.5,
        "+7": 7.0,
    }
    rejected = [
        None,
        "",
        "abc",
        "NaN",
        "inf",
        "1e999",
        "1,000",
        "12d",
        "1_000",
        "１２",
        "5\n",
        "\t5",
    ]
    assert_function_outputs(
        spark, parsing.to_number, "text STRING", accepted | dict.fromkeys(rejected)
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789.eE+- ", max_size=6), min_size=100, max_size=200))
def test_to_number_matches_python_float_parsing(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert_function_outputs(
        spark,
        parsing.to_number,
        "text STRING",
        {text: parse_finite_float(text) for text in texts},
    )


def test_percent_sign_is_dropped_without_scaling(spark):
    cases = {"13.5%": 13.5, "13.5": 13.5, " 13.5 % ": 13.5, "%": None}
    assert_function_outputs(spark, parsing.parse_percent, "text STRING", cases)


def test_normalize_label_only_lowercases_and_trims_spaces(spark):
    cases = {
        " TrEaTmEnT ": "treatment",
        "control\t": "control\t",
        "CTRL": "ctrl",
        None: None,
    }
    assert_function_outputs(spark, parsing.normalize_label, "text STRING", cases)


def test_parse_month_requires_exact_format(spark):
    accepted = {"Dec-2018": date(2018, 12, 1), "Jan-1900": date(1900, 1, 1)}
    rejected = [
        None,
        "dec-2018",
        "DEC-2018",
        "Dec-18",
        "Dec-1899",
        "Dec-2018 ",
        "Sept-2018",
    ]
    assert_function_outputs(
        spark, parsing.parse_month, "text STRING", accepted | dict.fromkeys(rejected)
    )


def test_null_score_maps_to_unknown_bucket_and_subprime_tier(spark):
    buckets = {
        750.0: "prime",
        749.0: "near_prime",
        670.0: "near_prime",
        669.0: "subprime",
    }
    assert_function_outputs(
        spark, lending.fico_bucket, "score DOUBLE", buckets | {None: "unknown"}
    )
    tiers = {
        750.0: "Prime",
        749.0: "Near-Prime",
        670.0: "Near-Prime",
        669.0: "Subprime",
    }
    assert_function_outputs(
        spark, lending.fico_tier, "score DOUBLE", tiers | {None: "Subprime"}
    )


def test_balance_tier_lower_bounds_are_inclusive(spark):
    low = "Low Balance (<10K)"
    mid = "Mid Balance (10-25K)"
    high = "High Balance (25K+)"
    cases = {None: low, 9999.99: low, 10000.0: mid, 24999.99: mid, 25000.0: high}
    assert_function_outputs(spark, lending.balance_tier, "balance DOUBLE", cases)


def test_risk_flag_uses_exclusive_thresholds_and_is_never_null(spark):
    safe = [(620.0, 35.0, 2.0), (700.0, None, None), (None, None, None)]
    risky = [(619.0, None, None), (700.0, 35.01, 0.0), (700.0, 10.0, 3.0)]
    cases = dict.fromkeys(safe, 0) | dict.fromkeys(risky, 1)
    assert_function_outputs(
        spark, lending.high_risk, "score DOUBLE, debt DOUBLE, prior DOUBLE", cases
    )


def test_gated_value_is_zero_unless_flag_is_set(spark):
    cases = {(50.0, 1): 50.0, (-5.0, 1): -5.0, (50.0, 0): 0.0, (50.0, None): 0.0}
    assert_function_outputs(spark, rules.gated_value, "amount DOUBLE, flag INT", cases)


def test_payment_scorecard(spark):
    cases = {
        ("prime", False, 20000.0): 0.55,
        ("prime", True, 20000.01): 0.58,
        ("near_prime", True, None): 0.55,
        ("subprime", None, 30000.0): 0.35,
        ("unknown", True, 100.0): 0.48,
    }
    scores = evaluate_column_function(
        spark, lending.payment_score, "b STRING, t BOOLEAN, x DOUBLE", cases
    )
    assert scores == pytest.approx(list(cases.values()), abs=1e-12)


def test_severe_scorecard_allows_payer_scores_below_lower_bound(spark):
    cases = {
        ("subprime", False, 0): 0.45,
        ("subprime", True, None): 0.42,
        ("unknown", True, 0): 0.27,
        ("subprime", False, 1): 0.02,
    }
    scores = evaluate_column_function(
        spark, lending.severe_score, "b STRING, t BOOLEAN, paid INT", cases
    )
    assert scores == pytest.approx(list(cases.values()), abs=1e-12)


def test_scorecard_is_clamped_to_bounds(spark):
    def score(x):
        return rules.apply_scorecard(
            0.5, [(x > 0, 0.9), (x < 0, -0.9)], bounds=(0.1, 0.8)
        )

    assert_function_outputs(spark, score, "x INT", {1: 0.8, -1: 0.1, 0: 0.5, None: 0.5})


def test_p_value_matches_complementary_error_function(spark):
    z_scores = [step / 20 for step in range(-700, 700)]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate_column_function(
        spark, inference.two_sided_p, "z DOUBLE", z_scores
    )
    assert actual == pytest.approx(expected, abs=1e-14, rel=0)
    assert actual == pytest.approx(expected, abs=0, rel=1e-7)
    assert_function_outputs(
        spark, inference.two_sided_p, "z DOUBLE", {0.0: 1.0, 1e200: 0.0, None: None}
    )


def test_fingerprint_distinguishes_null_positions(spark):
    pairs = [(None, "a"), ("a", None), ("a", ""), ("", "a"), (None, None)]
    assert len(
        set(evaluate_column_function(spark, fingerprint, "x STRING, y STRING", pairs))
    ) == len(pairs)


def test_draws_are_uniform_and_independent_across_seeds_and_purposes(spark):
    n = 200_000
    draws = spark.range(n).select(
        uniform(42, "arm", "id").alias("u"),
        uniform(43, "arm", "id").alias("other_seed"),
        uniform(42, "payment", "id").alias("other_purpose"),
        bernoulli(lit(0.3), 42, "flag", "id").alias("flag"),
        "id",
    )
    mean, flag_rate, *correlations = draws.selectExpr(
        "avg(u)",
        "avg(flag)",
        "corr(u, other_seed)",
        "corr(u, other_purpose)",
        "corr(u, id)",
    ).first()
    assert [mean, flag_rate] == pytest.approx([0.5, 0.3], abs=2 / math.sqrt(n))
    assert correlations == pytest.approx([0, 0, 0], abs=4 / math.sqrt(n))


def test_constant_column_has_exactly_zero_variance(spark):
    constant_df = spark.range(1001, numPartitions=7).select(lit(0.1).alias("x"))
    assert constant_df.agg(inference.sample_variance("x")).first()[0] == 0.0
