"""Test fitted models against exact solutions where available, and on held-out data otherwise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from armslength.analysis import models
from armslength.analysis.preparation import with_scores
from armslength.analysis.staging import with_segments
from armslength.analysis.subgroups import find_responder_subgroups
from armslength.functions.randomness import bernoulli
from armslength.operators import logistic
from armslength.plans import inputs
from armslength.plans import models as queries
from armslength.sources.storage import materialize
from tests.comparing import assert_same_rows

TREATMENT_FILTER = "experiment_group = 'treatment'"


@pytest.fixture(scope="module")
def staged(spark, sample_dir):
    return materialize(inputs.staged(spark, sample_dir))


@pytest.fixture(scope="module")
def chances(staged):
    return materialize(models.cross_fit_probabilities(staged))


def join_labelled_borrowers(scores, staged):
    """Join model scores to the features and scorecards of borrowers with a non-null payment flag."""
    labelled_df = with_scores(staged).where("payment_made_flag IS NOT NULL")
    predictions_df = scores.drop("experiment_group", "payment_made_flag")
    return predictions_df.join(labelled_df, "borrower_id").toPandas()


def compute_auc(scores, outcomes):
    n_pos = (outcomes == 1).sum()
    n_neg = (outcomes == 0).sum()
    return (scores.rank()[outcomes == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def compute_observed_lift(pdf):
    return pdf.groupby("experiment_group").payment_made_flag.mean().diff().iloc[1]


@pytest.mark.parametrize(
    "balance", ["loan_balance", "if(hash(borrower_id) % 5000 = 0, 1e11, 9e3)"]
)
def test_logistic_fit_maximizes_likelihood(staged, balance):
    borrowers = staged.withColumn("loan_balance", expr(f"{balance} + loan_balance"))
    fit = models.treatment_odds(borrowers).toPandas()
    pdf = with_segments(borrowers).where("payment_made_flag IS NOT NULL").toPandas()
    design = np.column_stack(
        [
            np.ones(len(pdf)),
            pdf.experiment_group == "treatment",
            (pdf.credit_score - 700) / 100,
            pdf.loan_balance / 10000,
            pdf.high_risk_flag,
        ]
    )
    probs = (1 + np.tanh(design @ fit.coefficient / 2)) / 2
    covariance = np.linalg.inv(design.T * (probs * (1 - probs)) @ design)
    assert list(
        covariance @ design.T @ (pdf.payment_made_flag - probs)
    ) == pytest.approx([0] * 5)
    assert list(fit.std_error) == pytest.approx(list(np.sqrt(np.diag(covariance))))
    assert list(fit.odds_ratio) == pytest.approx(list(np.exp(fit.coefficient)))


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("payment_made_flag", "int(credit_score > 700)"),
        ("payment_made_flag", f"if({TREATMENT_FILTER}, 1, payment_made_flag)"),
        ("payment_made_flag", f"if({TREATMENT_FILTER}, payment_made_flag, 0)"),
        (
            "payment_made_flag",
            "if(credit_score = 715, payment_made_flag, int(credit_score > 715))",
        ),
        ("payment_made_flag", "int(NULL)"),
        ("loan_balance", "credit_score * 3"),
        ("experiment_group", "'treatment'"),
    ],
)
def test_logistic_fit_returns_null_without_unique_mle(staged, column, value):
    fit = models.treatment_odds(staged.withColumn(column, expr(value)))
    assert [row[1:] for row in fit.collect()] == [(None, None, None)] * 5


def test_propensity_model_is_calibrated_and_outperforms_scorecard(staged, chances):
    scores = models.score_payment_propensity(chances)
    assert (
        scores.where("pay_probability > 0 AND pay_probability < 1").count()
        == staged.count()
    )
    pdf = join_labelled_borrowers(scores, staged)
    errors = pdf[["pay_probability", "payment_score"]].sub(
        pdf.payment_made_flag, axis=0
    )
    assert abs(errors.pay_probability.mean()) < 0.005
    assert (errors.pay_probability**2).mean() < (errors.payment_score**2).mean()


def test_cross_fitting_prevents_label_leakage(staged, chances):
    is_selected = (
        col("borrower_id") == staged.dropna().agg(F.min("borrower_id")).first()[0]
    )
    paid = col("payment_made_flag")
    flipped_df = staged.withColumn(
        "payment_made_flag", when(is_selected, 1 - paid).otherwise(paid)
    )
    columns = ["borrower_id", "if_control", "if_treated"]
    changed_df = (
        models.cross_fit_probabilities(flipped_df)
        .select(*columns)
        .exceptAll(chances.select(*columns))
    )
    assert changed_df.count() > 0 and changed_df.where(is_selected).count() == 0


def test_scores_are_independent_of_partitioning_and_later_outcomes(staged, chances):
    modified_df = staged.withColumns(
        {"recovery_amount": lit(0.0), "rolled_to_severe": lit(1)}
    )
    assert_same_rows(
        models.cross_fit_probabilities(modified_df.repartition(5)), chances
    )


def test_uplift_targets_most_responsive_half(staged, chances):
    scores = models.uplift(chances)
    ranked = scores.toPandas().sort_values(
        ["uplift", "borrower_id"], ascending=[False, True]
    )
    assert list(ranked.targeted) == [
        rank < len(ranked) // 2 for rank in range(len(ranked))
    ]
    pdf = join_labelled_borrowers(scores, staged)
    assert pdf.uplift.mean() == pytest.approx(compute_observed_lift(pdf), abs=0.02)
    assert (
        compute_observed_lift(pdf[pdf.targeted])
        - compute_observed_lift(pdf[~pdf.targeted])
        > 0.1
    )


def test_doubly_robust_lift_equals_mean_aipw_score(staged, chances):
    pdf = join_labelled_borrowers(chances, staged)
    paid = pdf.payment_made_flag
    treated = pdf.experiment_group == "treatment"

    def estimate_aipw(control, treatment):
        share = treated.mean()
        residual = np.where(
            treated, (paid - treatment) / share, (control - paid) / (1 - share)
        )
        scores = treatment - control + residual
        return scores.mean(), scores.std() / math.sqrt(len(pdf))

    actual = models.estimate_doubly_robust_lift(chances).first()
    expected = (
        len(pdf),
        compute_observed_lift(pdf),
        *estimate_aipw(pdf.if_control, pdf.if_treated),
    )
    assert tuple(actual) == pytest.approx(expected)
    scorecard_baseline = pdf.payment_score - 0.08 * treated
    assert (
        actual.std_error
        < estimate_aipw(scorecard_baseline, scorecard_baseline + 0.08)[1]
    )


def test_severe_risk_model_trained_on_archive_outperforms_credit_score(
    spark, sample_dir, staged
):
    scores = queries.severe_risk_model(spark, sample_dir)
    assert scores.where("severe_risk BETWEEN 0 AND 1").count() == staged.count()
    pdf = join_labelled_borrowers(scores, staged).query(
        "experiment_group == 'control' and rolled_to_severe >= 0"
    )
    baseline_auc = compute_auc(-pdf.credit_score, pdf.rolled_to_severe)
    assert compute_auc(pdf.severe_risk, pdf.rolled_to_severe) > baseline_auc


def test_scoring_rejects_model_with_mismatched_terms(spark, staged):
    stale_model = spark.createDataFrame(
        [("intercept", 0.0)], "term STRING, coefficient DOUBLE"
    )
    with pytest.raises(ValueError, match="retrain"):
        models.score_severe_risk(staged, stale_model)


def with_synthetic_lift(staged, lift):
    probability = expr(f"0.3 + if({TREATMENT_FILTER}, {lift}, 0)")
    return staged.withColumn(
        "payment_made_flag", bernoulli(probability, 1, "planted", "borrower_id")
    )


def test_synthetic_subgroup_is_detected_and_confirmed(staged):
    borrowers = with_synthetic_lift(staged, "if(loan_balance >= 15000, 0.45, 0)")
    subgroups = find_responder_subgroups(borrowers).collect()
    assert {(row.rule, row.direction, row.confirmed) for row in subgroups} == {
        ("loan_balance >= 15000", "high", True),
        ("(loan_balance < 15000 OR loan_balance IS NULL)", "low", True),
    }


def test_subgroup_is_detected_outside_typical_feature_range(staged):
    scaled_df = staged.withColumn("loan_balance", col("loan_balance") * 100)
    subgroups = find_responder_subgroups(
        with_synthetic_lift(scaled_df, "if(loan_balance >= 1.5e6, 0.45, 0)")
    )
    assert ("loan_balance >= 1500000", True) in {
        (r.rule, r.confirmed) for r in subgroups.collect()
    }


def test_logistic_fit_raises_when_max_scans_exceeded(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_SCANS", 2)
    for query in (queries.logistic_treatment_effect, queries.payment_propensity_model):
        with pytest.raises(ArithmeticError, match="did not converge"):
            query(spark, sample_dir)


def test_logistic_fit_detects_perfect_separation(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_SCANS", 50)
    df = spark.range(-3, 3, 1, 1).selectExpr("id + 0.5 AS x", "int(id >= 0) AS y")
    (fit,) = logistic.fit_logistic(df, ["1", "x"], "y")
    assert fit.finished and not fit.converged


def test_homogeneous_lift_yields_no_confirmed_subgroups(staged):
    subgroups = find_responder_subgroups(with_synthetic_lift(staged, "0.1")).collect()
    assert subgroups and not any(row.confirmed for row in subgroups)


def test_subgroup_rules_are_sql_predicates_matching_reported_counts(staged):
    labelled_df = staged.where("payment_made_flag IS NOT NULL")
    sizes = {
        r.rule: r.discovery_n + r.holdout_n
        for r in find_responder_subgroups(staged).collect()
    }
    assert sizes == {rule: labelled_df.where(rule).count() for rule in sizes}
    assert sum(sizes.values()) == labelled_df.count()
