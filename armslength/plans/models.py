"""Queries that train, apply and evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from armslength.analysis import models
from armslength.plans import inputs
from armslength.sources.warehouse import Relation, Warehouse

SEVERE_RISK_MODEL = Relation("models", "severe_risk")


def scorecard_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration and ranking performance of the rule-based scorecards.

    Returns one row per scorecard, over borrowers with a known outcome. This is the baseline for
    trained models.
    """
    return models.evaluate_scorecards(inputs.staged(spark, data_dir))


def logistic_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on payment odds, controlling for score, balance and risk.

    Returns one row per term. Score is centered at 700 and measured in units of 100 points, and
    balance in units of $10,000.
    """
    return models.treatment_odds(inputs.staged(spark, data_dir))


def payment_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each borrower's out-of-fold payment probability.

    A replacement for the payment scorecard. All borrowers are scored, including those with missing
    features or an unknown outcome.
    """
    return models.score_payment_propensity(
        models.cross_fit_probabilities(inputs.staged(spark, data_dir))
    )


def uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borrower's treatment uplift and select the top half for outreach.

    High payment propensity does not imply high uplift. A borrower's own outcome is never used to
    estimate their ``uplift``.
    """
    return models.uplift(models.cross_fit_probabilities(inputs.staged(spark, data_dir)))


def doubly_robust_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the doubly robust lift, using a payment model to reduce its standard error.

    Always returns one row. The model removes the variance explained by covariates, and
    randomization prevents model errors from biasing the lift.
    """
    return models.estimate_doubly_robust_lift(
        models.cross_fit_probabilities(inputs.staged(spark, data_dir))
    )


def severe_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the severe risk model on past control arms, publish it and score current borrowers.

    The model predicts risk under the standard reminder. It uses only features known at enrollment,
    and no outcomes from the main experiment.
    """
    model_df = models.train_severe_risk(inputs.staged_archive(spark, data_dir))
    published_model_df = Warehouse.scratch(spark).publish(SEVERE_RISK_MODEL, model_df)
    return models.score_severe_risk(inputs.staged(spark, data_dir), published_model_df)
