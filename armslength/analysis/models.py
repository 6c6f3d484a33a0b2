"""Train payment and risk models, and evaluate the rule-based scorecards."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, exp, expr, lit, pmod, sqrt

from armslength.analysis.preparation import with_scores
from armslength.analysis.staging import with_segments
from armslength.functions import lending
from armslength.functions.randomness import random_bits
from armslength.operators.arms import arm_difference, aggregate_by_arm
from armslength.operators.logistic import fit_logistic, predict
from armslength.operators.ranking import row_numbers
from armslength.operators.reshape import complete_key_combinations
from armslength.sources.storage import materialize, temporary_steps
from armslength.spec import DEFAULT_SEED

NUM_FOLDS = 5

# Mild L2 regularization keeps coefficients finite on small or imbalanced samples. Its effect
# diminishes as the sample grows.
RIDGE_PENALTY = 4.0

# Features on roughly unit scales. Scaling is fixed rather than fitted, to avoid leakage between
# borrowers. Sentinel values, such as a debt ratio of -1 or 999, are treated as missing.
_NUMERIC_FEATURES = {
    "score": "(credit_score - 700) / 50",
    "debt": "if(debt_to_income BETWEEN 0 AND 100, (debt_to_income - 20) / 10, NULL)",
    "rate": "(int_rate - 14) / 5",
    "balance": "ln(loan_balance / 12000)",
    "income": "ln(annual_income / 65000)",
    "delinquencies": "prior_delinquency / 2",
}
_FEATURE_CLIP_LIMIT = 4
_INDICATOR_FEATURES = {
    "prime": f"credit_score >= {lending.PRIME_SCORE}",
    "subprime": f"credit_score < {lending.NEAR_PRIME_SCORE}",
    "high_balance": f"loan_balance >= {lending.HIGH_BALANCE}",
    "low_balance": f"loan_balance < {lending.MID_BALANCE}",
}
_FEATURES = (*_NUMERIC_FEATURES, *_INDICATOR_FEATURES)
_TERMS = ("intercept", *_FEATURES, *[f"{name}_missing" for name in _NUMERIC_FEATURES])
_PREDICTION_TOLERANCE = 0.03


def build_features(staged: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` and clipped, non-null features that use no outcome columns."""
    terms = {"intercept": "1"} | {
        name: f"if({rule}, 1, 0)" for name, rule in _INDICATOR_FEATURES.items()
    }
    for name, scaled in _NUMERIC_FEATURES.items():
        terms[name] = (
            f"least(greatest(coalesce({scaled}, 0), -{_FEATURE_CLIP_LIMIT}), {_FEATURE_CLIP_LIMIT})"
        )
        terms[f"{name}_missing"] = f"int(({scaled}) IS NULL)"
    return staged.select(
        *passthrough_cols, *[expr(f"{terms[name]} AS {name}") for name in _TERMS]
    )


def cross_fit_probabilities(staged: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predict each borrower's payment probability in both arms: ``if_control`` and ``if_treated``.

    Borrowers are hashed into folds by id, and each is scored by the model that held out their fold.
    """
    passthrough_cols = ["borrower_id", "experiment_group", "payment_made_flag"]
    fold = pmod(random_bits(seed, "fold", "borrower_id"), lit(NUM_FOLDS)).cast("int")
    features = materialize(
        build_features(staged, *passthrough_cols, fold.alias("fold"))
    )
    fits = fit_logistic(
        features,
        _payment_terms(treated="experiment_group = 'treatment'"),
        "payment_made_flag",
        fold="fold",
        folds=NUM_FOLDS,
        ridge=RIDGE_PENALTY,
        tolerance=_PREDICTION_TOLERANCE,
    )
    models = [fit.coefficients for fit in fits]
    return features.select(
        *passthrough_cols,
        predict(_payment_terms(treated="false"), models, "fold").alias("if_control"),
        predict(_payment_terms(treated="true"), models, "fold").alias("if_treated"),
    )


def score_payment_propensity(probabilities: DataFrame) -> DataFrame:
    """Select the ``cross_fit_probabilities`` prediction for each borrower's assigned arm."""
    return probabilities.selectExpr(
        "borrower_id",
        "payment_made_flag",
        "if(experiment_group = 'treatment', if_treated, if_control) AS pay_probability",
    )


def uplift(probabilities: DataFrame) -> DataFrame:
    """Compute each borrower's predicted uplift and flag the top half as ``targeted``."""
    uplifts = probabilities.selectExpr(
        "borrower_id", "experiment_group", "if_treated - if_control uplift"
    )
    ranked = row_numbers(uplifts, [], [desc("uplift"), "borrower_id"])
    return ranked.selectExpr(*uplifts.columns, "place <= group_size DIV 2 AS targeted")


def estimate_doubly_robust_lift(probabilities: DataFrame) -> DataFrame:
    """Estimate lift by augmented inverse propensity weighting (AIPW).

    The estimate is unbiased even if the model is misspecified. A borrower's score is the predicted
    uplift plus their residual divided by their arm's share. That share is known only after
    aggregation, so the score's moments are derived from those of its two components.
    """
    components = probabilities.filter("payment_made_flag IS NOT NULL").selectExpr(
        "experiment_group",
        "payment_made_flag AS paid",
        "if_treated - if_control AS gain",
        "if(experiment_group = 'treatment', paid - if_treated, if_control - paid) AS residual",
    )
    arm_stats = aggregate_by_arm(
        components,
        n=count("*"),
        rate=avg("paid"),
        gain=F.sum("gain"),
        gain_squares=expr("sum(gain * gain)"),
        residual=avg("residual"),
        cross=expr("avg(gain * residual)"),
        residual_squares=expr("avg(residual * residual) / count(*)"),
    )

    def sum_arms(metric: str) -> Column:
        return col(f"{metric}_ctrl") + col(f"{metric}_trt")

    n = sum_arms("n")
    mean = sum_arms("gain") / n + sum_arms("residual")
    mean_square = (
        sum_arms("gain_squares") / n
        + 2 * sum_arms("cross")
        + n * sum_arms("residual_squares")
    )
    variance = F.abs(mean_square - mean * mean) / (n - 1)
    return arm_stats.select(
        expr("coalesce(n_ctrl, 0) + coalesce(n_trt, 0)").alias("n"),
        arm_difference("rate").alias("raw_lift"),
        mean.alias("adjusted_lift"),
        sqrt(variance).alias("std_error"),
    )


@temporary_steps()
def train_severe_risk(staged: DataFrame) -> DataFrame:
    """Train a severe delinquency model on the control arm and return (term, coefficient) rows."""
    label = "rolled_to_severe"
    controls = materialize(
        build_features(staged.filter("experiment_group = 'control'"), label)
    )
    (fit,) = fit_logistic(
        controls, _TERMS, label, ridge=RIDGE_PENALTY, tolerance=_PREDICTION_TOLERANCE
    )
    model = pa.table({"term": _TERMS, "coefficient": fit.coefficients})
    return staged.sparkSession.createDataFrame(model)


def score_severe_risk(staged: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each borrower's ``severe_risk`` under the standard reminder using a stored model."""
    coefficients = dict(model.select("term", "coefficient").collect())
    if set(coefficients) != set(_TERMS):
        raise ValueError(
            "The stored model has other terms than this version scores; retrain it."
        )
    passthrough_cols = ["borrower_id", "experiment_group"]
    risk = predict(_TERMS, [[coefficients[name] for name in _TERMS]])
    return build_features(staged, *passthrough_cols).select(
        *passthrough_cols, risk.alias("severe_risk")
    )


@temporary_steps()
def treatment_odds(staged: DataFrame) -> DataFrame:
    """Fit an unregularized logistic regression of payment and return its odds ratios.

    All estimates are null if there is no unique finite solution. Borrowers are pre-aggregated by
    features and outcome, so each iteration scans only the grouped counts.
    """
    terms = {
        "intercept": "1",
        "treated": "experiment_group = 'treatment'",
        "credit_score": "(credit_score - 700) / 100",
        "loan_balance": "loan_balance / 10000",
        "high_risk_flag": "high_risk_flag",
    }
    input_cols = ["experiment_group", "credit_score", "loan_balance", "high_risk_flag"]
    pattern_counts = materialize(
        with_segments(staged).groupBy(*input_cols, "payment_made_flag").count()
    )
    (fit,) = fit_logistic(
        pattern_counts, list(terms.values()), "payment_made_flag", weight="count"
    )
    nulls = pa.nulls(len(terms), pa.float64())
    table = pa.table(
        {
            "term": list(terms),
            "coefficient": fit.coefficients if fit.converged else nulls,
            "std_error": fit.std_errors if fit.converged else nulls,
        }
    )
    return staged.sparkSession.createDataFrame(table).withColumn(
        "odds_ratio", exp("coefficient")
    )


def evaluate_scorecards(staged: DataFrame) -> DataFrame:
    """Compute calibration, Brier score and AUC for both scorecards against observed outcomes.

    Scores have two decimal places, so AUC is computed from at most 101 buckets rather than pairwise.
    """
    score_window = Window.partitionBy("scorecard").orderBy("score")
    evaluation = (
        with_scores(staged)
        .selectExpr(
            "stack(2, 'payment', payment_score, payment_made_flag,"
            " 'severe', severe_score, rolled_to_severe) AS (scorecard, score, flag)"
        )
        .filter("flag IS NOT NULL")
        .groupBy("scorecard", expr("rint(score * 100) / 100").alias("score"))
        .agg(expr("count_if(flag = 1) AS hits"), expr("count_if(flag = 0) AS misses"))
        .withColumn("outranked", F.sum("misses").over(score_window) - col("misses") / 2)
        .groupBy("scorecard")
        .agg(
            expr("sum(hits + misses) AS n"),
            expr("sum(score * (hits + misses)) / sum(hits + misses) AS mean_score"),
            expr("sum(hits) / sum(hits + misses) AS observed_rate"),
            expr(
                "sum(hits * pow(1 - score, 2) + misses * pow(score, 2)) / sum(hits + misses)"
            ).alias("brier"),
            expr(
                "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS auc"
            ),
        )
    )
    return complete_key_combinations(
        evaluation, scorecard=["payment", "severe"]
    ).fillna(0, ["n"])


def _payment_terms(treated: str) -> list[str]:
    """Return the base terms, the treatment effect and the treatment-feature interactions."""
    return [
        *_TERMS,
        *[f"{name} * if({treated}, 0.5D, -0.5D)" for name in ("intercept", *_FEATURES)],
    ]
