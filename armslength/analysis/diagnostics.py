"""Randomization checks to run before relying on experiment results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from armslength.analysis.staging import (
    has_required_fields,
    has_valid_arm,
    first_by_dedup_order,
)
from armslength.functions.parsing import normalize_label
from armslength.operators.arms import arm_counts, arm_difference
from armslength.operators.ranking import running_totals
from armslength.operators.reshape import stack, complete_key_combinations
from armslength.spec import OUTREACH_SPEC

# Chi-square critical value for one degree of freedom at p = 0.001.
CHI_SQUARE_THRESHOLD = 10.828

COVARIATES = (
    "loan_balance",
    "int_rate",
    "debt_to_income",
    "credit_score",
    "annual_income",
    "prior_delinquency",
)


def sample_ratio_check(staged: DataFrame, experiments: DataFrame) -> DataFrame:
    """Test each registered experiment for sample ratio mismatch against its ``control_share``."""
    n = col("n_ctrl") + col("n_trt")
    expected_share = col("control_share")
    chi_square = (col("n_ctrl") - n * expected_share) ** 2 / (
        n * expected_share * (1 - expected_share)
    )
    return (
        arm_counts(staged, ["experiment_id"])
        .join(experiments.select("experiment_id", "control_share"), "experiment_id")
        .withColumns(
            {
                "observed_share": col("n_ctrl") / n,
                "chi_square": chi_square,
                "mismatch": chi_square > CHI_SQUARE_THRESHOLD,
            }
        )
    )


def covariate_balance(staged: DataFrame) -> DataFrame:
    """Compute each covariate's standardized mean difference and KS distance between the arms.

    Both are derived from counts per distinct value, so the input is scanned only once.
    """
    values = stack(
        staged, COVARIATES, ["experiment_group"], "covariate", "value", "double"
    )
    counts = arm_counts(values, ["covariate", "value"]).selectExpr(
        "*", "n_ctrl * value AS sum_ctrl", "n_trt * value AS sum_trt"
    )
    sum_cols = ["n_ctrl", "n_trt", "sum_ctrl", "sum_trt"]
    cumulative = running_totals(counts, ["covariate"], ["value"], sum_cols)
    cdf_ctrl, cdf_trt = (
        try_divide(f"n_{arm}_upto", f"n_{arm}_total") for arm in ("ctrl", "trt")
    )
    balance = cumulative.groupBy("covariate").agg(
        *_weighted_moments("ctrl"),
        *_weighted_moments("trt"),
        F.max(F.abs(cdf_trt - cdf_ctrl)).alias("ks_distance"),
    )
    pooled_std = sqrt((col("var_ctrl") + col("var_trt")) / 2)
    return (
        complete_key_combinations(balance, covariate=COVARIATES)
        .fillna(0, ["n_ctrl", "n_trt"])
        .select(
            "covariate",
            "n_ctrl",
            "n_trt",
            "mean_ctrl",
            "mean_trt",
            try_divide(arm_difference("mean"), pooled_std).alias("std_difference"),
            "ks_distance",
        )
    )


def arm_conflicts(archive: DataFrame) -> DataFrame:
    """Find borrowers recorded in both arms of an experiment, and the arm kept by staging."""
    label = normalize_label(col("experiment_group"))
    return (
        archive.filter("borrower_id IS NOT NULL")
        .groupBy("borrower_id", "experiment_id")
        .agg(
            count_if(label == OUTREACH_SPEC.control).alias("control_rows"),
            count_if(label == OUTREACH_SPEC.treatment).alias("treatment_rows"),
            first_by_dedup_order(
                when(has_required_fields() & has_valid_arm(), label)
            ).alias("staged_arm"),
        )
        .filter("control_rows > 0 AND treatment_rows > 0")
        .select(
            "experiment_id",
            "borrower_id",
            "control_rows",
            "treatment_rows",
            "staged_arm",
        )
    )


def experiment_overlap(staged: DataFrame) -> DataFrame:
    """Cross-tabulate arms and test independence for each pair of experiments sharing borrowers.

    To avoid a self-join, each borrower's assignments are collected into an array, which staging
    limits to one entry per experiment. Identical arrays are counted, and only the distinct ones
    are exploded into contingency table cells.
    """
    assignment = struct(
        "experiment_id", (col("experiment_group") == "treatment").alias("treated")
    )
    pattern_counts = (
        staged.groupBy("borrower_id")
        .agg(sort_array(collect_list(assignment)).alias("seats"))
        .filter("size(seats) > 1")
        .groupBy("seats")
        .agg(count("*").alias("n"))
    )
    contingency_tables = (
        pattern_counts.selectExpr("n", "seats", "posexplode(seats) AS (i, a)")
        .selectExpr("n", "a", "explode(slice(seats, i + 2, size(seats))) AS b")
        .groupBy(
            col("a.experiment_id").alias("experiment_a"),
            col("b.experiment_id").alias("experiment_b"),
        )
        .agg(
            expr("sum(n) AS n_shared"),
            expr("sum(if(NOT a.treated AND NOT b.treated, n, 0)) AS cc"),
            expr("sum(if(NOT a.treated AND b.treated, n, 0)) AS ct"),
            expr("sum(if(a.treated AND NOT b.treated, n, 0)) AS tc"),
            expr("sum(if(a.treated AND b.treated, n, 0)) AS tt"),
        )
    )
    cc, ct, tc, tt = (col(name).cast("double") for name in ("cc", "ct", "tc", "tt"))
    chi_square = try_divide(
        col("n_shared") * (cc * tt - ct * tc) ** 2,
        (cc + ct) * (tc + tt) * (cc + tc) * (ct + tt),
    )
    is_dependent = coalesce(chi_square > CHI_SQUARE_THRESHOLD, lit(False))
    return contingency_tables.withColumns(
        {"chi_square": chi_square, "entangled": is_dependent}
    )


def _weighted_moments(arm: str) -> list[Column]:
    """Return aggregates for an arm's size, mean and sample variance from value counts and totals."""
    n, value = col(f"n_{arm}"), col("value")
    mean = try_divide(f"sum_{arm}_total", f"n_{arm}_total")
    sum_of_squares = when(
        count_if(n > 0) > 1, F.sum(n * (value - mean) ** 2)
    ).otherwise(0.0)
    return [
        F.sum(n).alias(f"n_{arm}"),
        F.max(mean).alias(f"mean_{arm}"),
        when(F.sum(n) > 1, sum_of_squares / (F.sum(n) - 1)).alias(f"var_{arm}"),
    ]
