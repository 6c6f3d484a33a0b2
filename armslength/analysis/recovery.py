"""Statistical tests for recovery amounts, which are zero-inflated and long-tailed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    explode,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from armslength.functions.inference import (
    confidence_interval,
    residual_variance,
    sample_variance,
)
from armslength.operators.arms import (
    arm_counts,
    arm_difference,
    mean_difference_std_error,
    aggregate_by_arm,
    pivot_by_arm,
)
from armslength.operators.ranking import exact_percentiles, running_totals
from armslength.operators.reshape import complete_key_combinations
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize

CAP_PERCENTILE = 99


def run_welch_test(metrics: DataFrame) -> DataFrame:
    """Run Welch's t-test per experiment on raw amounts and amounts capped at ``CAP_PERCENTILE``."""
    amounts = materialize(
        metrics.select("experiment_id", "experiment_group", "effective_recovery")
    )
    caps = exact_percentiles(
        amounts, ["experiment_id"], "effective_recovery", [CAP_PERCENTILE]
    )
    caps = caps.selectExpr(
        "experiment_id", "explode(array(NULL, effective_recovery)) AS cap"
    )
    amount = least("effective_recovery", "cap")
    arms = aggregate_by_arm(
        join_lookup(amounts, materialize(caps), ["experiment_id"]),
        ["experiment_id", "cap"],
        n=count("*"),
        mean=avg(amount),
        var=sample_variance(amount),
    )
    difference = arm_difference("mean")
    std_error = mean_difference_std_error("var")
    return arms.select(
        "experiment_id",
        expr("if(cap IS NULL, 'raw', 'capped')").alias("version"),
        "cap",
        "mean_ctrl",
        "mean_trt",
        difference.alias("difference"),
        std_error.alias("std_error"),
        try_divide(difference, std_error).alias("t_statistic"),
        *confidence_interval(difference, std_error),
        (difference * col("n_trt")).alias("incremental_dollars"),
    )


def compute_recovery_per_balance(metrics: DataFrame) -> DataFrame:
    """Compute dollars recovered per dollar of balance, by credit tier and overall ('All').

    The balance is also a random variable, so the standard error uses the delta method.
    """
    y = col("effective_recovery")
    x = col("loan_balance")
    ratio = try_divide(F.sum(y), F.sum(x))
    resid_var = residual_variance(
        sample_variance(y), sample_variance(x), covar_samp(x, y), ratio
    )
    tiers = metrics.withColumn("fico_tier", explode(array("fico_tier", lit("All"))))
    arms = aggregate_by_arm(
        tiers,
        ["fico_tier"],
        n=count("*"),
        ratio=ratio,
        var=try_divide(resid_var, avg(x) ** 2),
    )
    return complete_key_combinations(arms, fico_tier=["All"]).select(
        "fico_tier",
        "ratio_ctrl",
        "ratio_trt",
        arm_difference("ratio").alias("difference"),
        mean_difference_std_error("var").alias("std_error"),
        try_divide(arm_difference("ratio"), mean_difference_std_error("var")).alias(
            "z_score"
        ),
    )


def run_mann_whitney_test(metrics: DataFrame) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test, using value counts to avoid pairwise comparisons."""
    counts = arm_counts(metrics, ["effective_recovery"])
    return (
        running_totals(counts, [], ["effective_recovery"], ["n_ctrl"])
        .selectExpr(
            "coalesce(sum(n_ctrl), 0) AS n_ctrl",
            "coalesce(sum(n_trt), 0) AS n_trt",
            "coalesce(sum(n_trt * (n_ctrl_upto - n_ctrl / 2)), 0) AS u_statistic",
            "sum(pow(n_ctrl + n_trt, 3)) AS tied",
        )
        .selectExpr(
            "*", "double(n_ctrl + n_trt) AS n", "double(n_ctrl) * n_trt AS pairs"
        )
        .selectExpr(
            "*", "pairs / 12 * try_divide(pow(n, 3) - tied, n * (n - 1)) AS variance"
        )
        .selectExpr(
            "n_ctrl",
            "n_trt",
            "u_statistic",
            "try_divide(u_statistic, pairs) AS win_share",
            "try_divide(u_statistic - pairs / 2, sqrt(variance)) AS z_score",
        )
    )


def compute_quantile_effects(metrics: DataFrame) -> DataFrame:
    """Compute each arm's exact percentiles 1 to 99 and the treatment effect at each percentile."""
    percents = range(1, 100)
    amounts = metrics.select(
        "experiment_group", col("effective_recovery").alias("value")
    )
    percentiles = exact_percentiles(amounts, ["experiment_group"], "value", percents)
    arms = pivot_by_arm(percentiles, ["pct"])
    return complete_key_combinations(arms, pct=percents).withColumn(
        "difference", arm_difference("value")
    )


def estimate_cuped_effect(amounts: DataFrame) -> DataFrame:
    """Estimate each experiment's raw and CUPED-adjusted effect on ``recovery_amount``.

    ``prior_amount`` was paid before assignment and cannot depend on the arm, so regressing it out
    reduces variance without biasing the estimate (Deng, Xu, Kohavi and Walker, 2013).
    """
    y = col("recovery_amount")
    x = col("prior_amount")
    theta = coalesce(try_divide(covar_samp(x, y), sample_variance(x)), lit(0.0))
    moments = {"theta": theta}
    for suffix, arm in (("ctrl", "control"), ("trt", "treatment")):
        arm_y, arm_x = (when(col("experiment_group") == arm, value) for value in (y, x))
        var_y = sample_variance(arm_y)
        var_x = sample_variance(arm_x)
        covariance = covar_samp(arm_x, arm_y)
        moments |= {
            f"n_{suffix}": count(arm_y),
            f"raw_{suffix}": avg(arm_y),
            f"raw_var_{suffix}": var_y,
            f"adjusted_{suffix}": avg(arm_y) - theta * avg(arm_x),
            f"adjusted_var_{suffix}": residual_variance(
                var_y, var_x, covariance, theta
            ),
        }
    return (
        amounts.groupBy("experiment_id")
        .agg(*[moment.alias(name) for name, moment in moments.items()])
        .select(
            "experiment_id",
            "theta",
            arm_difference("raw").alias("raw_difference"),
            mean_difference_std_error("raw_var").alias("raw_std_error"),
            arm_difference("adjusted").alias("adjusted_difference"),
            mean_difference_std_error("adjusted_var").alias("adjusted_std_error"),
        )
    )
