"""Robustness checks: deduplication policies, missing outcomes, household clustering and power."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from armslength.analysis.staging import (
    clean_records,
    has_required_fields,
    has_valid_arm,
    dedup_order,
)
from armslength.functions.inference import significance
from armslength.functions.parsing import normalize_label, parse_month
from armslength.functions.rules import gated_value
from armslength.operators.arms import (
    analyze,
    arm_difference,
    observed_rates,
    aggregate_by_arm,
    rate_difference_variance,
    z_test,
)
from armslength.operators.dedup import keep_first
from armslength.operators.skew import join_large
from armslength.spec import OUTREACH_SPEC

# Default minimum detectable effect and statistical power for sample size planning.
PLANNED_LIFT = 0.02
PLANNED_POWER = 0.8


def cleaning_sensitivity(raw: DataFrame) -> DataFrame:
    """Return the unrounded result under four deduplication policies, one row per ``policy``.

    'standard' matches staging. 'calendar_order' sorts months chronologically instead of as strings,
    'validate_first' prefers a valid row over a later invalid one, and 'drop_conflicts' excludes
    borrowers recorded in both arms. Only a borrower's top-ranked row per month, arm and validity
    can be selected by any policy, so all four are evaluated on those few candidates.
    """
    annotated = raw.filter("borrower_id IS NOT NULL").withColumns(
        {
            "month": parse_month(col("cohort_date")),
            "arm": when(has_valid_arm(), normalize_label(col("experiment_group"))),
            "valid": has_required_fields() & has_valid_arm(),
        }
    )
    candidates = keep_first(
        annotated, ["borrower_id", "month", "arm", "valid"], dedup_order()
    )

    borrower_window = Window.partitionBy("borrower_id")
    policy_sort_keys = {
        "standard": [],
        "calendar_order": [desc_nulls_last("month")],
        "validate_first": [desc("valid")],
    }
    keep_flags = {
        policy: row_number().over(borrower_window.orderBy(*sort_keys, *dedup_order()))
        == 1
        for policy, sort_keys in policy_sort_keys.items()
    }
    has_single_arm = F.min("arm").over(borrower_window) == F.max("arm").over(
        borrower_window
    )
    keep_flags["drop_conflicts"] = keep_flags["standard"] & has_single_arm
    policies = array_compact(
        array(*[when(col(policy), policy) for policy in keep_flags])
    )
    deduplicated = (
        clean_records(candidates.withColumns(keep_flags))
        .withColumn("policy", explode(policies))
        .withColumn(
            OUTREACH_SPEC.value,
            gated_value(col("recovery_amount"), col(OUTREACH_SPEC.primary)),
        )
    )
    return analyze(deduplicated, ["policy"])


def missing_outcome_bounds(staged: DataFrame) -> DataFrame:
    """Compute worst-case bounds on each experiment's lift, given its missing payment flags.

    The standard estimate assumes that flags are missing at random. ``sign_is_certain`` is true if
    the sample's lift has the same sign without that assumption (Manski, 1990).
    """
    paid, n = col("payment_made_flag"), count("*")
    arms = aggregate_by_arm(
        staged,
        ["experiment_id"],
        missing=count_if(paid.isNull()) / n,
        least=count_if(paid == 1) / n,
        most=(n - count_if(paid == 0)) / n,
    )
    return arms.selectExpr(
        "experiment_id",
        "missing_ctrl",
        "missing_trt",
        "least_trt - most_ctrl AS lowest_lift",
        "most_trt - least_ctrl AS highest_lift",
        "coalesce(least_trt > most_ctrl OR most_trt < least_ctrl, false) AS sign_is_certain",
    )


def sample_size_plan(
    staged: DataFrame, target_lift: float = PLANNED_LIFT, power: float = PLANNED_POWER
) -> DataFrame:
    """Compute each experiment's minimum detectable lift and the additional borrowers it needs.

    ``detectable_lift`` is the minimum detectable effect at the current sample size and the given
    ``power``. ``borrowers_needed`` is the sample size required to detect ``target_lift`` with that
    power, assuming the current allocation ratio and pooled payment rate.
    """
    z_multiplier = OUTREACH_SPEC.critical_z + NormalDist().inv_cdf(power)
    n = col("n_ctrl") + col("n_trt")
    detectable_lift = z_multiplier * col("std_error")
    required_n = ceil(n * (detectable_lift / target_lift) ** 2)
    tests = z_test(observed_rates(staged, ["experiment_id"])).filter("std_error > 0")
    return tests.select(
        "experiment_id",
        n.alias("n"),
        "pooled_rate",
        detectable_lift.alias("detectable_lift"),
        required_n.alias("borrowers_needed"),
        greatest(required_n - n, lit(0)).alias("borrowers_lacking"),
    )


def household_robust_lift(outcomes: DataFrame, households: DataFrame) -> DataFrame:
    """Estimate each running experiment's lift with standard errors clustered by household.

    The sandwich estimator sums residuals within a household before squaring. Expanding the square
    into products of household counts allows a single pass without joining the rates back.
    """
    treated = (col("experiment_group") == OUTREACH_SPEC.treatment).cast("double")
    paid = col("payment_made_flag")
    indicators = {
        "n_ctrl": 1 - treated,
        "n_trt": treated,
        "conv_ctrl": (1 - treated) * paid,
        "conv_trt": treated * paid,
    }
    sums = (
        join_large(outcomes, households, ["borrower_id"], "left")
        .groupBy("experiment_id", coalesce("cluster_id", "borrower_id"))
        .agg(*[F.sum(indicator).alias(name) for name, indicator in indicators.items()])
        .groupBy("experiment_id")
        .agg(
            count("*").alias("n_households"),
            *[F.sum(name).alias(name) for name in indicators],
            *[
                expr(f"sum({a} * {b}) AS {a}_by_{b}")
                for a in indicators
                for b in indicators
            ],
        )
        .filter("n_ctrl > 0 AND n_trt > 0")
        .selectExpr(
            "*", "conv_ctrl / n_ctrl AS rate_ctrl", "conv_trt / n_trt AS rate_trt"
        )
    )
    # Partial derivatives of the lift with respect to each of the four counts.
    gradient = {
        "n_ctrl": "(rate_ctrl / n_ctrl)",
        "n_trt": "(-rate_trt / n_trt)",
        "conv_ctrl": "(-1 / n_ctrl)",
        "conv_trt": "(1 / n_trt)",
    }
    terms = (
        f"{gradient[a]} * {gradient[b]} * {a}_by_{b}"
        for a in indicators
        for b in indicators
    )
    variance = expr(" + ".join(terms))
    naive_var = rate_difference_variance()
    std_error = sqrt(
        when((naive_var > 0) & (variance > naive_var * 1e-12), variance).otherwise(0.0)
    )
    z = try_divide(arm_difference("rate"), std_error)
    return sums.select(
        "experiment_id",
        "n_households",
        arm_difference("rate").alias("lift"),
        sqrt(naive_var).alias("naive_std_error"),
        std_error.alias("robust_std_error"),
        z.alias("z_score"),
        significance(z).alias("statistically_significant"),
    )
