"""Monitor running experiments while some observation windows are still open."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    least,
    lit,
    log,
    nullifzero,
    product,
    try_divide,
)

from armslength.analysis.enrollment import in_window, compute_payment_outcomes
from armslength.functions.lending import delinquency_band
from armslength.operators.arms import (
    arm_difference,
    aggregate_by_arm,
    rate_difference_variance,
)
from armslength.operators.skew import join_large

# Variance of the sequential test's mixing prior on the true lift (SD of 8 percentage points).
LIFT_PRIOR_VARIANCE = 0.0064
# A likelihood ratio of 20 keeps the false positive rate below 5% under continuous monitoring.
STOPPING_LIKELIHOOD_RATIO = 20


def estimate_payment_curve(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate each arm's Kaplan-Meier cumulative payment rate by whole days since assignment.

    Non-payers are censored when their window closes or the payment log ends, whichever is first.
    """
    follow_up_end = coalesce(
        "first_paid_at", least("window_end", _latest_payment_time(payments))
    )
    arm_window = Window.partitionBy("experiment_id", "experiment_group")
    survival = product(1 - col("n_paid") / col("n_at_risk")).over(
        arm_window.orderBy("day_no")
    )
    return (
        compute_payment_outcomes(enrollments, payments)
        .withColumn("followed", follow_up_end - col("assigned_at"))
        .withColumn("day_no", expr("greatest(extract(DAY FROM followed), 0)"))
        .groupBy("experiment_id", "experiment_group", "day_no")
        .agg(count("*").alias("n_at_risk"), F.sum("payment_made_flag").alias("n_paid"))
        .withColumn(
            "n_at_risk", F.sum("n_at_risk").over(arm_window.orderBy(desc("day_no")))
        )
        .filter("n_paid > 0")
        .withColumn("paid_share", 1 - survival)
    )


def sequential_monitor(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the daily log-likelihood ratio and stopping decision from windows closed to date.

    This is the mixture sequential probability ratio test of Johari, Pekelis and Walsh (2015).
    """
    closed_windows = (
        compute_payment_outcomes(enrollments, payments)
        .filter(col("window_end") <= _latest_payment_time(payments))
        .withColumn("look_date", col("window_end").cast("date"))
    )
    keys = ["experiment_id", "look_date"]
    daily = aggregate_by_arm(
        closed_windows, keys, n=count("*"), payers=F.sum("payment_made_flag")
    ).fillna(0)

    cumulative_window = Window.partitionBy("experiment_id").orderBy("look_date")
    cumulative_cols = {}
    for arm in ("ctrl", "trt"):
        n = F.sum(f"n_{arm}").over(cumulative_window)
        payers = F.sum(f"payers_{arm}").over(cumulative_window)
        cumulative_cols |= {f"n_{arm}": n, f"rate_{arm}": try_divide(payers, n)}
    lift = arm_difference("rate")
    variance = col("variance")
    mixture_var = variance + LIFT_PRIOR_VARIANCE
    log_ratio = log(variance / mixture_var) / 2 + LIFT_PRIOR_VARIANCE * lift**2 / (
        2 * variance * mixture_var
    )
    can_stop = F.max("log_evidence").over(cumulative_window) >= math.log(
        STOPPING_LIKELIHOOD_RATIO
    )
    return (
        daily.withColumns(cumulative_cols)
        .withColumn("variance", nullifzero(rate_difference_variance()))
        .select(
            *keys,
            "n_ctrl",
            "n_trt",
            lift.alias("lift"),
            log_ratio.alias("log_evidence"),
        )
        .withColumn("can_stop", coalesce(can_stop, lit(False)))
    )


def compute_roll_rates(enrollments: DataFrame, arrears: DataFrame) -> DataFrame:
    """Compute each arm's transition rates between delinquency bands across consecutive snapshots.

    Snapshots are first deduplicated to one per borrower per day, which bounds window partition size.
    """
    borrower_window = Window.partitionBy("borrower_id").orderBy("snapshot_date")
    transitions = (
        arrears.filter("borrower_id IS NOT NULL AND days_past_due IS NOT NULL")
        .groupBy("borrower_id", "snapshot_date")
        .agg(delinquency_band(F.max("days_past_due")).alias("to_band"))
        .withColumn("from_band", lag("to_band").over(borrower_window))
        .filter("from_band IS NOT NULL")
    )
    from_band_keys = ["experiment_id", "experiment_group", "from_band"]
    from_band_total = F.sum("n_moves").over(Window.partitionBy(*from_band_keys))
    return (
        join_large(transitions, enrollments, ["borrower_id"])
        .filter(in_window("snapshot_date"))
        .groupBy(*from_band_keys, "to_band")
        .agg(count("*").alias("n_moves"))
        .withColumn("roll_rate", col("n_moves") / from_band_total)
    )


def _latest_payment_time(payments: DataFrame) -> Column:
    return payments.agg(F.max("paid_at")).scalar()
