"""Analyze experiments from unit-level rows: arm totals, pivot by arm, z-test and verdict.

Rows are partially aggregated before any shuffle, so having only two arms causes no skew.
``by`` lists the columns that identify experiments or segments; all are evaluated in one job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    lit,
    sqrt,
    try_divide,
    when,
)

from armslength.functions import inference
from armslength.spec import OUTREACH_SPEC, ExperimentSpec

ARM_TOTAL_COLUMNS = (
    "n",
    "n_primary",
    "conversions",
    "n_guardrail",
    "severe_count",
    "total_recovery",
)

# Result columns and the number of decimal places each is rounded to for publishing.
RESULT_DECIMAL_PLACES = {
    "n_ctrl": None,
    "n_trt": None,
    "conv_ctrl": None,
    "conv_trt": None,
    "payment_rate_control": 4,
    "payment_rate_treatment": 4,
    "absolute_lift": 4,
    "relative_lift_pct": 4,
    "z_score": 4,
    "statistically_significant": None,
    "ci_lower": 4,
    "ci_upper": 4,
    "severe_rate_control": 4,
    "severe_rate_treatment": 4,
    "avg_recovery_ctrl": 2,
    "avg_recovery_trt": 2,
    "total_recovery_ctrl": 2,
    "total_recovery_trt": 2,
    "verdict": None,
}


def pivot_by_arm(
    arm_rows: DataFrame, by: Sequence[str] = (), spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Pivot one row per arm into one row with ``<measure>_ctrl`` and ``<measure>_trt`` columns.

    A missing arm yields nulls. Without ``by``, the result always has exactly one row.
    """
    arm_filters = {
        "ctrl": col(spec.arm) == spec.control,
        "trt": col(spec.arm) == spec.treatment,
    }
    measures = [name for name in arm_rows.columns if name not in (*by, spec.arm)]
    return arm_rows.groupBy(*by).agg(
        *[
            first(when(in_arm, col(name)), ignorenulls=True).alias(f"{name}_{arm}")
            for name in measures
            for arm, in_arm in arm_filters.items()
        ]
    )


def aggregate_by_arm(
    df: DataFrame,
    by: Sequence[str] = (),
    spec: ExperimentSpec = OUTREACH_SPEC,
    **measures: Column,
) -> DataFrame:
    """Aggregate ``measures`` for each arm and pivot the result with ``pivot_by_arm``."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return pivot_by_arm(df.groupBy(*by, spec.arm).agg(*aggregates), by, spec)


def arm_counts(
    df: DataFrame, by: Sequence[str], spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Count the rows in each arm as ``n_ctrl`` and ``n_trt``, with 0 for a missing arm."""
    return df.groupBy(*by).agg(
        count_if(col(spec.arm) == spec.control).alias("n_ctrl"),
        count_if(col(spec.arm) == spec.treatment).alias("n_trt"),
    )


def arm_difference(measure: str) -> Column:
    """Return treatment minus control for ``measure``, on data pivoted by arm."""
    return col(f"{measure}_trt") - col(f"{measure}_ctrl")


def mean_difference_std_error(variance: str, size: str = "n") -> Column:
    """Return the unpooled standard error of the difference in means."""
    ctrl, trt = (
        try_divide(f"{variance}_{arm}", f"{size}_{arm}") for arm in ("ctrl", "trt")
    )
    return sqrt(ctrl + trt)


def rate_difference_variance(rate: str = "rate", size: str = "n") -> Column:
    """Return the unpooled variance of the difference in rates."""
    ctrl, trt = (
        try_divide(col(f"{rate}_{arm}") * (1 - col(f"{rate}_{arm}")), f"{size}_{arm}")
        for arm in ("ctrl", "trt")
    )
    return ctrl + trt


def observed_rates(
    df: DataFrame, by: Sequence[str] = (), spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Compute each arm's ``n``, ``conv`` and ``rate`` over units with a non-null primary outcome.

    The result also includes the ``lift`` and its unpooled ``variance``.
    """
    observed = df.filter(col(spec.primary).isNotNull())
    rates = aggregate_by_arm(
        observed,
        by,
        spec,
        n=count("*"),
        conv=F.sum(spec.primary),
        rate=avg(spec.primary),
    )
    return rates.withColumns(
        {"lift": arm_difference("rate"), "variance": rate_difference_variance()}
    )


def compute_arm_totals(
    df: DataFrame,
    by: Sequence[str] = (),
    spec: ExperimentSpec = OUTREACH_SPEC,
    sign: str | None = None,
) -> DataFrame:
    """Compute additive totals for each arm. Rows whose ``sign`` column is -1 are subtracted."""
    weight = col(sign) if sign else lit(1)
    primary = col(spec.primary)
    guardrail = col(spec.guardrail)
    conditions = {
        "n_primary": primary.isNotNull(),
        "conversions": primary == 1,
        "n_guardrail": guardrail.isNotNull(),
        "severe_count": guardrail == 1,
    }
    return df.groupBy(*by, spec.arm).agg(
        F.sum(weight).alias("n"),
        *[
            F.sum(when(cond, weight).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ],
        F.sum(when(weight > 0, col(spec.value)).otherwise(-col(spec.value))).alias(
            "total_recovery"
        ),
    )


def arm_stats(
    totals: DataFrame, by: Sequence[str] = (), spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Compute each arm's counts, rates and recovery amounts; all null if no units remain.

    A unit with a null outcome counts towards ``n`` but is excluded from that outcome's rate.
    """
    return totals.selectExpr(
        *[f"`{name}`" for name in (*by, spec.arm)],
        "nullif(n, 0) AS n",
        "if(n_primary > 0, conversions, NULL) AS conversions",
        "if(n_guardrail > 0, severe_count, NULL) AS severe_count",
        "try_divide(conversions, n_primary) AS payment_rate",
        "try_divide(severe_count, n_guardrail) AS severe_rate",
        "try_divide(double(total_recovery), n) AS avg_recovery",
        "if(n > 0, double(total_recovery), NULL) AS total_recovery",
    )


def pivot_arms(
    stats: DataFrame, by: Sequence[str] = (), spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Pivot the six ``arm_stats`` measures needed for evaluation into one row for both arms."""
    short_names = {
        "conversions": "conv",
        "payment_rate": "rate",
        "severe_rate": "severe",
        "avg_recovery": "avg_rec",
        "total_recovery": "tot_rec",
    }
    return pivot_by_arm(
        stats.drop("severe_count").withColumnsRenamed(short_names), by, spec
    )


def z_test(pivoted: DataFrame) -> DataFrame:
    """Add pooled two-proportion z-test columns, using each arm's ``n``, ``conv`` and ``rate``."""
    n_ctrl, n_trt = col("n_ctrl"), col("n_trt")
    pooled = inference.pooled_rate(col("conv_ctrl"), n_ctrl, col("conv_trt"), n_trt)
    std_error = inference.pooled_std_error(pooled, n_ctrl, n_trt)
    lift = arm_difference("rate")
    return pivoted.withColumns(
        {
            "pooled_rate": pooled,
            "absolute_lift": lift,
            "std_error": std_error,
            "z_score": try_divide(lift, std_error),
        }
    )


def evaluate_experiment(
    totals: DataFrame,
    by: Sequence[str] = (),
    spec: ExperimentSpec = OUTREACH_SPEC,
    critical_z: Column | None = None,
) -> DataFrame:
    """Compute the unrounded experiment result from the output of ``compute_arm_totals``.

    ``critical_z`` may depend on the ``by`` columns.
    """
    threshold = spec.critical_z if critical_z is None else critical_z
    z = col("z_score")
    lower, upper = inference.confidence_interval(
        col("absolute_lift"), col("std_error"), threshold
    )
    guardrail_passed = inference.guardrail_holds(
        col("severe_ctrl"), col("severe_trt"), spec.guardrail_ratio
    )
    inference_columns = {
        "relative_lift_pct": inference.relative_lift(col("rate_ctrl"), col("rate_trt")),
        "statistically_significant": inference.significance(z, threshold),
        "ci_lower": lower,
        "ci_upper": upper,
        "verdict": inference.verdict(z, guardrail_passed, threshold),
    }
    output_names = {
        "rate_ctrl": "payment_rate_control",
        "rate_trt": "payment_rate_treatment",
        "severe_ctrl": "severe_rate_control",
        "severe_trt": "severe_rate_treatment",
        "avg_rec_ctrl": "avg_recovery_ctrl",
        "avg_rec_trt": "avg_recovery_trt",
        "tot_rec_ctrl": "total_recovery_ctrl",
        "tot_rec_trt": "total_recovery_trt",
    }
    return (
        z_test(pivot_arms(arm_stats(totals, by, spec), by, spec))
        .withColumns(inference_columns)
        .withColumnsRenamed(output_names)
        .select(*by, *RESULT_DECIMAL_PLACES)
    )


def analyze(
    df: DataFrame, by: Sequence[str] = (), spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Evaluate an experiment from one row per unit: lift, z-test, guardrail, recovery and verdict.

    Without ``by``, the result always has one row, even for empty input. ``relative_lift_pct`` is a
    fraction, not a percentage.
    """
    return evaluate_experiment(compute_arm_totals(df, by, spec), by, spec)


def round_result(result: DataFrame) -> DataFrame:
    """Round a result for publishing: amounts to 2 places, other doubles to 4, using HALF_UP."""
    scales = {name: RESULT_DECIMAL_PLACES.get(name) for name in result.columns}
    return result.withColumns(
        {name: F.round(name, n) for name, n in scales.items() if n}
    )
