"""Reports built from stored experiment results and borrower-level metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from armslength.functions import inference
from armslength.operators.arms import (
    ARM_TOTAL_COLUMNS,
    analyze,
    arm_stats,
    compute_arm_totals,
    round_result,
)


def arm_summary(result: DataFrame) -> DataFrame:
    """Unpivot the result to one row per arm. An arm with no borrowers gets a row with nulls."""
    arm_structs = [
        struct(
            lit(arm.upper()).alias("group_name"),
            col(f"n_{suffix}").alias("sample_size"),
            col(f"payment_rate_{arm}").alias("payment_rate"),
            col(f"severe_rate_{arm}").alias("severe_delinquency_rate"),
            col(f"avg_recovery_{suffix}").alias("avg_recovery_dollars"),
        )
        for arm, suffix in (("control", "ctrl"), ("treatment", "trt"))
    ]
    return result.select(inline(array(*arm_structs)))


def summarize_test_statistics(result: DataFrame) -> DataFrame:
    """Select the verdict and its supporting test statistics."""
    return result.select(
        "absolute_lift",
        "relative_lift_pct",
        "z_score",
        "statistically_significant",
        "ci_lower",
        "ci_upper",
        "verdict",
    )


def economic_impact(result: DataFrame) -> DataFrame:
    """Compute the incremental recovery from treatment. The total is not adjusted for arm sizes."""
    return result.selectExpr(
        "total_recovery_trt - total_recovery_ctrl AS incremental_dollars_recovered",
        "avg_recovery_trt - avg_recovery_ctrl AS avg_incremental_recovery_per_borrower",
    )


def compute_p_values(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the two-sided p-value of the payment lift for each unrounded result."""
    return results.select(
        *by, "z_score", inference.two_sided_p(col("z_score")).alias("p_value")
    )


def compute_guardrail_deltas(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each unrounded result's change in severe delinquency rate and check the guardrail."""
    control = col("severe_rate_control")
    treatment = col("severe_rate_treatment")
    return results.select(
        *by,
        control,
        treatment,
        (treatment - control).alias("severe_delta"),
        inference.guardrail_holds(control, treatment).alias("guardrail_passed"),
    )


def segment_breakdown(
    metrics: DataFrame, segments: Sequence[str] = ("fico_tier",)
) -> DataFrame:
    """Return sample size, payment rate and severe rate, grouped and sorted by segment and arm."""
    keys = [*segments, "experiment_group"]
    rates = [F.round(name, 4).alias(name) for name in ("payment_rate", "severe_rate")]
    stats = arm_stats(compute_arm_totals(metrics, segments), segments)
    return stats.select(*keys, "n", *rates).orderBy(*keys)


def segment_lift(
    metrics: DataFrame, segments: Sequence[str] = ("fico_tier",)
) -> DataFrame:
    """Compute the control and treatment payment rates and the lift for each segment."""
    columns = [
        "n_ctrl",
        "n_trt",
        "payment_rate_control",
        "payment_rate_treatment",
        "absolute_lift",
    ]
    return round_result(analyze(metrics, segments).select(*segments, *columns))


def build_dashboard_cube(metrics: DataFrame) -> DataFrame:
    """Build a cube of arm statistics by credit tier, balance tier and risk, with 'All' subtotals.

    Subtotals are rolled up from a few dozen pre-aggregated cells to avoid rescanning borrower rows.
    """
    dimensions = ["fico_tier", "balance_tier", "high_risk"]
    cells = compute_arm_totals(
        metrics.withColumn("high_risk", col("high_risk_flag").cast("string")),
        dimensions,
    )
    cube = (
        cells.cube("experiment_group", *dimensions)
        .agg(*[F.sum(name).alias(name) for name in ARM_TOTAL_COLUMNS])
        .filter("experiment_group IS NOT NULL")
        .fillna("All", dimensions)
    )
    stats = arm_stats(cube, dimensions).fillna(0, ["conversions", "severe_count"])
    return stats.select("experiment_group", *stats.drop("experiment_group").columns)
