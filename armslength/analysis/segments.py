"""Lift breakdowns by segment, stratum, loan vintage and decile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    try_divide,
)

from armslength.analysis.staging import SEGMENT_COLUMNS
from armslength.functions import inference
from armslength.functions.parsing import parse_month
from armslength.operators.arms import (
    arm_difference,
    observed_rates,
    aggregate_by_arm,
    pivot_by_arm,
    z_test,
)
from armslength.operators.ranking import with_tile
from armslength.operators.reshape import stack, complete_key_combinations
from armslength.operators.skew import join_large
from armslength.sources.storage import materialize

DIMENSIONS = (*SEGMENT_COLUMNS, "state")
FALSE_DISCOVERY_RATE = 0.05
RANKING_COLUMNS = ("credit_score", "debt_to_income", "loan_balance")

_OUTCOME_COLUMNS = ("experiment_group", "payment_made_flag")


def segment_scan(
    metrics: DataFrame, by: Sequence[str] = ("experiment_id",)
) -> DataFrame:
    """Test the lift in every segment, with Benjamini-Hochberg q-values within each experiment."""
    group_keys = [*by, "dimension", "segment"]
    paid = col("payment_made_flag")
    unpivoted = stack(
        metrics, DIMENSIONS, [*by, *_OUTCOME_COLUMNS], "dimension", "segment", "string"
    )
    tests = z_test(
        aggregate_by_arm(
            unpivoted, group_keys, n=count("*"), conv=F.sum(paid), rate=avg(paid)
        )
    )

    experiment_window = Window.partitionBy(*by)
    p_desc_window = experiment_window.orderBy(desc("p_value"))
    num_tests = count("*").over(experiment_window)
    rank = num_tests + 1 - F.rank().over(p_desc_window)
    return (
        tests.filter("z_score IS NOT NULL")
        .select(*group_keys, "n_ctrl", "n_trt", "absolute_lift", "z_score")
        .withColumn("p_value", inference.two_sided_p(col("z_score")))
        .withColumn("q_value", col("p_value") * num_tests / rank)
        .withColumn("q_value", least(F.min("q_value").over(p_desc_window), lit(1.0)))
        .withColumn("discovery", col("q_value") <= FALSE_DISCOVERY_RATE)
    )


def measure_heterogeneity(metrics: DataFrame) -> DataFrame:
    """Compute Cochran's Q and I-squared for the lift across each dimension's segments."""
    unpivoted = stack(
        metrics, DIMENSIONS, _OUTCOME_COLUMNS, "dimension", "segment", "string"
    )
    lift = col("lift")
    weight = 1 / col("variance")
    dimension_window = Window.partitionBy("dimension")
    pooled = (
        observed_rates(unpivoted, ["dimension", "segment"])
        .filter("variance > 0")
        .withColumn(
            "mean",
            F.sum(weight * lift).over(dimension_window)
            / F.sum(weight).over(dimension_window),
        )
        .groupBy("dimension")
        .agg(
            count("*").alias("k"),
            F.max("mean").alias("mean"),
            F.sum(weight * (lift - col("mean")) ** 2).alias("q"),
        )
    )
    return complete_key_combinations(pooled, dimension=DIMENSIONS).selectExpr(
        "dimension",
        "coalesce(k, 0) AS n_segments",
        "if(k > 1, mean, NULL) AS pooled_lift",
        "if(k > 1, q, NULL) AS q_statistic",
        "if(k > 1, greatest(0, 1 - try_divide(k - 1, q)), NULL) AS i_squared",
    )


def stratified_lift(
    metrics: DataFrame, by: Sequence[str] = ("experiment_id",)
) -> DataFrame:
    """Estimate the size-weighted lift across credit tiers and the Mantel-Haenszel odds ratio."""
    estimates = (
        observed_rates(metrics, [*by, "fico_tier"])
        .filter("lift IS NOT NULL")
        .withColumn("size", col("n_ctrl") + col("n_trt"))
        .groupBy(*by)
        .agg(
            expr("sum(size) AS n"),
            expr("sum(lift * size) / sum(size) AS lift"),
            expr("sqrt(sum(variance * size * size)) / sum(size) AS std_error"),
            try_divide(
                expr("sum(conv_trt / size * (n_ctrl - conv_ctrl))"),
                expr("sum(conv_ctrl / size * (n_trt - conv_trt))"),
            ).alias("odds_ratio"),
        )
    )
    ci_bounds = inference.confidence_interval(col("lift"), col("std_error"))
    return estimates.select(*by, "n", "lift", "std_error", *ci_bounds, "odds_ratio")


def compute_vintage_lift(staged: DataFrame) -> DataFrame:
    """Compute the monthly, trailing 12-month and cumulative lift by loan issue month."""
    paid = col("payment_made_flag")
    monthly_counts = (
        aggregate_by_arm(
            staged, ["cohort_date"], n=count("*"), known=count(paid), conv=F.sum(paid)
        )
        .withColumn("cohort_month", parse_month(col("cohort_date")))
        .filter("cohort_month IS NOT NULL")
    )
    # Unpartitioned windows are safe here: the input has only one row per calendar month.
    cumulative_window = Window.orderBy(
        expr("12 * year(cohort_month) + month(cohort_month)")
    )
    trailing_window = cumulative_window.rangeBetween(-11, 0)
    metric_exprs = {"n_month": expr("coalesce(n_ctrl, 0) + coalesce(n_trt, 0)")}
    for arm in ("ctrl", "trt"):
        conversions = F.sum(f"conv_{arm}")
        n_observed = F.sum(f"known_{arm}")
        metric_exprs |= {
            f"month_{arm}": try_divide(f"conv_{arm}", f"known_{arm}"),
            f"year_{arm}": try_divide(
                conversions.over(trailing_window), n_observed.over(trailing_window)
            ),
            f"rate_{arm}": try_divide(
                conversions.over(cumulative_window), n_observed.over(cumulative_window)
            ),
            f"conv_{arm}": conversions.over(cumulative_window),
            f"n_{arm}": F.sum(f"n_{arm}").over(cumulative_window),
        }
    return z_test(monthly_counts.withColumns(metric_exprs)).select(
        "cohort_month",
        "n_month",
        expr("coalesce(n_ctrl, 0) + coalesce(n_trt, 0)").alias("n_cumulative"),
        arm_difference("month").alias("lift_month"),
        arm_difference("year").alias("lift_trailing"),
        arm_difference("rate").alias("lift_cumulative"),
        col("z_score").alias("z_cumulative"),
    )


def compute_gain_curve(
    staged: DataFrame, ranking_cols: Sequence[str] = RANKING_COLUMNS
) -> DataFrame:
    """Estimate the incremental payers from treating only the top deciles of each ranking column."""
    labeled = staged.filter("payment_made_flag IS NOT NULL")
    labeled = materialize(
        labeled.select("borrower_id", *_OUTCOME_COLUMNS, *ranking_cols)
    )
    unpivoted = stack(
        labeled,
        ranking_cols,
        ["borrower_id", *_OUTCOME_COLUMNS],
        "ranked_by",
        "value",
        "double",
    )
    group_keys = ["ranked_by", "tenths"]
    cumulative_stats = (
        with_tile(unpivoted, ["ranked_by"], -col("value"), "borrower_id", tiles=10)
        .groupBy("ranked_by", "experiment_group", "tile")
        .agg(
            count("*").alias("n"),
            F.sum("payment_made_flag").alias("payers"),
            F.min("value").alias("lowest"),
        )
        .withColumn("tenths", expr("explode(sequence(tile, 10))"))
        .groupBy(*group_keys, "experiment_group")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("payers") / F.sum("n")).alias("rate"),
            F.min("lowest").alias("lowest"),
        )
    )
    return (
        complete_key_combinations(
            pivot_by_arm(cumulative_stats, group_keys),
            ranked_by=ranking_cols,
            tenths=range(1, 11),
        )
        .fillna(0, ["n_ctrl", "n_trt"])
        .select(
            *group_keys,
            least("lowest_ctrl", "lowest_trt").alias("cutoff"),
            "n_ctrl",
            "n_trt",
            arm_difference("rate").alias("lift"),
            (arm_difference("rate") * (col("n_ctrl") + col("n_trt"))).alias(
                "extra_payers"
            ),
        )
    )


def charge_off_followup(metrics: DataFrame, loans: DataFrame) -> DataFrame:
    """Summarize borrowers matched in ``loans`` and their charge-offs by credit tier and arm."""
    charge_off_flags = loans.groupBy(col("id").alias("borrower_id")).agg(
        bool_or(col("loan_status").eqNullSafe("Charged Off")).alias("charged_off")
    )
    return (
        join_large(metrics, charge_off_flags, ["borrower_id"], "left")
        .groupBy("fico_tier", "experiment_group")
        .agg(
            expr("count(*) AS n"),
            expr("count(charged_off) AS n_found"),
            expr("count_if(charged_off) AS n_charged_off"),
            expr(
                "try_divide(count_if(charged_off), count(charged_off)) AS charge_off_rate"
            ),
            expr("sum(if(charged_off, loan_balance, 0)) AS charged_off_balance"),
        )
    )
