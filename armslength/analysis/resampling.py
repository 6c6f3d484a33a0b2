"""Inference based on resampling rather than the normal approximation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    getbit,
    lit,
    percentile,
    pmod,
    stddev,
    struct,
    try_divide,
    udf,
    xxhash64,
)

from armslength.functions import inference, kernels
from armslength.functions.randomness import random_bits
from armslength.operators.arms import arm_difference, aggregate_by_arm, z_test
from armslength.operators.reshape import stack, complete_key_combinations
from armslength.operators.skew import get_shuffle_partitions
from armslength.sources.storage import materialize
from armslength.spec import DEFAULT_SEED

BOOTSTRAP_METRICS = ("payment_made_flag", "rolled_to_severe", "effective_recovery")
VALUES_PER_BLOCK = 2_000

_COINS_PER_DRAW = 8


def compute_bootstrap_intervals(
    metrics: DataFrame, num_replicates: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each metric's difference in means with a Poisson bootstrap standard error and CI.

    Borrowers with equal values are resampled together, and distinct values are hashed into blocks
    of bounded size, each with its own seed. Resampled rows are never materialized or shuffled.
    """
    values = stack(
        metrics, BOOTSTRAP_METRICS, ["experiment_group"], "metric", "value", "double"
    )
    counts = materialize(values.groupBy(*values.columns).agg(count("*").alias("n")))
    num_blocks = max(1, math.ceil(counts.count() / VALUES_PER_BLOCK))
    series = struct("metric", "experiment_group")
    block_seed = random_bits(
        seed, "bootstrap", series, pmod(xxhash64("value"), lit(num_blocks))
    )
    resamples = (
        counts.select(
            series.alias("series"), block_seed.alias("block_seed"), "value", "n"
        )
        .repartition(get_shuffle_partitions(counts), "block_seed")
        .groupBy("block_seed")
        .applyInArrow(
            lambda block: kernels.draw_poisson_resamples(block, num_replicates),
            "series STRUCT<metric: STRING, experiment_group: STRING>, "
            "replicate BIGINT, size BIGINT, total DOUBLE",
        )
        .select("series.*", "replicate", "size", "total")
    )
    replicate_difference = arm_difference("mean")
    intervals = (
        aggregate_by_arm(
            resamples,
            ["metric", "replicate"],
            mean=try_divide(F.sum("total"), F.sum("size")),
        )
        .groupBy("metric")
        .agg(
            stddev(replicate_difference).alias("std_error"),
            percentile(replicate_difference, 0.025).alias("ci_lower"),
            percentile(replicate_difference, 0.975).alias("ci_upper"),
        )
    )
    observed = aggregate_by_arm(
        counts, ["metric"], mean=expr("sum(value * n) / sum(n)")
    )
    estimates = observed.select(
        "metric", arm_difference("mean").alias("difference")
    ).join(intervals, "metric")
    return complete_key_combinations(estimates, metric=BOOTSTRAP_METRICS)


def run_permutation_test(metrics: DataFrame) -> DataFrame:
    """Run an exact permutation test for each experiment, stratified by credit tier."""
    strata = (
        metrics.filter("payment_made_flag IS NOT NULL")
        .groupBy("experiment_id", "fico_tier")
        .agg(
            expr("count(*) AS size"),
            expr("count_if(experiment_group = 'treatment') AS treated"),
            expr("count_if(payment_made_flag = 1) AS payers"),
            expr(
                "count_if(experiment_group = 'treatment' AND payment_made_flag = 1)"
            ).alias("treated_payers"),
        )
    )
    p_value_udf = udf(kernels.reshuffle_p_value, "double", useArrow=True)
    return (
        strata.groupBy("experiment_id")
        .agg(
            expr("sum(treated) BETWEEN 1 AND sum(size) - 1 AS has_both_arms"),
            expr("sum(treated_payers) AS treated_payers"),
            expr("sum(treated / size * payers) AS expected_payers"),
            expr(
                "sort_array(collect_list(struct(size, treated, payers, treated_payers)))"
            ).alias("tiers"),
        )
        .filter("has_both_arms")
        .select(
            "experiment_id",
            "treated_payers",
            "expected_payers",
            p_value_udf("tiers").alias("p_value"),
        )
    )


def aa_calibration(
    staged: DataFrame, num_splits: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run A/A z-tests on repeated random 50/50 splits of the control arm.

    Each random byte encodes a borrower's assignments for eight splits. Borrowers are aggregated by
    byte value first, so only a few thousand counts need to be exploded into splits.
    """
    num_draws = math.ceil(num_splits / _COINS_PER_DRAW)
    assignment_bits = xxhash64("borrower", "draw").bitwiseAND(2**_COINS_PER_DRAW - 1)
    split_counts = (
        staged.filter("experiment_group = 'control' AND payment_made_flag IS NOT NULL")
        .select(
            random_bits(seed, "coins", "borrower_id").alias("borrower"),
            "payment_made_flag",
        )
        .withColumn("draw", expr(f"explode(sequence(0, {num_draws - 1}))"))
        .groupBy("draw", assignment_bits.alias("coins"))
        .agg(count("*").alias("n"), F.sum("payment_made_flag").alias("payers"))
        .withColumn("coin", expr(f"explode(sequence(0, {_COINS_PER_DRAW - 1}))"))
        .withColumn("split_no", expr(f"{_COINS_PER_DRAW} * draw + coin + 1"))
        .withColumn("b", getbit("coins", "coin"))
        .filter(col("split_no") <= num_splits)
        .groupBy("split_no")
        .agg(
            expr("sum(n * (1 - b)) AS n_ctrl"),
            expr("sum(n * b) AS n_trt"),
            expr("sum(payers * (1 - b)) AS conv_ctrl"),
            expr("sum(payers * b) AS conv_trt"),
        )
    )
    rates = {f"rate_{s}": try_divide(f"conv_{s}", f"n_{s}") for s in ("ctrl", "trt")}
    tests = z_test(
        complete_key_combinations(split_counts, split_no=range(1, num_splits + 1))
        .fillna(0)
        .withColumns(rates)
    )
    return tests.selectExpr(
        "split_no",
        "n_ctrl AS n_a",
        "n_trt AS n_b",
        "conv_ctrl AS conv_a",
        "conv_trt AS conv_b",
        "z_score",
    ).withColumn("statistically_significant", inference.significance(col("z_score")))
