"""Cross-experiment analysis: variant comparison, Bayesian win probability, shrinkage and reach."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from armslength.functions.inference import SHIP
from armslength.operators.arms import (
    ARM_TOTAL_COLUMNS,
    compute_arm_totals,
    evaluate_experiment,
    observed_rates,
    aggregate_by_arm,
)
from armslength.operators.reshape import complete_key_combinations
from armslength.sources.storage import materialize

VARIANTS = ("treatment", "treatment_b", "treatment_c")

# Two-sided critical z at a 5% family-wise level for one, two and three comparisons (Bonferroni).
CRITICAL_Z_BY_VARIANTS = (1.96, 2.2414, 2.394)

PROFILED_METRICS = ("loan_balance", "annual_income", "effective_recovery")
PROFILED_PERCENTS = (25, 50, 75, 90, 99)

_POSTERIOR_POINTS = 2_000
_PERCENTILE_ACCURACY = 1_000
_HLL_LG_CONFIG_K = 14


def compare_variants(metrics: DataFrame) -> DataFrame:
    """Test each variant against its experiment's control and flag the best with a ship verdict."""
    experiment_window = Window.partitionBy("experiment_id")
    is_control = col("experiment_group") == "control"
    arm_totals = struct(*ARM_TOTAL_COLUMNS)
    variant_count = count_if(~is_control).over(experiment_window).cast("int")
    keys = ["experiment_id", "variant", "critical_z"]
    comparisons = (
        compute_arm_totals(metrics, ["experiment_id"])
        .select(
            "experiment_id",
            col("experiment_group").alias("variant"),
            get(lit(list(CRITICAL_Z_BY_VARIANTS)), variant_count - 1).alias(
                "critical_z"
            ),
            F.max(when(is_control, arm_totals))
            .over(experiment_window)
            .alias("control"),
            arm_totals.alias("treatment"),
        )
        .filter("variant != 'control'")
        .unpivot(keys, ["control", "treatment"], "experiment_group", "tally")
        .select(*keys, "experiment_group", "tally.*")
    )
    can_ship = col("verdict") == SHIP
    rank_window = experiment_window.orderBy(
        can_ship.desc(), desc("absolute_lift"), "variant"
    )
    return evaluate_experiment(comparisons, keys, critical_z=col("critical_z")).select(
        "experiment_id",
        "variant",
        "n_ctrl",
        "n_trt",
        "absolute_lift",
        "z_score",
        "critical_z",
        "verdict",
        (can_ship & (row_number().over(rank_window) == 1)).alias("winner"),
    )


def win_probability(metrics: DataFrame) -> DataFrame:
    """Compute the probability that treatment's payment rate is higher, and expected loss if shipped.

    Each arm's Beta posterior, from a uniform prior, is discretized on a fine grid around its mean.
    Both grids are integrated numerically in one ordered pass, without Monte Carlo sampling.
    """
    has_paid = col("payment_made_flag") == 1
    counts = aggregate_by_arm(
        metrics, ["experiment_id"], yes=count_if(has_paid), no=count_if(~has_paid)
    )
    posterior_grid = (
        counts.fillna(0)
        .selectExpr(
            "experiment_id",
            "stack(2, false, yes_ctrl + 1, no_ctrl + 1, true, yes_trt + 1, no_trt + 1)"
            " AS (treated, a, b)",
        )
        .selectExpr("*", "a / (a + b) AS mean")
        .selectExpr("*", "10 * sqrt(mean * (1 - mean) / (a + b + 1)) AS reach")
        .selectExpr(
            "*", "greatest(mean - reach, 0) AS low", "least(mean + reach, 1) AS high"
        )
        .selectExpr("*", f"explode(sequence(1, {_POSTERIOR_POINTS})) AS i")
        .selectExpr("*", f"low + (high - low) * (i - 0.5D) / {_POSTERIOR_POINTS} AS x")
        .selectExpr(
            "*",
            "exp((a - 1) * ln(x / mean) + (b - 1) * ln((1 - x) / (1 - mean))) AS mass",
        )
    )
    cumulative_window = Window.partitionBy("experiment_id").orderBy("x")
    integrals = (
        posterior_grid.groupBy("experiment_id", "x")
        .agg(
            expr("sum(if(treated, 0, mass)) AS control"),
            expr("sum(if(treated, mass, 0)) AS treatment"),
            expr("max(if(treated, NULL, mean)) AS mean_ctrl"),
            expr("max(if(treated, mean, NULL)) AS mean_trt"),
        )
        .withColumn("beaten", F.sum("treatment").over(cumulative_window))
        .withColumn("beaten_rate", expr("sum(treatment * x)").over(cumulative_window))
        .groupBy("experiment_id")
        .agg(
            expr("max(mean_trt) - max(mean_ctrl) AS expected_lift"),
            expr("sum(control) * sum(treatment) AS whole"),
            expr("sum(control * (beaten - treatment / 2)) AS losing"),
            expr("sum(control * (beaten * x - beaten_rate)) AS loss"),
        )
    )
    return integrals.selectExpr(
        "experiment_id",
        "expected_lift",
        "round(least(greatest(1 - losing / whole, 0), 1), 9) AS win_probability",
        "round(greatest(loss / whole, 0), 12) AS expected_loss",
    )


def shrink_lifts(staged: DataFrame) -> DataFrame:
    """Shrink each experiment's lift towards the pooled mean; higher-variance lifts shrink more."""
    rates = observed_rates(staged, ["experiment_id"]).filter("variance > 0")
    lifts = materialize(rates.select("experiment_id", "lift", "variance"))
    mean, tau2 = _fit_random_effects(lifts)
    lift, variance = col("lift"), col("variance")
    return lifts.select(
        "experiment_id",
        "lift",
        lit(mean).alias("pooled_lift"),
        lit(tau2).alias("tau2"),
        ((lift * tau2 + variance * mean) / (variance + tau2)).alias("shrunken_lift"),
    )


def build_borrower_sketches(archive: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of borrower ids per experiment, at most 16 KB each.

    Ids are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("borrower_id"), _HLL_LG_CONFIG_K)
    rows_with_id = archive.filter("borrower_id IS NOT NULL")
    return rows_with_id.groupBy("experiment_id").agg(sketch.alias("sketch"))


def estimate_distinct_borrowers(
    sketches: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Estimate distinct borrowers per experiment, per strategy and overall by merging sketches."""
    merged = (
        sketches.join(experiments, "experiment_id", "left")
        .selectExpr(
            "sketch",
            "stack(3, 'experiment', string(experiment_id),"
            " 'strategy', coalesce(strategy, '(none)'), 'all', 'all') AS (scope, scope_key)",
        )
        .groupBy("scope", "scope_key")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on input order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    estimates = merged.select("scope", "scope_key", estimate.alias("n_borrowers"))
    return complete_key_combinations(
        estimates, scope=["all"], scope_key=["all"]
    ).fillna(0)


def compute_arm_quantiles(metrics: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each arm's metrics, with a rank error of at most 0.1%."""
    quantiles = [percent / 100 for percent in PROFILED_PERCENTS]

    def profile_metric(metric: str) -> Column:
        estimates = percentile_approx(metric, quantiles, _PERCENTILE_ACCURACY)
        return struct(count(metric).alias("n"), estimates.alias("estimates")).alias(
            metric
        )

    keys = ["experiment_id", "experiment_group"]
    percentile_map = map_from_arrays(lit(list(PROFILED_PERCENTS)), "profile.estimates")
    return (
        metrics.groupBy(*keys)
        .agg(*map(profile_metric, PROFILED_METRICS))
        .unpivot(keys, list(PROFILED_METRICS), "metric", "profile")
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select(*keys, "metric", "pct", "profile.n", "estimate")
    )


def _fit_random_effects(lifts: DataFrame) -> tuple[float, float]:
    """Estimate the pooled lift and between-experiment variance with the Paule-Mandel method.

    The reciprocal of the Q statistic is concave and nearly linear in that variance, so Newton's
    method converges from 0 in a few aggregation passes without overshooting.
    """
    mean = lifts.agg(avg("lift")).first()[0] or 0.0
    tau2 = 0.0
    while True:
        terms = lifts.select(
            (1 / (col("variance") + tau2)).alias("w"), (col("lift") - mean).alias("d")
        )
        k, shift, q, slope = (
            terms.selectExpr(
                "count(*) AS k",
                "sum(w * d) / sum(w) AS shift",
                "sum(w * d * d) - shift * sum(w * d) AS q",
                "sum(w * w * d * d) - 2 * shift * sum(w * w * d) + shift * shift * sum(w * w)",
            )
        ).first()
        mean += shift or 0.0
        if k < 2 or q <= (k - 1) * (1 + 1e-12):
            return mean, tau2
        step = (q - (k - 1)) / slope * q / (k - 1) if slope > 0 else 0.0
        if not tau2 < tau2 + step < float("inf"):
            raise ArithmeticError(
                f"The between-experiment variance is stuck at {tau2}."
            )
        tau2 += step
