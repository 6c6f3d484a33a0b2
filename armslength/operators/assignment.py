"""Stratified random assignment to two arms, with exact arm sizes in every stratum."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    signum,
    var_samp,
    when,
)

from armslength.functions.randomness import fingerprint, uniform
from armslength.operators.arms import (
    arm_difference,
    mean_difference_std_error,
    aggregate_by_arm,
)
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize, temporary_steps
from armslength.spec import DEFAULT_SEED, OUTREACH_SPEC, ExperimentSpec

DRAWS_PER_PASS = 20

_BANDS_PER_DOUBLING = 16


def assign_arms(
    df: DataFrame,
    key: Sequence[str],
    strata: Sequence[str],
    seed: int | Column = DEFAULT_SEED,
    control_share: float = 0.5,
    assigned_before: str | None = None,
    spec: ExperimentSpec = OUTREACH_SPEC,
) -> DataFrame:
    """Add ``stratum_size`` and an arm. Control gets ``control_share`` of a stratum, rounded down.

    Each row gets a random score derived from its unique ``key``, and the lowest scores go to
    control. To avoid sorting a whole stratum, scores are bucketed into bands and counted. Only the
    band containing the control cutoff is ranked; all other rows are assigned by band alone. Bands
    narrow towards the expected cutoff, so the cutoff band holds far fewer than sqrt(n) rows.

    To extend an earlier assignment, set ``assigned_before`` to the column holding the stratum's
    count of previously assigned rows; the share then applies to old and new rows combined. ``df``
    is scanned three times and should be materialized.
    """
    if not 0 <= control_share <= 1:
        raise ValueError(
            f"control_share must lie between 0 and 1, not {control_share}."
        )
    share = lit(Decimal(str(control_share)))
    prior_count = col("_earlier")
    quota = floor(share * (prior_count + col("stratum_size"))) - floor(
        share * prior_count
    )

    score = col("_ticket")
    log_distance = floor(_BANDS_PER_DOUBLING * log2(1 + F.abs(score) * float(2**53)))
    scored = df.withColumns(
        {
            "_stratum": fingerprint(lit(0), *strata),
            "_earlier": col(assigned_before) if assigned_before else lit(0),
            "_ticket": uniform(seed, "arm", *key) - control_share,
        }
    ).withColumn("_band", (signum(score) * log_distance).cast("int"))

    by_stratum = Window.partitionBy("_stratum")
    cutoffs = (
        scored.groupBy("_stratum", "_earlier", "_band")
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_size", F.sum("_rows").over(by_stratum))
        .withColumn(
            "_below", F.sum("_rows").over(by_stratum.orderBy("_band")) - col("_rows")
        )
        .withColumn("_seats", quota.cast("long") - col("_below"))
        .filter("(_seats > 0 OR _below = 0) AND _seats <= _rows")
        .select("_stratum", "stratum_size", "_seats", col("_band").alias("_cut"))
    )
    joined = join_lookup(scored, materialize(cutoffs), ["_stratum"])
    within_quota = row_number().over(by_stratum.orderBy(score, *key)) <= col("_seats")
    other_bands = joined.filter("_band != _cut").withColumn(
        "_control", expr("_band < _cut")
    )
    cutoff_band = joined.filter("_band = _cut").withColumn("_control", within_quota)
    arm = when(col("_control"), spec.control).otherwise(spec.treatment)
    return other_bands.unionByName(cutoff_band).select(
        *df.columns, "stratum_size", arm.alias(spec.arm)
    )


class BalancedDraw(NamedTuple):
    """The selected ``seed``, the number of ``draws`` tried, and whether arms are ``balanced``."""

    seed: int
    draws: int
    balanced: bool


@temporary_steps()
def find_balanced_draw(
    df: DataFrame,
    key: Sequence[str],
    strata: Sequence[str],
    covariates: Sequence[str],
    first_seed: int = DEFAULT_SEED,
    max_draws: int = 200,
    tolerance: float = 0.5,
) -> BalancedDraw:
    """Rerandomize with consecutive ``assign_arms`` seeds until every covariate is balanced.

    A covariate is balanced when the arm means differ by at most ``tolerance`` standard errors, or
    when there are too few values to compare. Seeds are evaluated in batches, one per pass over
    ``df``, which should be materialized. If all ``max_draws`` fail, the last seed is returned.
    """
    end = first_seed + max_draws
    for start in range(first_seed, end, DRAWS_PER_PASS):
        seeds = range(start, min(start + DRAWS_PER_PASS, end))
        trials = df.withColumn(
            "_seed", explode(sequence(lit(seeds[0]), lit(seeds[-1])))
        )
        assigned = assign_arms(trials, key, ["_seed", *strata], col("_seed"))
        balanced_seeds = set(seeds) - _unbalanced_seeds(assigned, covariates, tolerance)
        if balanced_seeds:
            return BalancedDraw(
                min(balanced_seeds), min(balanced_seeds) - first_seed + 1, True
            )
    return BalancedDraw(end - 1, max_draws, False)


def _unbalanced_seeds(
    assigned: DataFrame, covariates: Sequence[str], tolerance: float
) -> set[int]:
    aggregates = {"n": count, "mean": avg, "var": var_samp, "min": F.min, "max": F.max}
    measures = {
        f"{name}_{c}": agg_fn(c)
        for c in covariates
        for name, agg_fn in aggregates.items()
    }
    unbalanced = lit(False)
    for c in covariates:
        has_variation = least(f"min_{c}_ctrl", f"min_{c}_trt") < greatest(
            f"max_{c}_ctrl", f"max_{c}_trt"
        )
        max_difference = tolerance * mean_difference_std_error(f"var_{c}", f"n_{c}")
        unbalanced |= has_variation & (
            F.abs(arm_difference(f"mean_{c}")) > max_difference
        )
    failed = (
        aggregate_by_arm(assigned, ["_seed"], **measures)
        .filter(unbalanced)
        .select("_seed")
    )
    return {seed for (seed,) in failed.collect()}
