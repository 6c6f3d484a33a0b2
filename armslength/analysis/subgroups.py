"""Find interpretable rules that identify borrowers with an unusually high or low lift.

Selecting and evaluating subgroups on the same data produces false positives. The rules are
therefore the leaves of a shallow tree fitted on one half of the borrowers, and their lifts are
estimated on the holdout half (honest trees; Athey and Imbens, 2016).
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log10,
    sqrt,
    struct,
    try_divide,
)

from armslength.functions import inference
from armslength.functions.randomness import uniform
from armslength.operators.arms import (
    arm_difference,
    observed_rates,
    aggregate_by_arm,
    rate_difference_variance,
)
from armslength.operators.dedup import keep_first
from armslength.sources.storage import materialize
from armslength.spec import DEFAULT_SEED

SPLIT_FEATURES = (
    "credit_score",
    "debt_to_income",
    "loan_balance",
    "annual_income",
    "int_rate",
    "prior_delinquency",
)
MIN_ARM_SIZE = 50
MIN_SPLIT_Z = 3.0
CONFIRMATION_ALPHA = 0.05

_COUNT_COLUMNS = ("n_ctrl", "n_trt", "conv_ctrl", "conv_trt")


@dataclass(frozen=True)
class Rule:
    """Subgroup bounds as (feature, inclusive lower, exclusive upper). Nulls sort lowest."""

    bounds: tuple[tuple[str, float | None, float | None], ...] = ()

    def split(self, feature: str, threshold: float) -> list["Rule"]:
        """Return the two child rules from splitting ``feature`` at ``threshold``."""
        other_bounds = tuple(bound for bound in self.bounds if bound[0] != feature)
        low, high = next((b[1:] for b in self.bounds if b[0] == feature), (None, None))
        return [
            Rule((*other_bounds, (feature, *interval)))
            for interval in ((low, threshold), (threshold, high))
        ]

    def __str__(self) -> str:
        """Render the rule as a SQL predicate."""
        clauses = []
        for feature, low, high in self.bounds:
            if low is None:
                clauses.append(f"({feature} < {high:.12g} OR {feature} IS NULL)")
            else:
                clauses.append(f"{feature} >= {low:.12g}")
                clauses += [] if high is None else [f"{feature} < {high:.12g}"]
        return " AND ".join(clauses) or "TRUE"


def find_responder_subgroups(
    staged: DataFrame, max_depth: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per subgroup ``rule``. Every borrower matches exactly one rule.

    ``direction`` indicates whether the lift in the discovery set is 'high' or 'low' relative to all
    other borrowers. A rule is ``confirmed`` if the holdout set shows a significant difference in
    the same direction, after Bonferroni correction for the number of rules.
    """
    borrowers = materialize(
        staged.filter("payment_made_flag IS NOT NULL").select(
            *SPLIT_FEATURES,
            "experiment_group",
            "payment_made_flag",
            (uniform(seed, "holdout", "borrower_id") < 0.5).alias("held_out"),
        )
    )
    rules = _grow_tree(borrowers.filter("NOT held_out"), max_depth)
    matched_rule = lit([str(rule) for rule in rules])[_leaf_index(rules)]
    rule_stats = observed_rates(
        borrowers.withColumn("rule", matched_rule), ["held_out", "rule"]
    )
    rule_stats = _with_contrast(
        rule_stats.fillna(0, list(_COUNT_COLUMNS)), Window.partitionBy("held_out")
    )

    discovery_stats = rule_stats.filter("NOT held_out").selectExpr(
        "rule",
        "CASE WHEN contrast > 0 THEN 'high' WHEN contrast < 0 THEN 'low' END AS direction",
        "n_ctrl + n_trt AS discovery_n",
        "lift AS discovery_lift",
    )
    holdout_stats = rule_stats.filter("held_out").select(
        "rule",
        expr("n_ctrl + n_trt").alias("holdout_n"),
        col("lift").alias("holdout_lift"),
        *inference.confidence_interval(col("lift"), sqrt("variance")),
        arm_difference("rest_rate").alias("holdout_rest_lift"),
        col("contrast").alias("z_score"),
    )
    critical_z = NormalDist().inv_cdf(1 - CONFIRMATION_ALPHA / len(rules))
    directional_z = expr("if(direction = 'high', z_score, -z_score)")
    return discovery_stats.join(holdout_stats, "rule", "left").withColumn(
        "confirmed", coalesce(directional_z > critical_z, lit(False))
    )


def _grow_tree(discovery: DataFrame, max_depth: int) -> list[Rule]:
    """Grow the tree by splitting each leaf where its lift differs most, with one scan per level.

    The root split ignores ``MIN_SPLIT_Z`` so that there is a hypothesis to test on the holdout set.
    """
    rules = [Rule()]
    for level in range(max_depth):
        splits = _find_best_splits(discovery, rules, MIN_SPLIT_Z if level else 0.0)
        if not splits:
            break
        child_rules = [
            rule.split(*splits[i]) if i in splits else [rule]
            for i, rule in enumerate(rules)
        ]
        rules = [rule for children in child_rules for rule in children]
    return rules


def _find_best_splits(
    discovery: DataFrame, rules: list[Rule], min_z: float
) -> dict[int, tuple]:
    feature_bins = [
        struct(
            lit(feature).alias("trait"),
            _round_down_to_threshold(feature).alias("threshold"),
        )
        for feature in SPLIT_FEATURES
    ]
    binned = discovery.withColumn("leaf", _leaf_index(rules)).select(
        "leaf", "experiment_group", "payment_made_flag", inline(array(*feature_bins))
    )
    histogram = aggregate_by_arm(
        binned,
        ["leaf", "trait", "threshold"],
        n=count("*"),
        conv=F.sum("payment_made_flag"),
    ).fillna(0, list(_COUNT_COLUMNS))
    feature_window = Window.partitionBy("leaf", "trait")
    candidates = _with_contrast(
        histogram, feature_window, feature_window.orderBy(desc_nulls_last("threshold"))
    )
    valid_splits = candidates.filter(
        (least("n_ctrl", "n_trt", "rest_n_ctrl", "rest_n_trt") >= MIN_ARM_SIZE)
        & (F.abs("contrast") >= min_z)
    )
    best_splits = keep_first(
        valid_splits, ["leaf"], [F.abs("contrast").desc(), "trait", "threshold"]
    )
    return {row.leaf: (row.trait, row.threshold) for row in best_splits.collect()}


def _with_contrast(
    counts: DataFrame,
    population_window: WindowSpec,
    group_window: WindowSpec | None = None,
) -> DataFrame:
    """Add ``contrast``, the z-score of a group's lift versus the rest of ``population_window``.

    The group is the current row, or the rows in its ``group_window`` frame if one is given.
    """
    group_counts = {
        name: col(name) if group_window is None else F.sum(name).over(group_window)
        for name in _COUNT_COLUMNS
    }
    rest_counts = {
        f"rest_{name}": F.sum(name).over(population_window) - group_counts[name]
        for name in _COUNT_COLUMNS
    }
    rates = {
        f"{prefix}rate_{arm}": try_divide(f"{prefix}conv_{arm}", f"{prefix}n_{arm}")
        for prefix in ("", "rest_")
        for arm in ("ctrl", "trt")
    }
    std_error = sqrt(
        rate_difference_variance() + rate_difference_variance("rest_rate", "rest_n")
    )
    contrast = try_divide(
        arm_difference("rate") - arm_difference("rest_rate"), std_error
    )
    return (
        counts.withColumns(group_counts | rest_counts)
        .withColumns(rates)
        .withColumn("contrast", contrast)
    )


def _leaf_index(rules: list[Rule]) -> Column:
    branches = " ".join(f"WHEN {rule} THEN {i}" for i, rule in enumerate(rules))
    return expr(f"CASE {branches} END")


def _round_down_to_threshold(feature: str) -> Column:
    """Round a feature down to a whole number with at most two significant digits.

    The results are the candidate split thresholds: they follow the data distribution and are round
    enough to use in a lending policy.
    """
    bin_width = F.pow(lit(10), greatest(floor(log10(F.abs(feature))) - 1, lit(0)))
    return floor(col(feature) / bin_width) * bin_width
