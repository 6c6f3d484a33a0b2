"""Test resampling, sketches and iterative estimators against brute-force results on small data."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from armslength.analysis import portfolio, raking, resampling
from armslength.analysis.staging import SEGMENT_COLUMNS
from armslength.functions.kernels import reshuffle_p_value
from armslength.plans import inputs
from armslength.sources.tables import read_table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def metrics(spark, sample_dir):
    return inputs.metrics(spark, sample_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_experiment_borrowers(spark, arms_by_experiment):
    """Build a borrower DataFrame from one {arm: (payers, non-payers)} mapping per experiment."""
    rows = [
        (experiment_id, arm, flag)
        for experiment_id, arms in enumerate(arms_by_experiment)
        for arm, (payers, non_payers) in arms.items()
        for flag in [1] * payers + [0] * non_payers + [None]
    ]
    return spark.createDataFrame(
        rows, "experiment_id BIGINT, experiment_group STRING, payment_made_flag INT"
    )


def test_bootstrap_matches_normal_approximation_and_is_deterministic(
    metrics, monkeypatch
):
    monkeypatch.setattr(resampling, "VALUES_PER_BLOCK", 100)
    intervals = resampling.compute_bootstrap_intervals(metrics)
    arms = metrics.toPandas().groupby("experiment_group")
    for row in intervals.collect():
        values = arms[row.metric]
        difference = values.mean().diff().iloc[1]
        std_error = math.sqrt((values.var() / values.count()).sum())
        assert row.difference == pytest.approx(difference)
        assert row.std_error == pytest.approx(std_error, rel=0.15)
        bounds = [difference - 1.96 * std_error, difference + 1.96 * std_error]
        assert [row.ci_lower, row.ci_upper] == pytest.approx(
            bounds, abs=0.5 * std_error
        )
    assert_same_rows(
        resampling.compute_bootstrap_intervals(metrics.repartition(5)), intervals
    )


def test_bootstrap_returns_null_for_single_arm(metrics):
    intervals = resampling.compute_bootstrap_intervals(
        metrics.where("experiment_group = 'control'")
    )
    assert [row[1:] for row in intervals.collect()] == [(None,) * 4] * 3


def test_permutation_p_value_matches_exhaustive_enumeration(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for experiment_id in range(25):
        tiers = [
            [(rng.random() < 0.5, rng.randrange(2)) for _ in range(n)]
            for n in (6, 4, 1)
        ]
        for tier, members in enumerate(tiers):
            rows += [
                (experiment_id, str(tier), ["control", "treatment"][t], y)
                for t, y in members
            ]
        counts_by_tier = [
            map(
                sum,
                itertools.combinations([y for _, y in tier], sum(t for t, _ in tier)),
            )
            for tier in tiers
        ]
        counts = [
            sum(combination) for combination in itertools.product(*counts_by_tier)
        ]
        mean = Fraction(sum(counts), len(counts))
        observed = sum(t * y for tier in tiers for t, y in tier)
        n_extreme = sum(abs(count - mean) >= abs(observed - mean) for count in counts)
        expected[experiment_id] = pytest.approx(
            (observed, float(mean), n_extreme / len(counts))
        )
    rows += [
        (98, "0", "control", 1),
        (99, "0", "treatment", 1),
        (99, "0", "control", None),
    ]
    schema = ["experiment_id", "fico_tier", "experiment_group", "payment_made_flag"]
    actual = resampling.run_permutation_test(
        spark.createDataFrame(rows, schema)
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_permutation_p_value_matches_normal_approximation_for_large_sample():
    size, excess = 4 * 10**9, 30_000
    tier = {"size": size, "treated": size // 2, "payers": size // 2}
    p_value = reshuffle_p_value([tier | {"treated_payers": size // 4 + excess}] * 2)
    assert p_value == pytest.approx(
        math.erfc(2 * excess / math.sqrt(size / 4)), rel=1e-3
    )


def test_aa_calibration_has_low_false_positive_rate(metrics):
    splits = resampling.aa_calibration(metrics).toPandas()
    control = metrics.where("experiment_group = 'control'").toPandas().payment_made_flag
    assert sorted(splits.split_no) == list(range(1, 201))
    assert set(splits.n_a + splits.n_b) == {control.count()}
    assert set(splits.conv_a + splits.conv_b) == {control.sum()}
    std_error = np.sqrt(
        control.mean() * (1 - control.mean()) * (1 / splits.n_a + 1 / splits.n_b)
    )
    z_scores = (splits.conv_b / splits.n_b - splits.conv_a / splits.n_a) / std_error
    assert list(splits.z_score) == pytest.approx(list(z_scores))
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.25)
    assert (
        (splits.statistically_significant == "YES").sum()
        == (z_scores.abs() > 1.96).sum()
        <= 22
    )


def test_win_probability_matches_posterior_sampling(spark):
    cases = [
        {"control": (400, 600), "treatment": (430, 570)},
        {"control": (0, 3), "treatment": (2, 0)},
        {"control": (0, 5000), "treatment": (0, 2)},
        {"control": (3000, 0), "treatment": (3000, 0)},
        {"control": (2000, 2500)},
        {"treatment": (0, 0)},
    ]
    rng = np.random.default_rng(0)
    for row in portfolio.win_probability(
        make_experiment_borrowers(spark, cases)
    ).collect():
        control, treatment = (
            rng.beta(*np.add(cases[row.experiment_id].get(arm, (0, 0)), 1), 2_000_000)
            for arm in ("control", "treatment")
        )
        lifts = treatment - control
        assert row.win_probability == pytest.approx((lifts > 0).mean(), abs=0.003)
        expected = pytest.approx(
            [lifts.mean(), np.maximum(-lifts, 0).mean()], abs=0.005 * lifts.std()
        )
        assert [row.expected_lift, row.expected_loss] == expected


def test_shrinkage_matches_bisection(spark, data_dir):
    staged = inputs.staged_archive(spark, data_dir)
    arms = (
        staged.toPandas()
        .groupby(["experiment_id", "experiment_group"])
        .payment_made_flag
    )
    rates = arms.mean().unstack()
    variance = (rates * (1 - rates) / arms.count().unstack()).sum(axis=1, skipna=False)
    lift = (rates.treatment - rates.control)[variance > 0]
    variance = variance[variance > 0]
    low, high = 0.0, 4.0
    for _ in range(100):
        tau2 = (low + high) / 2
        mean = np.average(lift, weights=1 / (variance + tau2))
        is_overdispersed = ((lift - mean) ** 2 / (variance + tau2)).sum() > len(
            lift
        ) - 1
        low, high = (tau2, high) if is_overdispersed else (low, tau2)
    actual = portfolio.shrink_lifts(staged).toPandas().set_index("experiment_id")
    expected = (tau2 * lift + variance * mean) / (tau2 + variance)
    assert dict(actual.shrunken_lift) == pytest.approx(dict(expected), abs=1e-10)
    assert (*set(actual.tau2), *set(actual.pooled_lift)) == pytest.approx(
        (tau2, mean), abs=1e-10
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_identical_experiments_are_fully_pooled(spark, copies):
    borrowers = make_experiment_borrowers(
        spark, [{"control": (4, 6), "treatment": (5, 5)}] * copies
    )
    actual = portfolio.shrink_lifts(borrowers).select("tau2", "shrunken_lift").collect()
    assert [tuple(row) for row in actual] == [(0.0, pytest.approx(0.1))] * copies


def test_borrower_sketches_approximate_distinct_counts_and_ignore_duplicates(
    spark, data_dir
):
    archive, registry = (
        read_table(spark, data_dir, t) for t in ("archived_events", "experiments")
    )
    pdf = (
        archive.join(registry, "experiment_id", "left")
        .fillna("(none)", ["strategy"])
        .toPandas()
    )
    exact_counts = {("all", "all"): pdf.borrower_id.nunique()}
    for scope, column in (("experiment", "experiment_id"), ("strategy", "strategy")):
        counts = pdf.groupby(column).borrower_id.nunique()
        exact_counts |= {(scope, str(key)): n for key, n in counts.items()}

    def estimate(events):
        return portfolio.estimate_distinct_borrowers(
            portfolio.build_borrower_sketches(events), registry
        )

    actual = {(scope, key): n for scope, key, n in estimate(archive).collect()}
    assert actual == pytest.approx(exact_counts, rel=0.03)
    assert_same_rows(estimate(archive.union(archive).repartition(7)), estimate(archive))


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_dir):
    borrowers = inputs.archive_metrics(spark, data_dir)
    arms = borrowers.toPandas().groupby(["experiment_id", "experiment_group"])
    actual = portfolio.compute_arm_quantiles(borrowers).collect()
    assert (
        len(actual)
        == 5 * (arms[list(portfolio.PROFILED_METRICS)].count() > 0).to_numpy().sum()
    )
    for row in actual:
        values = sorted(arms.get_group(row[:2])[row.metric].dropna())
        rank = math.ceil(row.pct * len(values) / 100)
        tolerance = math.ceil(len(values) / 200)
        assert row.n == len(values)
        assert values[max(rank - tolerance, 1) - 1] <= row.estimate
        assert row.estimate <= values[min(rank + tolerance, row.n) - 1]


def test_raked_lift_matches_row_level_iterative_proportional_fitting(metrics):
    population = metrics.where(
        "loan_balance > 8e3 AND (credit_score < 720 OR annual_income > 9e4)"
    )
    targets, expected = population.toPandas(), {}
    borrowers = metrics.where("payment_made_flag IS NOT NULL").toPandas()
    for suffix, (_, arm) in zip(("ctrl", "trt"), borrowers.groupby("experiment_group")):
        weights = pd.Series(1.0, arm.index)
        for column in SEGMENT_COLUMNS * 60:
            target_shares = arm[column].map(
                targets[column].value_counts(normalize=True)
            )
            weights *= target_shares / weights.groupby(arm[column]).transform("sum")
        expected[f"rate_{suffix}"] = np.average(arm.payment_made_flag, weights=weights)
        expected[f"effective_n_{suffix}"] = weights.sum() ** 2 / (weights**2).sum()
    expected["lift"] = expected["rate_trt"] - expected["rate_ctrl"]
    assert raking.estimate_raked_lift(
        metrics, population
    ).first().asDict() == pytest.approx(expected, 1e-9)


@pytest.mark.parametrize(
    ("targets", "expected"),
    [
        ([0.7, 0.3, 0.6, 0.4], [0.3, 0.4, 0.3]),
        ([0.500001, 0.499999, 0.5, 0.5], [0.000001, 0.5, 0.499999]),
        ([1.0, 0.0, 0.6, 0.4], [0.6, 0.4, 0.0]),
        ([0.5, 0.5, 0.5, 0.5], None),
        ([0.3, 0.7, 0.5, 0.5], None),
        ([0.0, 1.0, 0.5, 0.5], None),
        ([0.0, 1.0, 0.0, 1.0], None),
    ],
)
def test_raking_two_by_two_table_with_empty_cell(targets, expected):
    membership = np.array([[1, 1, 0], [0, 0, 1], [1, 0, 1], [0, 1, 0]], dtype=bool)
    shares = raking.rake(np.array([5.0, 3.0, 2.0]), membership, np.array(targets))
    assert (
        shares is None if expected is None else list(shares) == pytest.approx(expected)
    )


def test_raking_raises_when_max_steps_exceeded(monkeypatch):
    monkeypatch.setattr(raking, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        raking.rake(np.array([9.0, 1.0]), np.eye(2, dtype=bool), np.array([0.5, 0.5]))


def test_raking_sparse_table_matches_targets_or_returns_none():
    rng = np.random.default_rng(0)
    cells = np.array(list(np.ndindex(3, 3, 2)))
    membership = np.array(
        [levels == level for levels in cells.T for level in np.unique(levels)]
    )
    for _ in range(1_000):
        present = rng.permutation(len(cells))[: rng.integers(1, len(cells))]
        targets = membership @ rng.dirichlet(np.full(len(cells), 0.3))
        shares = raking.rake(
            rng.uniform(1, 1_000, len(present)), membership[:, present], targets
        )
        assert shares is None or membership[:, present] @ shares == pytest.approx(
            targets
        )


def test_random_effects_fit_raises_when_solver_stalls(spark):
    lifts = spark.sql(
        "SELECT explode(array(0.1D, double('nan'))) AS lift, 0.01D AS variance"
    )
    with pytest.raises(ArithmeticError, match="stuck"):
        portfolio._fit_random_effects(lifts)
