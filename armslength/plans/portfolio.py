"""Queries across all completed experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from armslength.analysis import portfolio, reports, resampling
from armslength.operators.arms import analyze
from armslength.plans import inputs
from armslength.sources.tables import read_table
from armslength.sources.warehouse import Relation, Warehouse
from armslength.spec import OUTREACH_SPEC

ARCHIVE_RESULTS = Relation("marts", "results_by_experiment")
BORROWER_SKETCHES = Relation("marts", "borrower_sketches")


def results_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unrounded result and verdict for each completed experiment.

    Experiments are cleaned independently, so a borrower can appear in several. Variants other than
    'treatment' are handled by ``multi_arm_comparison``.
    """
    results = analyze(inputs.archive_metrics(spark, data_dir), inputs.PER_EXPERIMENT)
    return Warehouse.scratch(spark).publish(ARCHIVE_RESULTS, results)


def p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-sided p-value for the main experiment and each completed experiment.

    The main experiment is labeled 'main'. The p-value is null when the z-score is null.
    """
    return reports.compute_p_values(_union_all_results(spark, data_dir), ["experiment"])


def guardrail_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in severe delinquency rate for the main and completed experiments.

    The guardrail passes if the treatment rate is at most 1.05 times the control rate. It fails if
    either rate is null.
    """
    return reports.compute_guardrail_deltas(
        _union_all_results(spark, data_dir), ["experiment"]
    )


def multi_arm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treatment variant with its control and select a winner.

    The critical value increases with the number of variants to correct for multiple comparisons.
    An experiment has a winner only if at least one variant meets the ship criteria.
    """
    arms = (OUTREACH_SPEC.control, *portfolio.VARIANTS)
    return portfolio.compare_variants(inputs.archive_metrics(spark, data_dir, arms))


def permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stratified permutation test for each completed experiment.

    The p-value is exact, so it is valid for arms too small for the z-test. Experiments must have
    non-null outcomes in both arms.
    """
    return resampling.run_permutation_test(inputs.archive_metrics(spark, data_dir))


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment's posterior win probability and expected loss per completed experiment.

    ``expected_loss`` is the expected payment rate lost by shipping the treatment. An arm with no
    data keeps its uniform prior.
    """
    return portfolio.win_probability(inputs.staged_archive(spark, data_dir))


def shrunken_experiment_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each completed experiment's lift towards the mean across experiments.

    The largest observed lifts tend to come from sampling noise in small experiments. ``tau2`` is
    the estimated variance of the true lifts.
    """
    return portfolio.shrink_lifts(inputs.staged_archive(spark, data_dir))


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cardinality sketch per experiment and use them to estimate distinct borrowers.

    Distinct counts are not additive, but sketches can be merged, so a new grouping does not
    require rescanning the source. Estimates are typically within 1%.
    """
    sketches = portfolio.build_borrower_sketches(
        read_table(spark, data_dir, "archived_events")
    )
    published = Warehouse.scratch(spark).publish(BORROWER_SKETCHES, sketches)
    return portfolio.estimate_distinct_borrowers(
        published, read_table(spark, data_dir, "experiments")
    )


def approx_arm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of balance, income and recovery for each arm.

    Returns one row per arm, metric and percentile. ``n`` is the exact count of non-null values.
    """
    return portfolio.compute_arm_quantiles(inputs.archive_metrics(spark, data_dir))


def _union_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    main_results = analyze(inputs.metrics(spark, data_dir)).withColumn(
        "experiment", lit("main")
    )
    archive = analyze(inputs.archive_metrics(spark, data_dir), inputs.PER_EXPERIMENT)
    labeled_archive = archive.withColumn(
        "experiment", col("experiment_id").cast("string")
    )
    return main_results.unionByName(labeled_archive.drop("experiment_id"))
