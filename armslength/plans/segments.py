"""Queries that analyze how lift varies across borrower segments."""

from pyspark.sql import DataFrame, SparkSession

from armslength.analysis import preparation, raking, segments, subgroups
from armslength.analysis.staging import with_segments
from armslength.plans import inputs
from armslength.sources.tables import read_table


def segment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test lift by segment in each completed experiment, controlling the false discovery rate.

    Returns one row per experiment and testable segment. Within an experiment, about 5% or fewer of
    the rows flagged as ``discovery`` are expected to be false positives.
    """
    return segments.segment_scan(inputs.archive_metrics(spark, data_dir))


def segment_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the lift is consistent across segments.

    Returns one row per dimension. ``i_squared`` is the fraction of variation in lift not explained
    by sampling error; it is null with fewer than two usable segments.
    """
    return segments.measure_heterogeneity(inputs.metrics(spark, data_dir))


def stratified_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each completed experiment's lift, stratified by credit tier.

    This matches the assignment design and is robust to tier imbalance between arms. Tiers with
    only one arm are excluded.
    """
    return segments.stratified_lift(inputs.archive_metrics(spark, data_dir))


def vintage_cumulative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, trailing and cumulative lift by loan issue month.

    Returns one row per parseable month. The trailing window spans 12 calendar months, including
    months with no loans.
    """
    return segments.compute_vintage_lift(inputs.staged(spark, data_dir))


def targeting_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental payers from treating only the top deciles of borrowers.

    Use this to choose a ranking and cutoff when outreach capacity is limited. Returns ten rows each
    for credit score, debt-to-income ratio and balance, with borrowers ranked in descending order.
    """
    return segments.compute_gain_curve(inputs.staged(spark, data_dir))


def charge_off_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subsequent charge-offs by credit tier and arm.

    A payment in the outcome window may only delay a loss. The rate is computed over distinct
    borrowers still present in the loans table.
    """
    loans_df = read_table(spark, data_dir, "loans")
    return segments.charge_off_followup(inputs.metrics(spark, data_dir), loans_df)


def raked_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift of a rollout to the current population of late loans.

    Each arm is raked to the population's credit, balance and risk distributions. Effective sample
    sizes show the resulting loss of precision. An arm that cannot match the targets yields nulls.
    """
    late_cohort_df = preparation.late_cohort(read_table(spark, data_dir, "loans"))
    complete_df = late_cohort_df.dropna(subset=["loan_amnt", "fico_range_low"])
    population_df = with_segments(
        complete_df.withColumnsRenamed(preparation.EVENT_COLUMN_MAPPING)
    )
    return raking.estimate_raked_lift(inputs.metrics(spark, data_dir), population_df)


def responder_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interpretable rules for subgroups with unusual lift and validate them on holdout data.

    Each ``rule`` is a SQL predicate on the staged table. Act only on those that are ``confirmed``.
    """
    return subgroups.find_responder_subgroups(inputs.staged(spark, data_dir))
