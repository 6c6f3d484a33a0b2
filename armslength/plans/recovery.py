"""Queries that analyze recovery amounts."""

from pyspark.sql import DataFrame, SparkSession

from armslength.analysis import recovery, resampling
from armslength.plans import inputs


def recovery_mean_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on mean recovery per borrower, with and without capping outliers.

    Returns two rows per completed experiment. If 'raw' and 'capped' disagree, the result is driven
    by a few large payments. ``incremental_dollars`` is the difference in means multiplied by the
    treatment arm size.
    """
    return recovery.run_welch_test(inputs.archive_metrics(spark, data_dir))


def recovery_per_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dollars recovered per dollar of balance between the arms.

    Uses a ratio of sums to avoid favoring an arm with larger loans. Returns one row per credit tier
    plus an 'All' row.
    """
    return recovery.compute_recovery_per_balance(inputs.metrics(spark, data_dir))


def recovery_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovery amounts between the arms with a Mann-Whitney U test.

    Always returns one row. ``win_share`` is the probability that a treated borrower has a higher
    recovery than a control borrower, counting ties as half; it is robust to outliers.
    """
    return recovery.run_mann_whitney_test(inputs.metrics(spark, data_dir))


def recovery_quantile_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantile treatment effects on the recovery amount.

    Always returns 99 rows. Percentiles are observed values, without interpolation.
    """
    return recovery.compute_quantile_effects(inputs.metrics(spark, data_dir))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for the differences in payment rate, severe rate and recovery.

    Returns one row per metric, based on 500 seeded resamples. Unlike the z-test interval, these can
    be asymmetric.
    """
    return resampling.compute_bootstrap_intervals(inputs.metrics(spark, data_dir))
